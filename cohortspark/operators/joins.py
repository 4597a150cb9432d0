"""Join helpers shared by the extractors.

Broadcast policy: a side is broadcast only when its size is known to be
small. Two ways to know:

* ``broadcast_if_small`` counts the rows (at most ``max_rows + 1`` of them).
  Used for subsets of dimension tables (the concepts of a code set), where
  the count is a cheap scan of a small table.
* ``broadcast_if_bounded`` takes a proven upper bound instead of counting:
  the people of a cohort can never outnumber the rows of the person table,
  whose count Parquet keeps in its footers. This avoids computing a
  cohort twice just to measure it.

Beyond the limit the join is left to Spark, which plans a shuffle join (and
adaptive execution may still switch it to a broadcast once it has measured
the real size at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows broadcast without further thought. A concept subset
#: of this size is a few tens of megabytes on each executor.
BROADCAST_MAX_ROWS = 1_000_000

def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def broadcast_if_bounded(
    df: DataFrame, bound_rows: int | None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Broadcast ``df`` when a known upper bound on its rows is within ``max_rows``."""
    if bound_rows is not None and bound_rows <= max_rows:
        return F.broadcast(df)
    return df
