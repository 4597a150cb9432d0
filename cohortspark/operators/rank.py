"""Row choice within groups: top-1 by an ordering, and exact quantiles.

``top_one`` is ``row_number() = 1`` over a window; Spark turns that filter into
a ``WindowGroupLimit`` that keeps one row per group inside each map task before
the shuffle, so a group holding a third of all rows is cut down locally and
never lands whole in one task.

``quantile_by_index`` returns an observed value, the element at zero-based
index ``floor((n - 1) * q + 0.5)`` of the sorted values (so the median of
1, 2, 3, 4 is 3). It first counts each distinct value per group (partial
aggregation, so repeats never travel), then walks the cumulative counts. No
group's values are ever collected into one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rank_rn"


def ascending(columns: Sequence[str]) -> list[Column]:
    """Tie order: the given columns ascending, nulls last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def top_one(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``by`` group under ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order`` the first ``n`` under it, the same on every run.

    Spark runs an ordered limit as a distributed top-n: each task keeps its
    own ``n`` best rows and only those are merged. A negative ``n`` keeps all.
    """
    if n < 0:
        return df
    return (df.orderBy(*order) if order else df).limit(n)


def quantiles_by_index(
    df: DataFrame, by: Sequence[str], value: str, outputs: dict[str, float]
) -> DataFrame:
    """Several index-rule quantiles per group in one pass: ``{output column: q}``.

    Counts and cumulative counts are computed once; each output picks its own
    rank. One row per group; null outputs for groups of only nulls.
    """
    by = list(by)
    v = F.col(value)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n_rows"))
    weight = F.when(v.isNotNull(), F.col("__n_rows")).otherwise(F.lit(0))
    w_cum = Window.partitionBy(*by).orderBy(v.asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_all = Window.partitionBy(*by)
    ranked = (
        counts.withColumn("__w", weight)
        .withColumn("__cum", F.sum("__w").over(w_cum))
        .withColumn("__total", F.sum("__w").over(w_all))
    )
    picks = []
    for out, q in outputs.items():
        idx = F.floor((F.col("__total") - 1).cast("double") * F.lit(float(q)) + F.lit(0.5))
        hit = v.isNotNull() & (F.col("__cum") - F.col("__w") <= idx) & (idx < F.col("__cum"))
        picks.append(F.max(F.when(hit, v)).alias(out))
    return ranked.groupBy(*by).agg(*picks)


def quantile_by_index(
    df: DataFrame, by: Sequence[str], value: str, q: float, out: str | None = None
) -> DataFrame:
    """Per group, the observed value at index ``floor((n - 1) * q + 0.5)``.

    Null values are ignored; a group of only nulls gives a null result.
    Returns ``by`` columns plus ``out`` (default: ``value``).
    """
    out = out or value
    by = list(by)
    v = F.col(value)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n_rows"))
    # Null values sort last and weigh nothing; a group of only nulls keeps
    # its single null row, which is then the (null) answer.
    weight = F.when(v.isNotNull(), F.col("__n_rows")).otherwise(F.lit(0))
    w_cum = Window.partitionBy(*by).orderBy(v.asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_all = Window.partitionBy(*by)
    idx = F.floor((F.col("__total") - 1).cast("double") * F.lit(float(q)) + F.lit(0.5))
    return (
        counts.withColumn("__w", weight)
        .withColumn("__cum", F.sum("__w").over(w_cum))
        .withColumn("__total", F.sum("__w").over(w_all))
        .where(
            (v.isNotNull() & (F.col("__cum") - F.col("__w") <= idx) & (idx < F.col("__cum")))
            | (F.col("__total") == 0)
        )
        .select(*by, v.alias(out))
    )
