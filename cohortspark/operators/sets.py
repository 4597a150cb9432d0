"""Set operations on event tables, and the per-person earliest of several dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_events(tables: Sequence[DataFrame], date_col: str, date_cols: Sequence[str]) -> DataFrame:
    """UNION ALL of event tables after renaming each table's date column to ``date_col``."""
    out = None
    for df, col in zip(tables, date_cols):
        part = df.withColumnRenamed(col, date_col) if col != date_col else df
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_events needs at least one table")
    return out


def union_distinct_events(
    tables: Sequence[DataFrame], date_col: str, date_cols: Sequence[str], person_col: str = "person_id"
) -> DataFrame:
    """Distinct (person, date) across tables (UNION DISTINCT)."""
    parts = [df.select(person_col, F.col(c).alias(date_col)) for df, c in zip(tables, date_cols)]
    return union_events(parts, date_col, [date_col] * len(parts)).distinct()


def earliest_of(
    tables: Sequence[DataFrame], date_cols: Sequence[str], out_col: str, person_col: str = "person_id"
) -> DataFrame:
    """Per person, the earliest date over several per-person date tables.

    Equivalent to a full outer join on the person with a row-wise minimum
    that skips nulls, dropping people whose dates are all null; computed as a
    union and one map-side-combined ``min``, with no join.
    """
    parts = [df.select(person_col, F.col(c).alias(out_col)) for df, c in zip(tables, date_cols)]
    both = union_events(parts, out_col, [out_col] * len(parts))
    return (
        both.where(F.col(person_col).isNotNull())
        .groupBy(person_col)
        .agg(F.min(out_col).alias(out_col))
        .where(F.col(out_col).isNotNull())
    )


def cohort_size(df: DataFrame, person_col: str = "person_id") -> DataFrame:
    """One row: distinct people and rows of a table (0 and 0 when empty)."""
    return df.agg(
        F.count_distinct(person_col).alias("n_persons"), F.count(F.lit(1)).alias("n_rows")
    )
