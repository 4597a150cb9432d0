"""Reductions of an event table, per person or per (person, index date).

``by`` is ``(person, anchor_date)`` when the table carries an ``anchor_date``
column (it was range-joined to a cohort), else the person alone.

Whole-row choices (first, last, closest) use ``top_one``; value reductions
(min, max) are plain aggregates; quantiles use ``quantile_by_index``. All of
them aggregate map-side before any shuffle, so a person with a huge share of
the rows is reduced locally first.

Ties. The order among rows with the same date is fixed, not random: the
remaining columns ascending, nulls last. Closest prefers the later date at
equal distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rank import ascending, quantile_by_index, top_one


def group_keys(df: DataFrame, person_col: str = "person_id") -> list[str]:
    return [person_col, "anchor_date"] if "anchor_date" in df.columns else [person_col]


def _rest(df: DataFrame, skip) -> list[str]:
    return [c for c in df.columns if c not in set(skip)]


def reduce_min(df: DataFrame, value_col: str, person_col: str = "person_id") -> DataFrame:
    """Least value per group; keeps only the group keys and the value."""
    by = group_keys(df, person_col)
    return df.groupBy(*by).agg(F.min(value_col).alias(value_col))


def reduce_max(df: DataFrame, value_col: str, person_col: str = "person_id") -> DataFrame:
    """Greatest value per group; keeps only the group keys and the value."""
    by = group_keys(df, person_col)
    return df.groupBy(*by).agg(F.max(value_col).alias(value_col))


def reduce_quantile(
    df: DataFrame, value_col: str, q: float, person_col: str = "person_id"
) -> DataFrame:
    """Observed value at index ``floor((n - 1) * q + 0.5)`` per group."""
    by = group_keys(df, person_col)
    return quantile_by_index(df, by, value_col, q)


def reduce_first(df: DataFrame, date_col: str, person_col: str = "person_id") -> DataFrame:
    """The whole row with the earliest date per group (null dates lose)."""
    by = group_keys(df, person_col)
    order = [F.col(date_col).asc_nulls_last(), *ascending(_rest(df, [*by, date_col]))]
    return top_one(df, by, order)


def reduce_last(df: DataFrame, date_col: str, person_col: str = "person_id") -> DataFrame:
    """The whole row with the latest date per group (null dates lose)."""
    by = group_keys(df, person_col)
    order = [F.col(date_col).desc_nulls_last(), *ascending(_rest(df, [*by, date_col]))]
    return top_one(df, by, order)


def reduce_closest(
    df: DataFrame, date_col: str, direction: str = "nearest", person_col: str = "person_id"
) -> DataFrame:
    """After a range join: the row with the fewest whole days from ``anchor_date``.

    ``direction`` ``backward`` only considers rows on or before the anchor
    date, ``forward`` only on or after; ``nearest`` takes either side and
    prefers the later date at equal distance.
    """
    if "anchor_date" not in df.columns:
        raise ValueError("closest needs an anchored table (anchor_date column)")
    by = group_keys(df, person_col)
    gap = F.datediff(F.col(date_col), F.col("anchor_date"))
    if direction == "backward":
        df = df.where(gap <= 0)
    elif direction == "forward":
        df = df.where(gap >= 0)
    elif direction != "nearest":
        raise ValueError(f"unknown closest direction {direction!r}")
    order = [
        F.abs(gap).asc_nulls_last(),
        F.col(date_col).desc_nulls_last(),
        *ascending(_rest(df, [*by, date_col])),
    ]
    return top_one(df, by, order)


def nth_distinct_date(
    df: DataFrame, date_col: str, k: int, out_col: str, person_col: str = "person_id"
) -> DataFrame:
    """Each person's k-th distinct non-null date (zero-based); absent if fewer.

    Distinct (person, date) pairs are at most one per calendar day, so the
    per-person ranking window is bounded by the calendar, not by row counts.
    """
    days = df.select(person_col, date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(person_col).orderBy(F.col(date_col).asc())
    ranked = days.withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == k + 1).select(person_col, F.col(date_col).alias(out_col))
