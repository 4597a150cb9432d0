"""Grouped aggregates shared by the wearable and cleaning jobs.

* ``time_buckets``: clock-aligned buckets of a timestamp (per person and day),
  aggregated, with an optional minimum row count.
* ``pivot_counts``: one count column per listed label; an absent label is
  null, not 0. A single aggregation (no separate pivot pass over the data).
* ``filter_by_share``: keep the groups whose share of rows passing a test is
  at most a limit, computed in integer arithmetic so a share exactly at the
  limit stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(ts: str, minutes: int) -> Column:
    """Index of the clock-aligned ``minutes``-wide bucket of the day."""
    return F.floor((F.hour(ts) * 60 + F.minute(ts)) / minutes)


def time_buckets(
    df: DataFrame,
    ts: str,
    minutes: int,
    aggs: Sequence[Column],
    by: Sequence[str] = ("person_id",),
    day_col: str = "date",
    bucket_col: str = "bucket",
    min_rows: int | None = None,
) -> DataFrame:
    """Aggregate rows per (``by``, day, bucket); keep buckets with ``min_rows`` rows or more."""
    keys = [*by, F.to_date(ts).alias(day_col), bucket_of(ts, minutes).alias(bucket_col)]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    if min_rows is not None:
        out = out.where(F.col("__rows") >= min_rows)
    return out.drop("__rows")


def pivot_counts(
    df: DataFrame, by: Sequence[str], label: Column, labels: Sequence[str]
) -> DataFrame:
    """Rows per group and label, one column per label (null when there are none)."""
    aggs = [F.sum(F.when(label == F.lit(name), F.lit(1))).cast("bigint").alias(name) for name in labels]
    return df.groupBy(*by).agg(*aggs)


def filter_by_share(
    df: DataFrame, by: Sequence[str], test: Column, max_share_pct: int
) -> DataFrame:
    """Drop whole groups in which more than ``max_share_pct`` percent of rows pass ``test``.

    The group's counts ride on a window over the group; use it on groups of
    bounded size (for instance a person's nights).
    """
    w = Window.partitionBy(*by)
    flagged = df.withColumn("__hits", F.sum(F.coalesce(test, F.lit(False)).cast("int")).over(w))
    flagged = flagged.withColumn("__rows", F.count(F.lit(1)).over(w))
    kept = flagged.where(~(F.col("__hits") * 100 > F.col("__rows") * max_share_pct))
    return kept.drop("__hits", "__rows")
