"""Joining intervals of days that overlap or follow closely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, by: Sequence[str], start: str, end: str, reach: int) -> DataFrame:
    """Join a group's intervals when one starts at most ``reach`` days after the last day of those before it.

    One row per joined interval: ``by``, ``first_day``, ``last_day``, ``n_intervals`` (rows of ``df``) and ``days_covered``,
    each day counted once. An end that is null or before the start counts as the start; rows without a start are
    left out. Intervals of one start are reduced to one row first, so the window over a group is bounded by the
    calendar, however many rows one person has.
    """
    starts = df.where(F.col(start).isNotNull()).groupBy(*by, F.col(start).alias("__start")).agg(
        F.max(F.greatest(F.coalesce(end, start), start)).alias("__end"), F.count(F.lit(1)).alias("__n"))
    in_order = Window.partitionBy(*by).orderBy("__start")
    before = F.max("__end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = starts.withColumn("__before", before)
    opens = F.coalesce(F.datediff("__start", "__before") > reach, F.lit(True))
    new_days = F.greatest(F.lit(0), F.datediff("__end", F.greatest(F.date_sub("__start", 1), "__before")))
    joined = placed.withColumns({"__interval": F.count_if(opens).over(in_order), "__days": new_days})
    return joined.groupBy(*by, "__interval").agg(
        F.min("__start").alias("first_day"), F.max("__end").alias("last_day"),
        F.sum("__n").alias("n_intervals"), F.sum("__days").alias("days_covered")).drop("__interval")
