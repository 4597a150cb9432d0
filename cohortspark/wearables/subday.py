"""Summaries of minutes by short stretches of a day, from which daily measures follow.

A summary holds the number of rows and values, their sum, sum of squares, and
least and greatest value. Summaries of parts add up to those of the whole, so
one scan of the minute data, reduced to one row per person and stretch before
any shuffle, gives every measure that needs no single minutes: heart-rate
statistics, minutes with a heart rate, and its variability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import time_buckets


def summaries(minutes: DataFrame, value_col: str, bucket_minutes: int = 5) -> DataFrame:
    """``person_id, date, bucket`` with ``rows``, ``positive`` (values above 0), ``n``, ``total``, ``squares``, ``least`` and ``greatest``."""
    value = F.col(value_col)
    return time_buckets(minutes, "datetime", bucket_minutes, [
        F.count(F.lit(1)).alias("rows"), F.count_if(value > 0).alias("positive"), F.count(value).alias("n"), F.sum(value).alias("total"),
        F.sum(value.cast("double") * value).alias("squares"), F.min(value).alias("least"), F.max(value).alias("greatest")])


def deviation(n: Column, total: Column, squares: Column) -> Column:
    """The sample standard deviation that belongs to summed parts; null below two values."""
    return F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), squares - total.cast("double") * total / n) / (n - 1)))


def heart_rate_day(heart_rate: DataFrame, min_rows: int = 5, rr_scale: float = 6000.0) -> DataFrame:
    """``activity.wear_minutes_hr``, ``daily_hr`` and ``sdann`` side by side, from one scan.

    A measure that has no row for a day is null here.
    """
    # The mean beat interval of a stretch with enough minutes.
    full = F.col("rows") >= min_rows
    interval = F.when(full, F.try_divide(F.lit(rr_scale), F.try_divide("total", "n")))
    n, total, squares = F.sum("n"), F.sum("total"), F.sum("squares")
    return summaries(heart_rate, "heart_rate_value").groupBy("person_id", "date").agg(
        F.nullif(F.sum("positive"), F.lit(0)).alias("wear_time_hr"),
        F.min("least").alias("min_daily_heart_rate"), F.max("greatest").alias("max_daily_heart_rate"),
        F.try_divide(total, n).alias("mean_daily_heart_rate"), deviation(n, total, squares).alias("sd_daily_heart_rate"),
        F.stddev_samp(interval).alias("sdann_value"), F.nullif(F.count_if(full), F.lit(0)).alias("sdann_total_valid_interval"))
