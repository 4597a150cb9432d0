"""All device measures of a person's day side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import activity, subday
from .sleep import daily_sleep

MEASURES = [
    "steps", "wear_time", "wear_time_hr", "min_daily_heart_rate", "max_daily_heart_rate", "mean_daily_heart_rate",
    "sd_daily_heart_rate", "sdann_value", "sdann_total_valid_interval", "bout_cadence_value",
    "approx_resting_heart_rate", "minute_asleep",
]


def day_panel(
    activity_summary: DataFrame, steps: DataFrame, heart_rate: DataFrame, sleep_daily_summary: DataFrame
) -> DataFrame:
    """One row for each person and day that any measure has; a measure without a row for the day is null.

    Of a day's repeated activity or main-sleep summaries the largest value counts. The measures are
    small by now, one row per day, so they are stacked and shuffled once together instead of being
    joined one after another.
    """
    measures = [
        activity.daily_activity(activity_summary).select("person_id", "date", "steps"),
        activity.wear_time(steps),
        subday.heart_rate_day(heart_rate),
        activity.bout_cadence(steps).withColumnRenamed("bout_cadence_date", "date"),
        activity.resting_hr(steps, heart_rate),
        daily_sleep(sleep_daily_summary).where("is_main_sleep").select("person_id", "date", "minute_asleep"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    return stacked.groupBy("person_id", "date").agg(*[F.max(name).alias(name) for name in MEASURES])
