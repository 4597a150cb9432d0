"""Daily steps set against health-record events: hospital stays and later diagnoses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.anchor import day_bins

#: Days in one bin of the range join; a window of a month covers four or five.
BIN_DAYS = 8


def activity_around_stays(stays: DataFrame, days: DataFrame, window_days: int = 30) -> DataFrame:
    """Mean daily steps in the ``window_days`` before each stay's admission and after its discharge.

    ``stays``: ``person_id, visit_start_date, discharge_date``, unique by person and start. ``days``:
    ``person_id, date, steps`` without nulls. Stays without a day in either window are left out; an
    empty window gives 0 days and null steps.
    """
    def window(side: str, first, last):
        return F.struct(F.lit(side).alias("side"), first.alias("date_range_start"), last.alias("date_range_end"))

    windows = stays.withColumn("__w", F.explode(F.array(
        window("before", F.date_sub("visit_start_date", window_days), F.date_sub("visit_start_date", 1)),
        window("after", F.date_add("discharge_date", 1), F.date_add("discharge_date", window_days)),
    ))).select(*stays.columns, "__w.*")
    binned = day_bins(windows, BIN_DAYS)
    dated = days.withColumn("__bin", F.floor(F.unix_date("date") / BIN_DAYS).cast("bigint"))
    near = dated.join(binned, ["person_id", "__bin"]).where("date between date_range_start and date_range_end")
    by_day = near.groupBy(*stays.columns, "side", "date").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("n"))

    def of(side: str, column: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    return by_day.groupBy(*stays.columns).agg(*[x for side in ("before", "after") for x in (
        F.count_if(F.col("side") == side).alias(f"days_{side}"), (of(side, "steps") / of(side, "n")).alias(f"steps_{side}"))])


def baseline_steps(days: DataFrame, baseline_days: int = 30) -> DataFrame:
    """``person_id, start_date, mean_steps``: each person's mean over the first ``baseline_days`` days.

    ``start_date`` is the last day of that stretch, whether or not it has a row. A person has about one
    row a day, so the window holds no more than a calendar.
    """
    started = days.withColumn("start_date", F.date_add(
        F.min("date").over(Window.partitionBy("person_id")), baseline_days - 1))
    return started.where("date <= start_date").groupBy("person_id", "start_date").agg(F.avg("steps").alias("mean_steps"))


def condition_followup(
    baseline: DataFrame, last_seen: DataFrame, first_diagnoses: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Time-to-event rows: one for each person and condition the person did not have by ``start_date``.

    ``last_seen``: ``person_id, last_seen``; people not seen after their baseline are left out.
    ``first_diagnoses``: ``feature, person_id, entry_date``. Follow-up ends with the diagnosis, or when
    the person was last seen.
    """
    people = baseline.join(last_seen, "person_id").where("last_seen > start_date")
    at_risk = people.withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    followed = at_risk.join(first_diagnoses, ["feature", "person_id"], "left").where(
        "entry_date is null or entry_date > start_date")
    followed = followed.withColumn("diagnosed", F.coalesce(F.col("entry_date") <= F.col("last_seen"), F.lit(False)))
    followed = followed.withColumn("end_date", F.when(F.col("diagnosed"), F.col("entry_date")).otherwise(F.col("last_seen")))
    return followed.select("feature", "person_id", "start_date", "mean_steps", "diagnosed", "end_date",
                           F.date_diff("end_date", "start_date").alias("follow_up_days"))
