"""Cadence pattern: awake minutes per step-cadence band.

Awake intervals run from the end of one main sleep to the start of the next.
Minute rows are matched to intervals with a point-in-interval join. Joining
on the person alone would compare every minute with every interval of that
person (hundreds of millions of pairs per person-year); instead each
interval is exploded into the calendar days it touches and the join is an
equi-join on (person, day) plus the exact time test, so a minute only meets
the one or two intervals of its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import pivot_counts
from .activity import day_of
from .sleep import wake_intervals

# Step-cadence bands: (column name, lowest steps, highest steps) per minute.
# Anything else, including null or negative steps, is all_faster_ambulation.
CADENCE_BANDS = [
    ("non_movement", 0, 0),
    ("incidental_movement", 1, 19),
    ("sporadic_movement", 20, 39),
    ("purposeful_movement", 40, 59),
    ("slow_walking", 60, 79),
    ("medium_walking", 80, 99),
    ("brisk_walking", 100, 119),
]
FASTEST_BAND = "all_faster_ambulation"


def cadence_band(steps: Column) -> Column:
    """Name of the cadence band of a per-minute step count."""
    expr = None
    for name, lo, hi in CADENCE_BANDS:
        cond = steps.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FASTEST_BAND))


def cadence_pattern(steps: DataFrame, heart_rate: DataFrame, sleep_level: DataFrame) -> DataFrame:
    """Per person-day, counts of awake worn minutes in each cadence band.

    A counted minute is a steps row with a heart-rate row of the same person
    and time whose value is above 0, lying in an awake interval (both ends
    inclusive). A band with no minutes is null.
    """
    intervals = (
        wake_intervals(sleep_level)
        .where(F.col("next_sleep").isNotNull() & (F.col("next_sleep") >= F.col("end_sleep")))
        .select(
            F.col("person_id").alias("__ip"),
            "end_sleep",
            "next_sleep",
            F.explode(F.sequence(F.to_date("end_sleep"), F.to_date("next_sleep"))).alias("__day"),
        )
    )
    # Both minute tables are hash-partitioned by (person, day) once; the
    # minute pairing and the interval join then both reuse that layout, so
    # the paired minutes are never shuffled again.
    hr = (
        heart_rate.where(F.col("heart_rate_value") > 0)
        .select("person_id", "datetime", day_of().alias("__day"))
        .repartition("person_id", "__day")
    )
    st = steps.select("person_id", "datetime", "steps", day_of().alias("__day")).repartition(
        "person_id", "__day"
    )
    worn = st.join(hr, ["person_id", "__day", "datetime"], "inner")
    counted = worn.join(
        intervals,
        (worn["person_id"] == intervals["__ip"])
        & (worn["__day"] == intervals["__day"])
        & (worn["datetime"] >= intervals["end_sleep"])
        & (worn["datetime"] <= intervals["next_sleep"]),
        "inner",
    ).select(worn["person_id"], worn["__day"].alias("date"), cadence_band(F.col("steps")).alias("__band"))
    names = [b[0] for b in CADENCE_BANDS] + [FASTEST_BAND]
    return pivot_counts(counted, ["person_id", "date"], F.col("__band"), names)
