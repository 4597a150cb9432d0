"""Heart-rate zones: daily minutes in each zone, with the zone's bounds.

Zones follow the common age-based scheme: maximum heart rate is 220 minus
age in whole years on that day; Fat Burn starts at 50 % of it, Cardio at
70 %, Peak at 85 % (each rounded up to a whole beat); Out of Range runs from
30 beats up to Fat Burn. Every zone of a worn day is reported, with 0
minutes where none fell in it.

Minute rows are first counted per (person, day, heart rate): at most a few
hundred distinct rates per person-day, so the minute table shrinks before
anything is joined. The per-person birth dates are joined afterwards,
broadcast when the person table's size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_bounded

FLOOR_HR = 30
CEILING_HR = 220
#: Zone names with their lower bound as a share of maximum heart rate.
ZONES = [("Out of Range", None), ("Fat Burn", 0.5), ("Cardio", 0.7), ("Peak", 0.85)]


def hr_zones(heart_rate_summary: DataFrame) -> DataFrame:
    """Select zone rows from a device's own daily zone summary table."""
    return heart_rate_summary.select(
        "person_id", "date", "zone_name", "min_heart_rate", "max_heart_rate", "minute_in_zone"
    )


def heart_rate_zones(
    heart_rate: DataFrame, dob: DataFrame, people_rows: int | None = None
) -> DataFrame:
    """Daily zone summary from minute heart rates and dates of birth.

    ``people_rows`` bounds the birth-date rows (the person table's count);
    within the broadcast limit they are broadcast.

    ``(person_id, date, zone_name, min_heart_rate, max_heart_rate, minute_in_zone)``.
    """
    per_rate = (
        heart_rate.where(F.col("heart_rate_value").isNotNull())
        .groupBy("person_id", F.to_date("datetime").alias("date"), "heart_rate_value")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    births = broadcast_if_bounded(dob.where(F.col("date_of_birth").isNotNull()), people_rows)
    x = per_rate.join(births, "person_id", "inner")
    age = F.floor(F.datediff(F.col("date"), F.col("date_of_birth")) / F.lit(365.25))
    max_hr = F.lit(CEILING_HR) - age
    lows = [F.lit(FLOOR_HR)] + [F.ceil(max_hr * F.lit(share)).cast("bigint") for _, share in ZONES[1:]]
    highs = [lo - 1 for lo in lows[1:]] + [F.lit(CEILING_HR).cast("bigint")]
    hr = F.col("heart_rate_value")
    aggs = []
    for i, (_, _) in enumerate(ZONES):
        aggs += [
            F.max(lows[i]).cast("bigint").alias(f"__lo{i}"),
            F.max(highs[i]).cast("bigint").alias(f"__hi{i}"),
            F.sum(F.when(hr.between(lows[i], highs[i]), F.col("__n")).otherwise(0))
            .cast("bigint")
            .alias(f"__m{i}"),
        ]
    daily = x.groupBy("person_id", "date").agg(*aggs)
    zones = F.array(
        *[
            F.struct(
                F.lit(name).alias("zone_name"),
                F.col(f"__lo{i}").alias("min_heart_rate"),
                F.col(f"__hi{i}").alias("max_heart_rate"),
                F.col(f"__m{i}").alias("minute_in_zone"),
            )
            for i, (name, _) in enumerate(ZONES)
        ]
    )
    return daily.select("person_id", "date", F.inline(zones))
