"""How often conditions newly appear, and how long people live with them.

Both work on first diagnoses ``(feature, person_id, entry_date)`` of many
conditions at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def observed_people(visit_occurrence: DataFrame) -> DataFrame:
    """``person_id, first_seen, last_seen``: the earliest and latest start of a visit."""
    return visit_occurrence.groupBy("person_id").agg(
        F.min("visit_start_date").alias("first_seen"), F.max("visit_start_date").alias("last_seen"))


def _days_in_year(year: Column, after: str, until: Column) -> Column:
    """Days of ``year`` later than ``after``, up to and including ``until``."""
    begin = F.greatest(F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), 1), after)
    return F.greatest(F.lit(0), F.datediff(F.least(F.make_date(year, F.lit(12), F.lit(31)), until), begin))


def incidence(observed: DataFrame, diagnoses: DataFrame, features: Sequence[str], group_col: str) -> DataFrame:
    """People at risk, person-days and new cases for every feature, calendar year and ``group_col`` value.

    ``observed`` has ``person_id``, ``first_seen``, ``last_seen`` and the group. A person is at risk from the day after
    ``first_seen`` to ``last_seen`` or the diagnosis, if earlier. Almost everyone stays free of almost every
    condition, so the days of all people are summed once, and for each condition only the days that its
    patients lose are taken off. Nothing grows with people times conditions.
    """
    year = F.col("year")
    years = F.explode(F.sequence(F.year(F.date_add("first_seen", 1)), F.year("last_seen")))
    observed = observed.where("last_seen > first_seen")
    spans = observed.withColumn("year", years).withColumn("days", _days_in_year(year, "first_seen", F.col("last_seen")))
    everyone = spans.groupBy("year", group_col).agg(F.count(F.lit(1)).alias("people"), F.sum("days").alias("days"))

    ill = observed.join(diagnoses, "person_id").where("entry_date <= last_seen").withColumn("year", years)
    left = _days_in_year(year, "first_seen", F.col("entry_date"))
    lost = ill.withColumns({"days": _days_in_year(year, "first_seen", F.col("last_seen")), "left": left}).groupBy(
        "feature", "year", F.col(group_col).alias("__group")).agg(
        F.count_if(F.col("left") == 0).alias("people_lost"), F.sum(F.col("days") - F.col("left")).alias("days_lost"),
        F.count_if((F.year("entry_date") == year) & (F.col("entry_date") > F.col("first_seen"))).alias("cases"))

    every = everyone.withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    same = (every["feature"] == lost["feature"]) & (every["year"] == lost["year"]) & every[group_col].eqNullSafe(lost["__group"])
    people, days, cases = (F.coalesce(c, F.lit(0)) for c in ("people_lost", "days_lost", "cases"))
    found = every.join(lost, same, "left").select(
        every["feature"], every["year"], every[group_col], (F.col("people") - people).alias("n_persons"),
        (every["days"] - days).alias("person_days"), cases.alias("n_cases"))
    return found.where("n_persons > 0").withColumn("rate_per_1000", F.lit(365250) * F.col("n_cases") / F.col("person_days"))


def survival(followed: DataFrame) -> DataFrame:
    """Kaplan-Meier curves: one row per ``feature`` and number of ``days`` at which someone dies.

    ``followed`` has one row per feature and person with ``days`` and ``died``. It is reduced to one row per feature and
    number of days first, so the windows are bounded by the calendar.
    """
    ends = followed.groupBy("feature", "days").agg(F.count(F.lit(1)).alias("__ended"), F.count_if("died").alias("n_deaths"))
    rest = Window.partitionBy("feature").orderBy(F.desc("days"))
    steps = ends.withColumn("n_at_risk", F.sum("__ended").over(rest)).where("n_deaths > 0")
    so_far = Window.partitionBy("feature").orderBy("days")
    # A product as the sum of logarithms; when everyone at risk dies, no one is left afterwards.
    alive = F.exp(F.sum(F.when(F.col("n_deaths") < F.col("n_at_risk"), F.log1p(-F.col("n_deaths") / F.col("n_at_risk")))).over(so_far))
    return steps.select("feature", "days", "n_at_risk", "n_deaths",
                        F.when(F.col("n_deaths") == F.col("n_at_risk"), 0.0).otherwise(alive).alias("survival"))
