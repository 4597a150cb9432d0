"""Analysis tables that bring device data, health records and surveys together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog.presets import CONDITIONS, SURVEYS
from ..omop import clinical, encounters, person_attributes
from ..omop.catalog_features import condition_first_dates
from ..omop.person import date_of_birth, demographics
from ..omop.surveys import latest_answers
from ..sources.tables import Tables
from ..wearables import activity, cleaning, outcomes, panel
from . import person as person_jobs
from . import presets, wearables


def first_death(death: DataFrame) -> DataFrame:
    """``person_id, death_entry_date``: the earliest date reported."""
    return person_attributes.deaths(death).groupBy("person_id").agg(F.min("death_entry_date").alias("death_entry_date"))


def participant_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per person to adjust studies by: demographics, death and the latest survey answers."""
    t = Tables(spark, data_dir)
    people = demographics(t["person"], t["concept"])
    return people.join(first_death(t["death"]), "person_id", "left").join(
        latest_answers(t["ds_survey"]), "person_id", "left")


def wearable_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, wear time, heart rate, its variability, cadence and main sleep of every person and day."""
    t = Tables(spark, data_dir)
    return panel.day_panel(
        t["activity_summary"], t["steps_intraday"], t["heart_rate_minute_level"], t["sleep_daily_summary"])


def activity_around_hospital_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device wearers' daily steps in the month before and the month after every inpatient or emergency stay."""
    t = Tables(spark, data_dir)
    stays = clinical.hospital_stays(t["visit_occurrence"])
    days = activity.daily_activity(t["activity_summary"]).where("steps is not null").select("person_id", "date", "steps")
    return outcomes.activity_around_stays(stays, days)


def activity_condition_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline steps, follow-up time and outcome of device wearers for every condition preset."""
    t = Tables(spark, data_dir)
    days = cleaning.clean_activity(
        t["activity_summary"], t["steps_intraday"], date_of_birth(t["person"]), people_rows=t.row_count("person"))
    seen = encounters.encounter_last(
        encounters.ehr_dates(t["visit_occurrence"], "visit_end_date").unionByName(
            encounters.ehr_dates(t["condition_occurrence"], "condition_start_date")), "last_seen")
    # A death ends follow-up; without an encounter there is none to end.
    seen = seen.where("last_seen is not null").join(first_death(t["death"]), "person_id", "left").select(
        "person_id", F.least("last_seen", "death_entry_date").alias("last_seen"))
    firsts = [p for p in CONDITIONS if p.reduction == "first"]
    diagnoses = condition_first_dates(t["condition_occurrence"], t["concept"], firsts)
    return outcomes.condition_followup(outcomes.baseline_steps(days), seen, diagnoses, [p.date_col for p in firsts])


# --- Test SQL (DuckDB): the same results stated independently. ---

_LATEST = """
  (SELECT list_sort(list(DISTINCT answer)) FROM ds_survey s
   WHERE s.person_id = d.person_id AND question_concept_id = {question} AND answer IS NOT NULL
     AND CAST(survey_datetime AS DATE) = (
       SELECT max(CAST(survey_datetime AS DATE)) FROM ds_survey l
       WHERE l.person_id = d.person_id AND question_concept_id = {question} AND answer IS NOT NULL)) AS {name}"""

PARTICIPANT_COVARIATES_SQL = f"""
WITH d AS ({person_jobs.DEMOGRAPHICS_SQL})
SELECT d.*, (SELECT min(death_date) FROM death x WHERE x.person_id = d.person_id) AS death_entry_date,
  {",".join(_LATEST.format(question=p.codes[0], name=p.date_col.removesuffix("_entry_date")) for p in SURVEYS)}
FROM d
"""

WEARABLE_DAY_PANEL_SQL = f"""
WITH a AS (SELECT person_id, date, max(steps) AS steps FROM activity_summary GROUP BY ALL),
  s AS (SELECT person_id, sleep_date AS date, max(minute_asleep) AS minute_asleep FROM sleep_daily_summary
        WHERE is_main_sleep = 'true' GROUP BY ALL),
  w AS ({wearables.WEAR_TIME_SQL}), m AS ({wearables.WEAR_MINUTES_HR_SQL}), h AS ({wearables.DAILY_HR_SQL}),
  v AS (SELECT * RENAME (sdann_date AS date) FROM ({wearables.SDANN_SQL})),
  b AS (SELECT * RENAME (bout_cadence_date AS date) FROM ({wearables.BOUT_CADENCE_SQL})),
  r AS ({wearables.RESTING_HR_SQL})
SELECT * FROM a FULL JOIN s USING (person_id, date) FULL JOIN w USING (person_id, date)
  FULL JOIN m USING (person_id, date) FULL JOIN h USING (person_id, date) FULL JOIN v USING (person_id, date)
  FULL JOIN b USING (person_id, date) FULL JOIN r USING (person_id, date)
"""

ACTIVITY_AROUND_HOSPITAL_STAY_SQL = """
WITH stays AS (
  SELECT person_id, visit_start_date, greatest(visit_start_date, max(visit_end_date)) AS discharge_date
  FROM visit_occurrence WHERE visit_concept_id IN (9201, 9203) GROUP BY person_id, visit_start_date),
days AS (SELECT DISTINCT * FROM activity_summary WHERE steps IS NOT NULL),
near AS (
  SELECT s.*, d.date, d.steps, d.date < visit_start_date AS before FROM stays s JOIN days d ON s.person_id = d.person_id
   AND (visit_start_date - d.date BETWEEN 1 AND 30 OR d.date - discharge_date BETWEEN 1 AND 30))
SELECT person_id, visit_start_date, discharge_date,
  count(DISTINCT date) FILTER (WHERE before) AS days_before, avg(steps) FILTER (WHERE before) AS steps_before,
  count(DISTINCT date) FILTER (WHERE NOT before) AS days_after, avg(steps) FILTER (WHERE NOT before) AS steps_after
FROM near GROUP BY ALL
"""

ACTIVITY_CONDITION_FOLLOWUP_SQL = f"""
WITH clean AS ({wearables.CLEAN_ACTIVITY_SQL}),
starts AS (SELECT person_id, min(date) + 29 AS start_date FROM clean GROUP BY person_id),
base AS (SELECT person_id, start_date, avg(steps) AS mean_steps FROM clean JOIN starts USING (person_id)
         WHERE date <= start_date GROUP BY ALL),
met AS (SELECT person_id, visit_end_date AS d FROM visit_occurrence WHERE lower(src_id) LIKE 'ehr site%'
        UNION ALL SELECT person_id, condition_start_date FROM condition_occurrence WHERE lower(src_id) LIKE 'ehr site%'),
seen AS (SELECT person_id, least(max(d), (SELECT min(death_date) FROM death x WHERE x.person_id = met.person_id)) AS last_seen
         FROM met WHERE d IS NOT NULL GROUP BY person_id),
dx AS ({presets.CONDITION_PRESET_FIRST_DATES_SQL}),
features(feature) AS (VALUES {", ".join(f"('{p.date_col}')" for p in CONDITIONS if p.reduction == "first")}),
followed AS (
  SELECT f.feature, b.*, last_seen, entry_date, coalesce(entry_date <= last_seen, false) AS diagnosed
  FROM base b JOIN seen USING (person_id) CROSS JOIN features f
  LEFT JOIN dx ON dx.person_id = b.person_id AND dx.feature = f.feature
  WHERE last_seen > start_date AND (entry_date IS NULL OR entry_date > start_date))
SELECT feature, person_id, start_date, mean_steps, diagnosed, CASE WHEN diagnosed THEN entry_date ELSE last_seen END AS end_date,
       CASE WHEN diagnosed THEN entry_date ELSE last_seen END - start_date AS follow_up_days
FROM followed
"""
