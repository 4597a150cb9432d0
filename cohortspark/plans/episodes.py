"""Jobs on the course of disease and care: new cases, survival, treatment periods and hospital admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog.presets import CONDITIONS, MEDICATIONS
from ..omop import episodes, rates
from ..omop.catalog_features import condition_first_dates
from ..omop.person import demographics
from ..operators.matching import match_controls
from ..session import cut_lineage
from ..sources.tables import Tables
from . import person as person_jobs
from . import presets
from .conditions import heart_failure
from .studies import first_death

FIRST_DIAGNOSES = [p for p in CONDITIONS if p.reduction == "first"]
#: Stands for an unknown date.
NO_DATE = "1900-01-01"


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """People at risk, new cases and rate per 1,000 person-years for every condition preset, calendar year and sex."""
    t = Tables(spark, data_dir)
    people = demographics(t["person"], t["concept"]).select("person_id", "sex")
    observed = rates.observed_people(t["visit_occurrence"]).join(people, "person_id")
    diagnoses = condition_first_dates(t["condition_occurrence"], t["concept"], FIRST_DIAGNOSES)
    return rates.incidence(observed, diagnoses, [p.date_col for p in FIRST_DIAGNOSES], "sex")


def condition_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Kaplan-Meier curve from the first diagnosis of every condition preset to death."""
    t = Tables(spark, data_dir)
    diagnoses = condition_first_dates(t["condition_occurrence"], t["concept"], FIRST_DIAGNOSES)
    seen = rates.observed_people(t["visit_occurrence"]).select("person_id", "last_seen")
    ends = seen.join(first_death(t["death"]), "person_id", "full")
    end = F.coalesce("death_entry_date", "last_seen")
    followed = diagnoses.where(F.col("entry_date") != F.lit(NO_DATE).cast("date")).join(ends, "person_id").select(
        "feature", F.datediff(end, "entry_date").alias("days"), F.col("death_entry_date").isNotNull().alias("died"))
    return rates.survival(followed.where("days >= 0"))


def medication_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous treatment periods of every person for every medication preset."""
    t = Tables(spark, data_dir)
    return episodes.medication_eras(t["drug_exposure"], t["concept"], MEDICATIONS)


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital admissions with transfers joined, the next admission, and whether it follows within 30 days."""
    return episodes.hospital_readmissions(Tables(spark, data_dir)["visit_occurrence"])


def heart_failure_matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each heart-failure patient up to four people of the same birth year and sex without the disease, observed at its onset."""
    t = Tables(spark, data_dir)
    group = ["year_of_birth", "sex_at_birth_concept_id"]
    people = t["person"].select("person_id", *group)
    patients = cut_lineage(heart_failure(spark, data_dir))
    cases = cut_lineage(patients.join(people, "person_id"))
    controls = people.join(patients, "person_id", "left_anti").join(rates.observed_people(t["visit_occurrence"]), "person_id")
    matched = match_controls(
        cases.select(F.col("person_id").alias("case_id"), F.col("heart_failure_entry_date").alias("day"), *group),
        controls.select(F.col("person_id").alias("control_id"), F.col("first_seen").alias("first_day"), F.col("last_seen").alias("last_day"), *group),
        group)
    lists = matched.groupBy(F.col("case_id").alias("person_id")).agg(F.sort_array(F.collect_list("control_id")).alias("controls"))
    return cases.join(lists, "person_id", "left").select(
        "person_id", "heart_failure_entry_date", *group, F.coalesce("controls", F.array().cast("array<bigint>")).alias("controls"))


# --- Test SQL (DuckDB): the same results stated independently. ---

_FEATURES = ", ".join(f"('{p.date_col}')" for p in FIRST_DIAGNOSES)

CONDITION_INCIDENCE_SQL = f"""
WITH d AS ({person_jobs.DEMOGRAPHICS_SQL}), dx AS ({presets.CONDITION_PRESET_FIRST_DATES_SQL}),
features(feature) AS (VALUES {_FEATURES}),
seen AS (SELECT person_id, min(visit_start_date) AS a, max(visit_start_date) AS b FROM visit_occurrence GROUP BY person_id),
risk AS (
  SELECT f.feature, d.sex, a, least(b, coalesce(entry_date, b)) AS b, entry_date
  FROM seen JOIN d USING (person_id) CROSS JOIN features f
  LEFT JOIN dx ON dx.person_id = seen.person_id AND dx.feature = f.feature
  WHERE b > a AND (entry_date IS NULL OR entry_date > a)),
years AS (
  SELECT *, greatest(a + 1, make_date(y, 1, 1)) AS first_day, least(b, make_date(y, 12, 31)) AS last_day
  FROM (SELECT *, CAST(unnest(generate_series(year(a), year(b))) AS INTEGER) AS y FROM risk))
SELECT feature, y AS year, sex, count(*) AS n_persons, CAST(sum(last_day - first_day + 1) AS BIGINT) AS person_days,
  count(*) FILTER (WHERE entry_date BETWEEN first_day AND last_day) AS n_cases,
  365250.0 * count(*) FILTER (WHERE entry_date BETWEEN first_day AND last_day) / sum(last_day - first_day + 1) AS rate_per_1000
FROM years WHERE first_day <= last_day GROUP BY ALL
"""

CONDITION_SURVIVAL_SQL = f"""
WITH dx AS ({presets.CONDITION_PRESET_FIRST_DATES_SQL}),
ends AS (
  SELECT feature, (SELECT min(death_date) FROM death x WHERE x.person_id = dx.person_id) AS death_date,
    (SELECT max(visit_start_date) FROM visit_occurrence v WHERE v.person_id = dx.person_id) AS seen, entry_date
  FROM dx WHERE entry_date <> DATE '1900-01-01'),
followed AS (SELECT feature, coalesce(death_date, seen) - entry_date AS days, death_date IS NOT NULL AS died FROM ends),
steps AS (
  SELECT feature, CAST(days AS INTEGER) AS days, count(*) AS n_deaths,
    (SELECT count(*) FROM followed r WHERE r.feature = f.feature AND r.days >= f.days) AS n_at_risk
  FROM followed f WHERE died AND days >= 0 GROUP BY feature, f.days)
SELECT feature, days, n_at_risk, n_deaths,
  product(1 - n_deaths / n_at_risk) OVER (PARTITION BY feature ORDER BY days) AS survival
FROM steps
"""

MEDICATION_ERAS_SQL = f"""
WITH terms(feature, term) AS (VALUES {presets.MEDICATION_TERM_VALUES}),
feats AS (SELECT DISTINCT concept_id, feature FROM concept JOIN terms ON lower(concept_name) LIKE '%' || term || '%' WHERE concept_id <> 0),
x AS (
  SELECT feature, person_id, drug_exposure_start_date AS a, greatest(drug_exposure_start_date, drug_exposure_end_date) AS b
  FROM drug_exposure JOIN feats ON drug_concept_id = concept_id),
days AS (SELECT DISTINCT feature, person_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM x),
breaks AS (
  SELECT *, day - lag(day, 1, day - 99) OVER (PARTITION BY feature, person_id ORDER BY day) > 31 AS opens FROM days),
eras AS (
  SELECT feature, person_id, min(day) AS era_start_date, max(day) AS era_end_date, count(*) AS days_covered
  FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY feature, person_id ORDER BY day) AS era FROM breaks)
  GROUP BY feature, person_id, era)
SELECT e.feature, e.person_id, era_start_date, era_end_date, count(*) AS n_exposures, days_covered
FROM eras e JOIN x ON e.feature = x.feature AND e.person_id = x.person_id AND a BETWEEN era_start_date AND era_end_date
GROUP BY ALL
"""

HOSPITAL_READMISSIONS_SQL = """
WITH stays AS (
  SELECT person_id, visit_start_date AS a, greatest(visit_start_date, visit_end_date) AS b
  FROM visit_occurrence WHERE visit_concept_id IN (9201, 9203)),
opening AS (
  SELECT DISTINCT person_id, a FROM stays s
  WHERE NOT EXISTS (FROM stays o WHERE o.person_id = s.person_id AND o.a < s.a AND o.b >= s.a)),
admissions AS (
  SELECT s.person_id, o.a AS admission_date, max(b) AS discharge_date, count(*) AS n_stays
  FROM stays s ASOF JOIN opening o ON s.person_id = o.person_id AND s.a >= o.a GROUP BY ALL),
next AS (SELECT *, lead(admission_date) OVER (PARTITION BY person_id ORDER BY admission_date) AS next_admission_date FROM admissions)
SELECT *, CAST(next_admission_date - discharge_date AS INTEGER) AS days_to_readmission,
  coalesce(next_admission_date - discharge_date <= 30, false) AS readmitted
FROM next
"""
