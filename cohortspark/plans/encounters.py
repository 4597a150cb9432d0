"""Encounter-history jobs: first, last, all and count of encounter days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..omop import encounters as enc
from ..sources.tables import Tables


def encounter_events(t: Tables) -> DataFrame:
    return enc.encounter_events(
        t["measurement"], t["condition_occurrence"], t["procedure_occurrence"],
        t["visit_occurrence"], t["drug_exposure"],
    )


def encounter_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first health-record encounter date."""
    return enc.encounter_first(encounter_events(Tables(spark, data_dir)))


def encounter_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest health-record encounter date."""
    return enc.encounter_last(encounter_events(Tables(spark, data_dir)))


def encounter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct encounter days per person."""
    return enc.encounter_dates(encounter_events(Tables(spark, data_dir)))


def encounter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct encounter days per person."""
    return enc.encounter_count(encounter_events(Tables(spark, data_dir)))


_EVENTS = """
WITH ev AS (
  SELECT person_id, measurement_date AS d FROM measurement
   WHERE lower(src_id) LIKE 'ehr site%'
  UNION ALL SELECT person_id, condition_start_date FROM condition_occurrence
   WHERE lower(src_id) LIKE 'ehr site%'
  UNION ALL SELECT person_id, procedure_date FROM procedure_occurrence
   WHERE lower(src_id) LIKE 'ehr site%'
  UNION ALL SELECT person_id, visit_end_date FROM visit_occurrence
   WHERE lower(src_id) LIKE 'ehr site%'
  UNION ALL SELECT person_id, drug_exposure_start_date FROM drug_exposure)"""

ENCOUNTER_FIRST_SQL = _EVENTS + """
SELECT person_id, min(d) AS first_medical_encounter_entry_date FROM ev GROUP BY person_id
"""

ENCOUNTER_LAST_SQL = _EVENTS + """
SELECT person_id, max(d) AS last_medical_encounter_entry_date FROM ev GROUP BY person_id
"""

ENCOUNTER_DATES_SQL = _EVENTS + """
SELECT DISTINCT person_id, d AS medical_encounter_entry_date FROM ev
"""

ENCOUNTER_COUNT_SQL = _EVENTS + """
SELECT person_id, count(*) AS len FROM (SELECT DISTINCT person_id, d FROM ev) GROUP BY person_id
"""
