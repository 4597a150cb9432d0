"""Person-attribute jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..omop import person_attributes
from ..omop.person import demographics as demographics_table
from ..omop.surveys import all_survey_answers
from ..sources.tables import Tables


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person: date of birth and race, ethnicity and sex labels."""
    t = Tables(spark, data_dir)
    return demographics_table(t["person"], t["concept"])


DEMOGRAPHICS_SQL = """
SELECT p.person_id, CAST(p.birth_datetime AS DATE) AS date_of_birth,
       r.concept_name AS race, e.concept_name AS ethnicity, s.concept_name AS sex
FROM person p
LEFT JOIN concept r ON p.race_concept_id = r.concept_id AND r.concept_id <> 0
LEFT JOIN concept e ON p.ethnicity_concept_id = e.concept_id AND e.concept_id <> 0
LEFT JOIN concept s ON p.sex_at_birth_concept_id = s.concept_id AND s.concept_id <> 0
"""


def deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's recorded death dates; repeated reports of one date count once."""
    return person_attributes.deaths(Tables(spark, data_dir)["death"]).distinct()


def death_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and labelled causes of death."""
    t = Tables(spark, data_dir)
    return person_attributes.death_causes(t["death"], t["concept"]).distinct()


def genome_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with whole-genome sequence data."""
    return person_attributes.genome_cohort(Tables(spark, data_dir)["cb_search_person"])


def survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to the questions of every survey preset, dated by the survey."""
    return all_survey_answers(Tables(spark, data_dir)["ds_survey"])


DEATHS_SQL = "SELECT DISTINCT person_id, death_date AS death_entry_date FROM death"
DEATH_CAUSES_SQL = """
SELECT DISTINCT person_id, death_cause_date, concept_name AS death_cause_value
FROM death LEFT JOIN concept ON cause_concept_id = concept_id AND concept_id <> 0
"""
GENOME_COHORT_SQL = "SELECT DISTINCT person_id FROM cb_search_person WHERE has_whole_genome_variant = 1"
