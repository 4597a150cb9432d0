"""Diagnosis, hospitalization and visit jobs, and the heart-failure phenotype."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import icd_codes
from ..catalog.presets import CONDITIONS, preset
from ..omop import clinical
from ..omop.catalog_features import condition_first_dates
from ..omop.phenotypes import heart_failure as heart_failure_phenotype
from ..operators.feature import event_feature
from ..operators.rank import limit_rows
from ..operators.sets import cohort_size
from ..sources.tables import Tables

ALL_CONDITION_COLUMNS = {
    "person_id": "bigint",
    "condition_start_entry_date": "date",
    "condition_source_value": "string",
}


def all_conditions_feature(t: Tables) -> DataFrame:
    """Every coded diagnosis event: person, date and the raw code, deduplicated."""
    p = preset("AllConditionsData")
    ev = clinical.conditions(
        t["condition_occurrence"], t["concept"], None, p.date_col, keep_code=True
    )
    return event_feature(ev, date_col=p.date_col, output_schema=ALL_CONDITION_COLUMNS)


def all_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coded diagnosis event as person, date and raw code, with no code filter."""
    return all_conditions_feature(Tables(spark, data_dir))


def first_afib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first atrial fibrillation diagnosis date."""
    t = Tables(spark, data_dir)
    p = preset("FirstAfibData")
    ev = clinical.conditions(t["condition_occurrence"], t["concept"], p.codes, p.date_col)
    return event_feature(ev, date_col=p.date_col, aggregate="first")


def first_hf_inpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first heart-failure diagnosis in an inpatient setting."""
    t = Tables(spark, data_dir)
    p = preset("FirstHfInpatientData")
    ev = clinical.inpatient_conditions(
        t["condition_occurrence"], t["concept"], t["visit_occurrence"], p.codes, p.date_col
    )
    return event_feature(ev, date_col=p.date_col, aggregate="first")


def outpatient_hf_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All heart-failure diagnoses in an outpatient setting, with date and raw code."""
    t = Tables(spark, data_dir)
    ev = clinical.outpatient_conditions(
        t["condition_occurrence"], t["concept"], t["visit_occurrence"], icd_codes.HEART_FAILURE
    )
    return event_feature(ev, date_col="condition_start_date")


def all_hospitalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hospitalization with a primary or final coded diagnosis, with the code."""
    t = Tables(spark, data_dir)
    p = preset("AllHospitalizationData")
    ev = clinical.hospitalizations(
        t["condition_occurrence"], t["concept"], t["visit_occurrence"], None, p.date_col,
        code_col=p.options["keep_code"],
    )
    return event_feature(ev, date_col=p.date_col)


def hf_hospitalizations(t: Tables, date_col: str = "hf_hospitalization_entry_date") -> DataFrame:
    return clinical.hospitalizations(
        t["condition_occurrence"], t["concept"], t["visit_occurrence"], icd_codes.HEART_FAILURE,
        date_col,
    )


def first_hf_hospitalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first hospitalization with a heart-failure diagnosis."""
    t = Tables(spark, data_dir)
    p = preset("FirstHfHospitalizationData")
    return event_feature(hf_hospitalizations(t, p.date_col), date_col=p.date_col, aggregate="first")


def hf_hospitalization_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people and distinct event rows of the HF hospitalization cohort."""
    t = Tables(spark, data_dir)
    p = preset("AllHfHospitalizationData")
    return cohort_size(event_feature(hf_hospitalizations(t, p.date_col), date_col=p.date_col))


def inpatient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates on which each person started an inpatient or emergency visit."""
    t = Tables(spark, data_dir)
    return event_feature(clinical.inpatient_visits(t["visit_occurrence"]), date_col="visit_start_date")


def heart_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-failure phenotype: one inpatient or two outpatient diagnoses."""
    t = Tables(spark, data_dir)
    co = t["condition_occurrence"].where(F.col("person_id").isNotNull())
    return heart_failure_phenotype(co, t["concept"], t["visit_occurrence"])


def condition_preset_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First diagnosis date of every person for every 'first' condition preset."""
    t = Tables(spark, data_dir)
    presets = [p for p in CONDITIONS if p.reduction == "first"]
    return condition_first_dates(t["condition_occurrence"], t["concept"], presets)


def capped_extract(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A development sample: at most ``n`` distinct rows of the all-conditions feature.

    The rows with the smallest (person, date, code) are taken, so the same
    input always gives the same rows; Spark computes this as a distributed
    top-n (each task keeps its own n best before one small final merge).
    """
    feature = all_conditions_feature(Tables(spark, data_dir))
    order = [
        F.col("person_id").asc_nulls_last(),
        F.col("condition_start_entry_date").asc_nulls_last(),
        F.col("condition_source_value").asc_nulls_last(),
    ]
    return limit_rows(feature, n, order)


# --- Test SQL (DuckDB): the same results stated independently. ---

_VOCAB = "JOIN concept c ON co.condition_source_concept_id = c.concept_id"
_HF_MATCH = """((c.vocabulary_id = 'ICD9CM' AND (co.condition_source_value LIKE '425'
      OR co.condition_source_value LIKE '425.%' OR co.condition_source_value LIKE '428'
      OR co.condition_source_value LIKE '428.%'))
  OR (c.vocabulary_id = 'ICD10CM' AND (co.condition_source_value LIKE 'I42'
      OR co.condition_source_value LIKE 'I42.%' OR co.condition_source_value LIKE 'I50'
      OR co.condition_source_value LIKE 'I50.%')))"""

ALL_CONDITIONS_SQL = f"""
SELECT DISTINCT co.person_id, co.condition_start_date AS condition_start_entry_date,
       co.condition_source_value
FROM condition_occurrence co {_VOCAB}
WHERE co.person_id IS NOT NULL AND co.condition_source_concept_id <> 0
"""

FIRST_AFIB_SQL = f"""
SELECT co.person_id, min(co.condition_start_date) AS first_afib_entry_date
FROM condition_occurrence co {_VOCAB}
WHERE co.person_id IS NOT NULL AND (
  (c.vocabulary_id = 'ICD9CM' AND co.condition_source_value IN ('427.3', '427.31', '427.32'))
  OR (c.vocabulary_id = 'ICD10CM' AND co.condition_source_value IN
      ('I48', 'I48.0', 'I48.1', 'I48.2', 'I48.3', 'I48.4', 'I48.9', 'I48.91', 'I48.92')))
GROUP BY co.person_id
"""

FIRST_HF_INPATIENT_SQL = f"""
SELECT co.person_id, min(co.condition_start_date) AS first_hf_inpatient_entry_date
FROM condition_occurrence co {_VOCAB}
LEFT JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
WHERE co.person_id IS NOT NULL AND {_HF_MATCH}
  AND (co.condition_type_concept_id BETWEEN 38000200 AND 38000214
       OR v.visit_concept_id IN (9201, 9203))
GROUP BY co.person_id
"""

OUTPATIENT_HF_CONDITIONS_SQL = f"""
SELECT DISTINCT co.person_id, co.condition_start_date, co.condition_source_value
FROM condition_occurrence co {_VOCAB}
LEFT JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
WHERE co.person_id IS NOT NULL AND {_HF_MATCH}
  AND (co.condition_type_concept_id BETWEEN 38000230 AND 38000244 OR v.visit_concept_id = 9202)
"""

_HOSP = f"""
FROM condition_occurrence co {_VOCAB}
JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
WHERE co.person_id IS NOT NULL AND c.vocabulary_id LIKE 'ICD%'
  AND v.visit_concept_id IN (9201, 9203)
  AND (co.condition_type_concept_id = 38000200 OR co.condition_status_concept_id = 4230359)"""

ALL_HOSPITALIZATIONS_SQL = f"""
SELECT DISTINCT co.person_id, v.visit_start_date AS hospitalization_entry_date,
       co.condition_source_value AS hospitalization_icd_code
{_HOSP}
"""

FIRST_HF_HOSPITALIZATION_SQL = f"""
SELECT co.person_id, min(v.visit_start_date) AS first_hf_hospitalization_entry_date
{_HOSP} AND {_HF_MATCH}
GROUP BY co.person_id
"""

HF_HOSPITALIZATION_COHORT_SIZE_SQL = f"""
WITH hf AS (SELECT DISTINCT co.person_id, v.visit_start_date AS d {_HOSP} AND {_HF_MATCH})
SELECT count(DISTINCT person_id) AS n_persons, count(*) AS n_rows FROM hf
"""

INPATIENT_VISITS_SQL = """
SELECT DISTINCT person_id, visit_start_date FROM visit_occurrence
WHERE visit_concept_id IN (9201, 9203) AND person_id IS NOT NULL
"""

HEART_FAILURE_SQL = f"""
WITH rows AS (
  SELECT co.person_id, co.condition_start_date AS d,
         (co.condition_type_concept_id BETWEEN 38000200 AND 38000214
          OR v.visit_concept_id IN (9201, 9203)) AS inp,
         (co.condition_type_concept_id BETWEEN 38000230 AND 38000244
          OR v.visit_concept_id = 9202) AS outp
  FROM condition_occurrence co {_VOCAB}
  LEFT JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
  WHERE co.person_id IS NOT NULL AND {_HF_MATCH}),
a AS (SELECT person_id, min(d) AS d FROM rows WHERE inp GROUP BY person_id),
od AS (SELECT DISTINCT person_id, d FROM rows WHERE outp),
b AS (SELECT person_id, d FROM (
        SELECT person_id, d, row_number() OVER (PARTITION BY person_id ORDER BY d) AS rn FROM od)
      WHERE rn = 2)
SELECT person_id, min(d) AS heart_failure_entry_date
FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
GROUP BY person_id HAVING min(d) IS NOT NULL
"""
