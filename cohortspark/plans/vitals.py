"""Blood-pressure jobs, the hypertension phenotype and the flagship cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog.presets import preset
from ..omop import vitals
from ..omop.phenotypes import hypertension as hypertension_phenotype
from ..operators.feature import event_feature
from ..operators.merge import merge_features
from ..session import work_dir
from ..sources.tables import Tables
from .conditions import hf_hospitalizations


def blood_pressure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systolic-diastolic pairs recorded at the same moment."""
    t = Tables(spark, data_dir)
    return event_feature(vitals.blood_pressure_pairs(t["measurement"]), date_col="measurement_date")


def first_high_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first date with a pair at or above 140/90."""
    t = Tables(spark, data_dir)
    return vitals.first_high_bp(t["measurement"]).where(F.col("person_id").isNotNull())


def hypertension_cohort(t: Tables) -> DataFrame:
    return hypertension_phenotype(t["drug_exposure"], t["concept"], t["measurement"])


def hypertension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypertension onset: first anti-hypertensive or first high BP pair."""
    return hypertension_cohort(Tables(spark, data_dir))


def hypertension_hf_hospitalization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """For each hypertensive person, the first HF hospitalization within a year of onset.

    The cohort is the hypertension phenotype; the feature is heart-failure
    hospitalizations range-joined to onset +-365 days and reduced to the
    first; the wide table keeps cohort members with a feature row. The table
    is written to ``out_dir`` (default: a new folder under the session's
    checkpoint folder) and returned as read back from there; an existing
    ``out_dir`` is replaced only with ``overwrite``.
    """
    t = Tables(spark, data_dir)
    cohort = hypertension_cohort(t)
    p = preset("FirstHfHospitalizationData")
    feature = event_feature(
        hf_hospitalizations(t, p.date_col),
        date_col=p.date_col,
        aggregate="first",
        anchor=cohort,
        anchor_range=[-365, 365],
        anchor_date_col="hypertension_entry_date",
    )
    wide = merge_features(
        cohort, [("hf_hospitalization", feature)], anchor_date_col="hypertension_entry_date",
        keep=[p.date_col],
    )
    path = out_dir or work_dir(spark, "cohorts/hypertension_hf_hospitalization", fresh=True)
    wide.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return spark.read.parquet(path)


_PAIRS = """
WITH s AS (SELECT person_id, measurement_datetime AS ts, value_as_number AS v FROM measurement
           WHERE measurement_source_value IN ('8480-6', '8459-0', '271649006')
             AND measurement_datetime IS NOT NULL),
     d AS (SELECT person_id, measurement_datetime AS ts, value_as_number AS v FROM measurement
           WHERE measurement_source_value IN ('8462-4', '8453-3', '271650006')
             AND measurement_datetime IS NOT NULL),
     pairs AS (SELECT s.person_id, CAST(s.ts AS DATE) AS measurement_date,
                      s.v AS bp_systolic, d.v AS bp_diastolic
               FROM s JOIN d ON s.person_id = d.person_id AND s.ts = d.ts)"""

BLOOD_PRESSURE_PAIRS_SQL = _PAIRS + """
SELECT DISTINCT * FROM pairs WHERE person_id IS NOT NULL
"""

FIRST_HIGH_BP_SQL = _PAIRS + """
SELECT person_id, min(measurement_date) AS measurement_date FROM pairs
WHERE bp_systolic >= 140 AND bp_diastolic >= 90 AND person_id IS NOT NULL
GROUP BY person_id
"""

_TERMS = ", ".join(
    "('" + term.replace("'", "''") + "')" for term in preset("FirstAntiHypertensivesData").codes
)

_HTN = _PAIRS + f""",
  terms(term) AS (VALUES {_TERMS}),
  drugs AS (SELECT d.person_id, min(d.drug_exposure_start_date) AS dt
            FROM drug_exposure d JOIN concept c ON d.drug_concept_id = c.concept_id
            WHERE c.concept_id <> 0 AND EXISTS (
              SELECT 1 FROM terms WHERE lower(c.concept_name) LIKE '%' || terms.term || '%')
            GROUP BY d.person_id),
  bp AS (SELECT person_id, min(measurement_date) AS dt FROM pairs
         WHERE bp_systolic >= 140 AND bp_diastolic >= 90 GROUP BY person_id),
  htn AS (SELECT person_id, min(dt) AS hypertension_entry_date
          FROM (SELECT * FROM drugs UNION ALL SELECT * FROM bp)
          WHERE person_id IS NOT NULL GROUP BY person_id)"""

HYPERTENSION_SQL = _HTN + """
SELECT * FROM htn
"""

HYPERTENSION_HF_HOSPITALIZATION_SQL = _HTN + """,
  hf AS (SELECT co.person_id, v.visit_start_date AS d
         FROM condition_occurrence co
         JOIN concept c ON co.condition_source_concept_id = c.concept_id
         JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
         WHERE c.vocabulary_id LIKE 'ICD%' AND v.visit_concept_id IN (9201, 9203)
           AND (co.condition_type_concept_id = 38000200 OR co.condition_status_concept_id = 4230359)
           AND ((c.vocabulary_id = 'ICD9CM' AND (co.condition_source_value LIKE '425'
                 OR co.condition_source_value LIKE '425.%' OR co.condition_source_value LIKE '428'
                 OR co.condition_source_value LIKE '428.%'))
             OR (c.vocabulary_id = 'ICD10CM' AND (co.condition_source_value LIKE 'I42'
                 OR co.condition_source_value LIKE 'I42.%' OR co.condition_source_value LIKE 'I50'
                 OR co.condition_source_value LIKE 'I50.%'))))
SELECT h.person_id, h.hypertension_entry_date, min(hf.d) AS first_hf_hospitalization_entry_date
FROM htn h JOIN hf ON hf.person_id = h.person_id
 AND hf.d BETWEEN h.hypertension_entry_date - 365 AND h.hypertension_entry_date + 365
GROUP BY h.person_id, h.hypertension_entry_date
"""


def bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded body-mass-index values, selected through the cohort builder's concept tree."""
    t = Tables(spark, data_dir)
    return vitals.bmi(t["measurement"], t["cb_criteria"])


def heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded body heights with unit names."""
    t = Tables(spark, data_dir)
    return vitals.heights(t["measurement"], t["cb_criteria"], t["concept"])


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded body weights with unit names."""
    t = Tables(spark, data_dir)
    return vitals.weights(t["measurement"], t["cb_criteria"], t["concept"])


def systolic_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded systolic blood pressures by standard concept."""
    t = Tables(spark, data_dir)
    return vitals.systolic_bp(t["measurement"], t["cb_criteria"])


def diastolic_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded diastolic blood pressures by standard concept."""
    t = Tables(spark, data_dir)
    return vitals.diastolic_bp(t["measurement"], t["cb_criteria"])


def ejection_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recorded left-ventricular ejection fractions."""
    t = Tables(spark, data_dir)
    return vitals.ejection_fraction(t["measurement"], t["cb_criteria"])


def _tree_sql(columns: str, seeds: list[int]) -> str:
    return f"""
WITH roots AS (
  SELECT DISTINCT CAST(id AS VARCHAR) AS root FROM cb_criteria
  WHERE concept_id IN ({", ".join(map(str, seeds))}) AND full_text LIKE '%_rank1]%'),
members AS (
  SELECT concept_id FROM cb_criteria JOIN roots ON list_contains(string_split(path, '.'), root)
  WHERE is_standard = 1 AND is_selectable = 1)
SELECT {columns} FROM measurement m LEFT JOIN concept u ON m.unit_concept_id = u.concept_id
WHERE m.measurement_concept_id IN (SELECT concept_id FROM members)
"""


BMI_SQL = _tree_sql("person_id, measurement_date, value_as_number AS bmi", vitals.BMI_SEEDS)
HEIGHTS_SQL = _tree_sql(
    "person_id, measurement_date, value_as_number AS height, concept_name AS unit_concept_name", vitals.HEIGHT_SEEDS)
WEIGHTS_SQL = _tree_sql(
    "person_id, measurement_date AS weight_entry_date, value_as_number AS weight_value, concept_name AS weight_unit",
    vitals.WEIGHT_SEEDS)
SYSTOLIC_BP_SQL = _tree_sql(
    "person_id, CAST(measurement_datetime AS DATE) AS measurement_date, value_as_number", vitals.SYSTOLIC_SEEDS)
DIASTOLIC_BP_SQL = _tree_sql(
    "person_id, CAST(measurement_datetime AS DATE) AS measurement_date, value_as_number", vitals.DIASTOLIC_SEEDS)
EJECTION_FRACTION_SQL = _tree_sql(
    "person_id, measurement_date, value_as_number AS ef", vitals.EJECTION_FRACTION_SEEDS)
