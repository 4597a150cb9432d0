"""Catalog-wide jobs (every preset of a kind at once) and single-preset jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import icd_codes, terms
from ..catalog.presets import (
    CONDITIONS,
    HOSPITALIZATIONS,
    INPATIENT,
    LABS,
    MEDICATIONS,
    PROCEDURES,
    SLEEP_LEVELS,
    Preset,
    preset,
)
from ..omop import catalog_features, clinical
from ..operators.feature import event_feature
from ..sources.tables import Tables


def medication_preset_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First exposure date of every person for every medication preset."""
    t = Tables(spark, data_dir)
    return catalog_features.medication_first_dates(t["drug_exposure"], t["concept"], MEDICATIONS)


def lab_preset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All results of every lab preset: feature, person, date, value, unit."""
    t = Tables(spark, data_dir)
    return catalog_features.lab_values(t["measurement"], t["concept"], LABS)


def procedure_preset_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of every procedure preset: all dates or each person's first."""
    t = Tables(spark, data_dir)
    return catalog_features.procedure_dates(t["procedure_occurrence"], t["concept"], PROCEDURES)


def inpatient_preset_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First inpatient diagnosis date of every person for every inpatient preset."""
    t = Tables(spark, data_dir)
    return catalog_features.inpatient_first_dates(
        t["condition_occurrence"], t["concept"], t["visit_occurrence"], INPATIENT
    )


def hospitalization_preset_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of every hospitalization preset: all dates, or each person's first."""
    t = Tables(spark, data_dir)
    return catalog_features.hospitalization_dates(
        t["condition_occurrence"], t["concept"], t["visit_occurrence"], HOSPITALIZATIONS
    )


def sleep_preset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of every sleep-level preset as one long table."""
    return catalog_features.sleep_segments(Tables(spark, data_dir)["sleep_level"], SLEEP_LEVELS)


#: Diabetes code and term sets, catalogued without presets of their own.
DIABETES_DIAGNOSES = {
    "first_diabetes_t1_diagnosis_date": icd_codes.DIABETES_T1,
    "first_diabetes_t2_diagnosis_date": icd_codes.DIABETES_T2,
}
DIABETES_DRUGS = {
    "first_diabetes_t1_drug_date": terms.DIABETES_T1,
    "first_diabetes_t2_drug_date": terms.DIABETES_T2,
}


def diabetes_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First type 1 and type 2 diabetes diagnosis and drug dates per person.

    One long table ``(feature, person_id, entry_date)``: diagnoses by the
    ICD pattern sets (vocabulary of the source concept), drugs by name terms.
    """
    t = Tables(spark, data_dir)
    dx = catalog_features.condition_first_dates(
        t["condition_occurrence"], t["concept"],
        [Preset(name, "condition", "first", name, codes) for name, codes in DIABETES_DIAGNOSES.items()],
    )
    rx = catalog_features.medication_first_dates(
        t["drug_exposure"], t["concept"],
        [Preset(name, "medication", "first", name, codes) for name, codes in DIABETES_DRUGS.items()],
    )
    return dx.unionByName(rx)


def all_cabg(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dates of coronary artery bypass grafts, by CPT-4 code."""
    t = Tables(spark, data_dir)
    p = preset("AllCabgData")
    ev = clinical.procedures(t["procedure_occurrence"], t["concept"], p.codes, p.date_col)
    return event_feature(ev, date_col=p.date_col)


def first_statins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first statin exposure, found by drug-name terms."""
    t = Tables(spark, data_dir)
    p = preset("FirstStatinsData")
    ev = clinical.medications(t["drug_exposure"], t["concept"], p.codes, p.date_col)
    return event_feature(ev, date_col=p.date_col, aggregate="first")


# --- Test SQL (DuckDB), generated from the catalog as plain LIKE joins. ---


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _values(rows) -> str:
    return ",\n    ".join("(" + ", ".join(_q(str(x)) for x in r) + ")" for r in rows)


def _condition_patterns():
    for p in CONDITIONS:
        if p.reduction != "first":
            continue
        for key, vocab in (("icd9", "ICD9CM"), ("icd10", "ICD10CM")):
            for pattern in p.codes.get(key) or []:
                yield (p.date_col, vocab, pattern)


CONDITION_PRESET_FIRST_DATES_SQL = f"""
WITH pats(feature, vocab, pattern) AS (VALUES
    {_values(_condition_patterns())})
SELECT pats.feature, co.person_id, min(co.condition_start_date) AS entry_date
FROM condition_occurrence co
JOIN concept c ON co.condition_source_concept_id = c.concept_id
JOIN pats ON c.vocabulary_id = pats.vocab AND co.condition_source_value LIKE pats.pattern
WHERE co.person_id IS NOT NULL
GROUP BY pats.feature, co.person_id
"""


def _med_terms():
    for p in MEDICATIONS:
        for term in p.codes:
            yield (p.date_col, term.lower())


MEDICATION_TERM_VALUES = _values(_med_terms())

MEDICATION_PRESET_FIRST_DATES_SQL = f"""
WITH terms(feature, term) AS (VALUES
    {MEDICATION_TERM_VALUES}),
feats AS (SELECT DISTINCT c.concept_id, terms.feature FROM concept c
          JOIN terms ON lower(c.concept_name) LIKE '%' || terms.term || '%'
          WHERE c.concept_id <> 0)
SELECT f.feature, d.person_id, min(d.drug_exposure_start_date) AS entry_date
FROM drug_exposure d JOIN feats f ON d.drug_concept_id = f.concept_id
WHERE d.person_id IS NOT NULL
GROUP BY f.feature, d.person_id
"""


def _lab_names():
    for p in LABS:
        for name in p.codes["concept_names"]:
            yield (p.value_name, name)


LAB_PRESET_VALUES_SQL = f"""
WITH names(feature, name) AS (VALUES
    {_values(_lab_names())})
SELECT DISTINCT n.feature, m.person_id, m.measurement_date AS entry_date,
       m.value_as_number AS value, m.unit_source_value AS unit
FROM measurement m JOIN concept c ON m.measurement_concept_id = c.concept_id
JOIN names n ON c.concept_name = n.name
WHERE m.value_as_number IS NOT NULL AND m.person_id IS NOT NULL
"""


def _proc_codes():
    for p in PROCEDURES:
        for code in p.codes:
            yield (p.date_col, p.reduction, code)


PROCEDURE_PRESET_DATES_SQL = f"""
WITH codes(feature, reduction, code) AS (VALUES
    {_values(_proc_codes())}),
hits AS (SELECT DISTINCT k.feature, k.reduction, p.person_id, p.procedure_date
         FROM procedure_occurrence p
         JOIN concept c ON p.procedure_source_concept_id = c.concept_id
         JOIN codes k ON c.vocabulary_id = 'CPT4' AND c.concept_code LIKE k.code
         WHERE p.person_id IS NOT NULL)
SELECT feature, person_id, procedure_date AS entry_date FROM hits WHERE reduction = 'all'
UNION ALL
SELECT feature, person_id, min(procedure_date) FROM hits WHERE reduction = 'first'
GROUP BY feature, person_id
"""

ALL_CABG_SQL = """
SELECT DISTINCT p.person_id, p.procedure_date AS all_cabg_entry_date
FROM procedure_occurrence p JOIN concept c ON p.procedure_source_concept_id = c.concept_id
WHERE c.vocabulary_id = 'CPT4' AND p.person_id IS NOT NULL AND c.concept_code IN
  ('33510', '33511', '33512', '33513', '33514', '33516', '33517', '33518', '33519', '33521',
   '33522', '33523', '33533', '33534', '33535', '33536')
"""

FIRST_STATINS_SQL = """
SELECT d.person_id, min(d.drug_exposure_start_date) AS first_statins_entry_date
FROM drug_exposure d JOIN concept c ON d.drug_concept_id = c.concept_id
WHERE d.person_id IS NOT NULL AND c.concept_id <> 0 AND (
  lower(c.concept_name) LIKE '%atorvastatin%' OR lower(c.concept_name) LIKE '%lipitor%'
  OR lower(c.concept_name) LIKE '%simvastatin%' OR lower(c.concept_name) LIKE '%zocor%'
  OR lower(c.concept_name) LIKE '%rosuvastatin%' OR lower(c.concept_name) LIKE '%crestor%'
  OR lower(c.concept_name) LIKE '%pravastatin%' OR lower(c.concept_name) LIKE '%pravachol%'
  OR lower(c.concept_name) LIKE '%fluvastatin%' OR lower(c.concept_name) LIKE '%lescol%'
  OR lower(c.concept_name) LIKE '%lovastatin%' OR lower(c.concept_name) LIKE '%mevacor%'
  OR lower(c.concept_name) LIKE '%vytorin%' OR lower(c.concept_name) LIKE '%caduet%')
GROUP BY d.person_id
"""


def _coded_patterns(presets):
    for p in presets:
        for key, vocab in (("icd9", "ICD9CM"), ("icd10", "ICD10CM")):
            for pattern in (p.codes or {}).get(key) or []:
                yield (p.date_col, p.reduction, vocab, pattern)


INPATIENT_PRESET_FIRST_DATES_SQL = f"""
WITH pats(feature, reduction, vocab, pattern) AS (VALUES
    {_values(_coded_patterns(INPATIENT))})
SELECT pats.feature, co.person_id, min(co.condition_start_date) AS entry_date
FROM condition_occurrence co
JOIN concept c ON co.condition_source_concept_id = c.concept_id
JOIN pats ON c.vocabulary_id = pats.vocab AND co.condition_source_value LIKE pats.pattern
LEFT JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
WHERE co.person_id IS NOT NULL
  AND (co.condition_type_concept_id BETWEEN 38000200 AND 38000214
       OR v.visit_concept_id IN (9201, 9203))
GROUP BY pats.feature, co.person_id
"""

_UNCODED = " UNION ALL ".join(
    f"SELECT '{p.date_col}' AS feature, '{p.reduction}' AS reduction, NULL AS vocab, NULL AS pattern"
    for p in HOSPITALIZATIONS if p.codes is None
)

HOSPITALIZATION_PRESET_DATES_SQL = f"""
WITH pats(feature, reduction, vocab, pattern) AS (VALUES
    {_values(_coded_patterns(HOSPITALIZATIONS))}),
hosp AS (SELECT co.person_id, v.visit_start_date AS d, c.vocabulary_id AS vocab,
                co.condition_source_value AS code
         FROM condition_occurrence co
         JOIN concept c ON co.condition_source_concept_id = c.concept_id
         JOIN visit_occurrence v ON co.visit_occurrence_id = v.visit_occurrence_id
         WHERE co.person_id IS NOT NULL AND c.vocabulary_id LIKE 'ICD%'
           AND v.visit_concept_id IN (9201, 9203)
           AND (co.condition_type_concept_id = 38000200
                OR co.condition_status_concept_id = 4230359)),
hits AS (SELECT DISTINCT p.feature, p.reduction, h.person_id, h.d FROM hosp h
         JOIN pats p ON h.vocab = p.vocab AND h.code LIKE p.pattern
         UNION
         SELECT u.feature, u.reduction, h.person_id, h.d FROM hosp h, ({_UNCODED}) u)
SELECT feature, person_id, d AS entry_date FROM hits WHERE reduction = 'all'
UNION ALL
SELECT feature, person_id, min(d) FROM hits WHERE reduction = 'first' GROUP BY feature, person_id
"""


def _sleep_sql(p) -> str:
    levels = ", ".join(f"'{lvl}'" for lvl in p.codes)
    main = " AND is_main_sleep = 'true'" if p.options.get("main_only") else ""
    seg = f"""SELECT DISTINCT person_id, sleep_date, start_datetime AS sleep_datetime,
               duration_in_min AS sleep_duration, is_main_sleep = 'true' AS is_main_sleep,
               level AS sleep_level
        FROM sleep_level WHERE level IN ({levels}){main}"""
    if p.reduction == "all":
        return f"SELECT '{p.name}' AS feature, * FROM ({seg})"
    direction = "ASC" if p.reduction == "first" else "DESC"
    return f"""SELECT '{p.name}' AS feature, person_id, sleep_date, sleep_datetime, sleep_duration,
               is_main_sleep, sleep_level FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id, sleep_date
                                     ORDER BY sleep_datetime {direction}, sleep_duration,
                                              sleep_level) AS rn
        FROM ({seg})) WHERE rn = 1"""


SLEEP_PRESET_SEGMENTS_SQL = "\nUNION ALL\n".join(_sleep_sql(p) for p in SLEEP_LEVELS) + "\n"


def _diabetes_patterns():
    for feature, codes in DIABETES_DIAGNOSES.items():
        for key, vocab in (("icd9", "ICD9CM"), ("icd10", "ICD10CM")):
            for pattern in codes.get(key) or []:
                yield (feature, vocab, pattern)


def _diabetes_terms():
    for feature, words in DIABETES_DRUGS.items():
        for word in words:
            yield (feature, word.lower())


DIABETES_FIRST_DATES_SQL = f"""
WITH pats(feature, vocab, pattern) AS (VALUES
    {_values(_diabetes_patterns())}),
terms(feature, term) AS (VALUES
    {_values(_diabetes_terms())}),
feats AS (SELECT DISTINCT c.concept_id, terms.feature FROM concept c
          JOIN terms ON lower(c.concept_name) LIKE '%' || terms.term || '%'
          WHERE c.concept_id <> 0)
SELECT pats.feature, co.person_id, min(co.condition_start_date) AS entry_date
FROM condition_occurrence co
JOIN concept c ON co.condition_source_concept_id = c.concept_id
JOIN pats ON c.vocabulary_id = pats.vocab AND co.condition_source_value LIKE pats.pattern
WHERE co.person_id IS NOT NULL
GROUP BY pats.feature, co.person_id
UNION ALL
SELECT f.feature, d.person_id, min(d.drug_exposure_start_date)
FROM drug_exposure d JOIN feats f ON d.drug_concept_id = f.concept_id
WHERE d.person_id IS NOT NULL
GROUP BY f.feature, d.person_id
"""
