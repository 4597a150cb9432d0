"""Diagnosis, drug, procedure, encounter, vitals and person jobs against DuckDB SQL."""

import pytest

from cohortspark.plans import conditions, encounters, features, person, presets, vitals

from .conftest import assert_same, duck, sf_dir

CASES = [
    (conditions.all_conditions, conditions.ALL_CONDITIONS_SQL),
    (conditions.first_afib, conditions.FIRST_AFIB_SQL),
    (conditions.first_hf_inpatient, conditions.FIRST_HF_INPATIENT_SQL),
    (conditions.outpatient_hf_conditions, conditions.OUTPATIENT_HF_CONDITIONS_SQL),
    (conditions.all_hospitalizations, conditions.ALL_HOSPITALIZATIONS_SQL),
    (conditions.first_hf_hospitalization, conditions.FIRST_HF_HOSPITALIZATION_SQL),
    (conditions.hf_hospitalization_cohort_size, conditions.HF_HOSPITALIZATION_COHORT_SIZE_SQL),
    (conditions.inpatient_visits, conditions.INPATIENT_VISITS_SQL),
    (conditions.heart_failure, conditions.HEART_FAILURE_SQL),
    (conditions.condition_preset_first_dates, presets.CONDITION_PRESET_FIRST_DATES_SQL),
    (presets.medication_preset_first_dates, presets.MEDICATION_PRESET_FIRST_DATES_SQL),
    (presets.lab_preset_values, presets.LAB_PRESET_VALUES_SQL),
    (presets.procedure_preset_dates, presets.PROCEDURE_PRESET_DATES_SQL),
    (presets.inpatient_preset_first_dates, presets.INPATIENT_PRESET_FIRST_DATES_SQL),
    (presets.hospitalization_preset_dates, presets.HOSPITALIZATION_PRESET_DATES_SQL),
    (presets.sleep_preset_segments, presets.SLEEP_PRESET_SEGMENTS_SQL),
    (presets.diabetes_first_dates, presets.DIABETES_FIRST_DATES_SQL),
    (presets.all_cabg, presets.ALL_CABG_SQL),
    (presets.first_statins, presets.FIRST_STATINS_SQL),
    (encounters.encounter_first, encounters.ENCOUNTER_FIRST_SQL),
    (encounters.encounter_last, encounters.ENCOUNTER_LAST_SQL),
    (encounters.encounter_dates, encounters.ENCOUNTER_DATES_SQL),
    (encounters.encounter_count, encounters.ENCOUNTER_COUNT_SQL),
    (vitals.blood_pressure_pairs, vitals.BLOOD_PRESSURE_PAIRS_SQL),
    (vitals.first_high_bp, vitals.FIRST_HIGH_BP_SQL),
    (vitals.hypertension, vitals.HYPERTENSION_SQL),
    (vitals.hypertension_hf_hospitalization, vitals.HYPERTENSION_HF_HOSPITALIZATION_SQL),
    (person.demographics, person.DEMOGRAPHICS_SQL),
    (features.event_feature, features.EVENT_FEATURE_SQL),
    (features.sql_event_feature, features.SQL_EVENT_FEATURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_capped_extract_is_a_stable_subset(spark):
    d = sf_dir("sf0.01")
    full = {tuple(r) for r in conditions.all_conditions(spark, d).collect()}
    first = [tuple(r) for r in conditions.capped_extract(spark, d).collect()]
    again = [tuple(r) for r in conditions.capped_extract(spark, d).collect()]
    assert len(first) == min(1000, len(full))
    assert len(set(first)) == len(first)
    assert set(first) <= full
    assert set(first) == set(again)


def test_declared_plan_equals_flagship_sql(spark):
    """A one-feature declared plan computes the hypertension / HF-hospitalization table."""
    from cohortspark.plans.cohort import build_cohort_table
    from cohortspark.sources.tables import Tables

    plan = {
        "cohort": {"source": "hypertension"},
        "features": [{"name": "hf", "source": "FirstHfHospitalizationData", "anchor": "cohort",
                      "range": [-365, 365], "aggregate": "first"}],
    }
    for folder in ("sf0.01", "odd"):
        d = sf_dir(folder)
        df = build_cohort_table(Tables(spark, d), plan, how="inner")
        assert_same(df, duck(d), vitals.HYPERTENSION_HF_HOSPITALIZATION_SQL)
