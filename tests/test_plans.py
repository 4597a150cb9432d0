"""Plan checks: no Python UDF, no cartesian product and no unpartitioned window in any job."""

import re

import pytest

from cohortspark.plans import (
    cohort, conditions, encounters, features, labs, person, presets, studies, vitals, wearables,
)

from .conftest import sf_dir

JOBS = [
    labs.labs_near_inpatient_visit, labs.labs_during_inpatient_visit, labs.lab_before_visit,
    labs.lab_nearest_visit, labs.lab_window_median, labs.lab_window_closest,
    labs.hba1c_person_quantiles, labs.heart_failure_baseline_creatinine,
    conditions.condition_preset_first_dates, conditions.heart_failure, conditions.first_hf_inpatient,
    conditions.all_hospitalizations, presets.medication_preset_first_dates, presets.lab_preset_values,
    presets.procedure_preset_dates, presets.inpatient_preset_first_dates,
    presets.hospitalization_preset_dates, presets.sleep_preset_segments,
    presets.diabetes_first_dates, encounters.encounter_count, vitals.blood_pressure_pairs,
    vitals.hypertension, person.demographics, wearables.wear_time, wearables.sdann,
    wearables.bout_cadence, wearables.resting_hr, wearables.cadence_pattern, wearables.hr_zones,
    wearables.sleep_level_first, wearables.clean_activity, wearables.clean_sleep,
    wearables.activity_attrition, wearables.sleep_attrition, features.event_feature,
    cohort.cohort_table,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, job):
    df = job(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    # A window with an empty partition spec would pull all rows into one task.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


@pytest.mark.parametrize("job, column, scans", [
    (conditions.heart_failure, "condition_start_date", 1),
    (conditions.first_hf_inpatient, "condition_start_date", 1),
    (conditions.outpatient_hf_conditions, "condition_start_date", 1),
    (presets.inpatient_preset_first_dates, "condition_start_date", 1),
    (presets.procedure_preset_dates, "procedure_date", 1),
    (presets.sleep_preset_segments, "duration_in_min", 1),
    (presets.hospitalization_preset_dates, "condition_status_concept_id", 2),
    (vitals.heights, "value_as_number", 0),
    (vitals.weights, "value_as_number", 0),
    (studies.wearable_day_panel, "heart_rate_value", 2),
], ids=lambda x: getattr(x, "__name__", None))
def test_scans_of_large_tables(spark, job, column, scans):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan)) == scans
