"""Lab jobs against naive DuckDB SQL, on the regular and the odd test tables."""

import pytest

from cohortspark.plans import labs

from .conftest import assert_same, duck, sf_dir

CASES = [
    (labs.labs_of_inpatient_people, labs.LABS_OF_INPATIENT_PEOPLE_SQL),
    (labs.labs_near_inpatient_visit, labs.LABS_NEAR_INPATIENT_VISIT_SQL),
    (labs.labs_during_inpatient_visit, labs.LABS_DURING_INPATIENT_VISIT_SQL),
    (labs.lab_before_visit, labs.LAB_BEFORE_VISIT_SQL),
    (labs.lab_after_visit, labs.LAB_AFTER_VISIT_SQL),
    (labs.lab_nearest_visit, labs.LAB_NEAREST_VISIT_SQL),
    (labs.lab_window_min, labs.LAB_WINDOW_MIN_SQL),
    (labs.lab_window_max, labs.LAB_WINDOW_MAX_SQL),
    (labs.lab_window_median, labs.LAB_WINDOW_MEDIAN_SQL),
    (labs.lab_window_first, labs.LAB_WINDOW_FIRST_SQL),
    (labs.lab_window_last, labs.LAB_WINDOW_LAST_SQL),
    (labs.lab_window_closest, labs.LAB_WINDOW_CLOSEST_SQL),
    (labs.all_hgba1c, labs.ALL_HGBA1C_SQL),
    (labs.hba1c_person_quantiles, labs.HBA1C_PERSON_QUANTILES_SQL),
    (labs.heart_failure_baseline_creatinine, labs.HEART_FAILURE_BASELINE_CREATININE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lab_job_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
