"""Person and vital-sign jobs equal their SQL, on regular and on messy tables."""

import pytest

from cohortspark.plans import person, vitals

from .conftest import assert_same, duck, sf_dir

JOBS = [
    (person.demographics, person.DEMOGRAPHICS_SQL), (person.deaths, person.DEATHS_SQL),
    (person.death_causes, person.DEATH_CAUSES_SQL), (person.genome_cohort, person.GENOME_COHORT_SQL),
    (vitals.bmi, vitals.BMI_SQL), (vitals.heights, vitals.HEIGHTS_SQL), (vitals.weights, vitals.WEIGHTS_SQL),
    (vitals.systolic_bp, vitals.SYSTOLIC_BP_SQL), (vitals.diastolic_bp, vitals.DIASTOLIC_BP_SQL),
    (vitals.ejection_fraction, vitals.EJECTION_FRACTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_sql(spark, folder, job, sql):
    result = job(spark, sf_dir(folder))
    assert result.count() > 0
    assert_same(result, duck(sf_dir(folder)), sql)


def test_survey_answers(spark):
    found = person.survey_answers(spark, sf_dir("sf0.01"))
    assert found.count() > 0 and found.distinct().count() == found.count()
