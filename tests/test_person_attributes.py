"""Person attributes and surveys on small hand-built tables (all values made up for the test)."""

import datetime as dt

from cohortspark.catalog.presets import preset
from cohortspark.omop import person_attributes as pa
from cohortspark.omop import surveys

D = dt.date(2021, 5, 1)
T = dt.datetime(2021, 5, 1, 10, 30)
CONCEPT = "concept_id long, concept_name string, vocabulary_id string, concept_code string, concept_class_id string"


def test_deaths_and_causes(spark):
    death = spark.createDataFrame([(1, D, 10), (2, D, 99), (3, D, None)],
                                  "person_id long, death_date date, cause_concept_id long")
    concept = spark.createDataFrame([(10, "Heart failure", "SNOMED", "x", "c")], CONCEPT)
    assert sorted(tuple(r) for r in pa.deaths(death).collect()) == [(1, D), (2, D), (3, D)]
    causes = {r[0]: r[2] for r in pa.death_causes(death, concept).collect()}
    assert causes == {1: "Heart failure", 2: None, 3: None}
    with_date = death.withColumn("death_cause_date", death["death_date"] + 1)
    assert {r[1] for r in pa.death_causes(with_date, concept).collect()} == {D + dt.timedelta(days=1)}


def test_state_wear_study_genome(spark):
    ext = spark.createDataFrame([(1, "PIIState_TN")], "person_id long, state_of_residence_source_value string")
    assert pa.state_of_residence(ext).collect()[0]["state_of_residence_value"] == "PIIState_TN"
    wear = spark.createDataFrame([(1, "Yes", D, None)],
                                 "person_id long, resultsconsent_wear string, wear_consent_start_date date, "
                                 "wear_consent_end_date date")
    assert pa.wear_study(wear).columns == [
        "person_id", "wear_study_consent", "wear_study_consent_start_date", "wear_study_consent_end_date"]
    csp = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (2, 0, 1)],
                                "person_id long, has_fitbit long, has_whole_genome_variant long")
    assert sorted(r[0] for r in pa.genome_cohort(csp).collect()) == [1, 2]


def test_consent_date_through_closure(spark):
    concept = spark.createDataFrame([(5, "Consent PII", "PPI", "c", "Module"),
                                     (6, "Consent PII", "PPI", "c", "Question")], CONCEPT)
    ca = spark.createDataFrame([(5, 5), (5, 50), (5, 51), (6, 60)],
                               "ancestor_concept_id long, descendant_concept_id long")
    obs = spark.createDataFrame(
        [(1, 50, D, T, None), (1, 51, D - dt.timedelta(days=3), T, None), (2, 60, D, T, None)],
        "person_id long, observation_source_concept_id long, observation_date date, "
        "observation_datetime timestamp_ntz, value_as_string string")
    out = {r[0]: r[1] for r in pa.consent_date(obs, concept, ca).collect()}
    assert out == {1: D - dt.timedelta(days=3)}


def _zip_inputs(spark):
    obs = spark.createDataFrame(
        [(1, 1585250, D, T, "372**"), (2, 1585250, D, T, "Response removed"),
         (3, 1585250, D, T, "021**"), (4, 1585250, D, T, "37203"), (5, 1, D, T, "372**")],
        "person_id long, observation_source_concept_id long, observation_date date, "
        "observation_datetime timestamp_ntz, value_as_string string")
    zmap = spark.createDataFrame(
        [(372, 0.1, 0.8, 50000.0, 0.1, 0.15, 0.05, 0.4, 2018), (21, 0.2, 0.7, 40000.0, 0.2, 0.25, 0.1, 0.6, 2018)],
        "zip3 long, fraction_assisted_income double, fraction_high_school_edu double, median_income double, "
        "fraction_no_health_ins double, fraction_poverty double, fraction_vacant_housing double, "
        "deprivation_index double, acs long")
    return obs, zmap


def test_deprivation_index_only_for_wearers(spark):
    obs, zmap = _zip_inputs(spark)
    csp = spark.createDataFrame([(1, 1, 0), (3, 0, 0)], "person_id long, has_fitbit long, has_whole_genome_variant long")
    out = [tuple(r) for r in pa.deprivation_index(obs, zmap, csp).collect()]
    assert out == [(1, D, 0.4)]


def test_socioeconomics_for_everyone_with_a_zip(spark):
    obs, zmap = _zip_inputs(spark)
    ext = spark.createDataFrame([(1, "PIIState_TN")], "person_id long, state_of_residence_source_value string")
    rows = {r["person_id"]: r for r in pa.socioeconomics(obs, zmap, ext).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1]["state_of_residence"] == "PIIState_TN" and rows[3]["state_of_residence"] is None
    assert rows[3]["deprivation_index"] == 0.6 and rows[1]["american_community_survey_year"] == 2018


def test_survey_answers(spark):
    ds = spark.createDataFrame(
        [(1, 1585857, "Smoked 100 cigarettes?", "Yes", T), (1, 1585375, "Income?", "50k", T),
         (2, 42, "Other", "x", T)],
        "person_id long, question_concept_id long, question string, answer string, survey_datetime timestamp_ntz")
    p = preset("SmokingData")
    out = surveys.survey_preset(ds, p).collect()
    assert [tuple(r) for r in out] == [(1, "Smoked 100 cigarettes?", "Yes", T.date())]
    assert out[0].asDict().keys() == {"person_id", "smoking_survey_question", "smoking_survey_response",
                                      "smoking_entry_date"}
    long = {(r["feature"], r["person_id"]) for r in surveys.all_survey_answers(ds).collect()}
    assert long == {("smoking_entry_date", 1), ("income_entry_date", 1)}
