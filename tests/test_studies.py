"""Tables that combine device data, health records and surveys equal their SQL; small cases by hand."""

from datetime import date, timedelta

import pytest

from cohortspark.omop.surveys import latest_answers
from cohortspark.operators.feature import event_feature
from cohortspark.plans import conditions, episodes, studies
from cohortspark.wearables.outcomes import activity_around_stays, baseline_steps, condition_followup
from cohortspark.wearables.panel import day_panel

from .conftest import assert_same, duck, sf_dir

JOBS = [
    (studies.participant_covariates, studies.PARTICIPANT_COVARIATES_SQL),
    (studies.wearable_day_panel, studies.WEARABLE_DAY_PANEL_SQL),
    (studies.activity_around_hospital_stay, studies.ACTIVITY_AROUND_HOSPITAL_STAY_SQL),
    (studies.activity_condition_followup, studies.ACTIVITY_CONDITION_FOLLOWUP_SQL),
    (episodes.condition_incidence, episodes.CONDITION_INCIDENCE_SQL),
    (episodes.condition_survival, episodes.CONDITION_SURVIVAL_SQL),
    (episodes.medication_eras, episodes.MEDICATION_ERAS_SQL),
    (episodes.hospital_readmissions, episodes.HOSPITAL_READMISSIONS_SQL),
]
DAY = date(2020, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_equals_sql(spark, folder, job, sql):
    result = job(spark, sf_dir(folder))
    if folder == "sf0.1":
        assert result.count() > 0
    assert_same(result, duck(sf_dir(folder)), sql)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_matched_controls(spark, folder):
    found = episodes.heart_failure_matched_controls(spark, sf_dir(folder)).collect()
    con = duck(sf_dir(folder))
    born = {p: key for p, *key in con.sql("SELECT person_id, year_of_birth, sex_at_birth_concept_id FROM person").fetchall()}
    seen = {p: days for p, *days in con.sql("SELECT person_id, min(visit_start_date), max(visit_start_date) FROM visit_occurrence GROUP BY 1").fetchall()}
    ill = {p: d for p, d in con.sql(conditions.HEART_FAILURE_SQL).fetchall()}
    assert {r.person_id: r.heart_failure_entry_date for r in found} == {p: d for p, d in ill.items() if p in born}

    def fits(control, case):
        return control not in ill and control in seen and born[control] == born[case] and seen[control][0] <= ill[case] <= seen[control][1]

    listed = [c for r in found for c in r.controls]
    assert len(listed) == len(set(listed)) > 0
    assert all(len(r.controls) <= 4 and r.controls == sorted(r.controls) and all(fits(c, r.person_id) for c in r.controls) for r in found)
    unfilled = [r.person_id for r in found if len(r.controls) < 4]
    assert not [(c, p) for c in born.keys() - set(listed) for p in unfilled if fits(c, p)]


def test_latest_answers(spark):
    # Made-up answers: the last day with any counts; an undated or null answer never does.
    rows = [(1, 1585857, "q", "Yes", "2020-01-01"), (1, 1585857, "q", "b", "2020-02-01"), (1, 1585857, "q", "", "2020-02-01"),
            (1, 1585857, "q", None, "2020-03-01"), (1, 1585860, "q", "Skip", None), (2, 1585860, "q", "Skip", "2020-01-01")]
    answers = spark.createDataFrame(rows, "person_id long, question_concept_id long, question string, answer string, t string")
    found = {r["person_id"]: r for r in latest_answers(answers.selectExpr("* except (t)", "cast(t as timestamp_ntz) survey_datetime")).collect()}
    assert found[1]["smoking"] == ["", "b"] and found[1]["smoking_current"] is None
    assert found[2]["smoking_current"] == ["Skip"] and found[2]["smoking"] is None


def test_stay_windows(spark):
    stays = spark.createDataFrame([(1, DAY, DAY + timedelta(5)), (2, DAY, DAY), (3, DAY, DAY)],
                                  "person_id long, visit_start_date date, discharge_date date")
    offsets = {-31: 1, -30: 10, -1: 20, 0: 1, 5: 1, 6: 40, 35: 60, 36: 1}
    days = spark.createDataFrame([(1, DAY + timedelta(n), s) for n, s in offsets.items()] + [(1, DAY - timedelta(1), 60), (2, DAY, 5)],
                                 "person_id long, date date, steps long")
    found = activity_around_stays(stays, days).collect()
    assert [(r["person_id"], r["days_before"], r["steps_before"], r["days_after"], r["steps_after"]) for r in found] == [(1, 2, 30, 2, 50)]


def test_followup_outcomes(spark):
    days = spark.createDataFrame([(p, DAY + timedelta(n), s) for p in (1, 2) for n, s in ((0, 10), (29, 30), (30, 99))],
                                 "person_id long, date date, steps long")
    start = DAY + timedelta(29)
    seen = spark.createDataFrame([(1, start + timedelta(10)), (2, start)], "person_id long, last_seen date")
    diagnoses = spark.createDataFrame([("ill", 1, start), ("later", 1, start + timedelta(10)), ("beyond", 1, start + timedelta(11))],
                                      "feature string, person_id long, entry_date date")
    found = condition_followup(baseline_steps(days), seen, diagnoses, ["ill", "later", "beyond", "never"]).collect()
    assert {r["feature"]: (r["person_id"], r["mean_steps"], r["diagnosed"], r["follow_up_days"]) for r in found} == {
        "later": (1, 20, True, 10), "beyond": (1, 20, False, 10), "never": (1, 20, False, 10)}


def test_panel_fails_on_unknown_sleep_flag(spark):
    folder = sf_dir("sf0.001")
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in (
        "activity_summary", "steps_intraday", "heart_rate_minute_level", "sleep_daily_summary")]
    # A deliberately wrong flag, on a row that no measure needs.
    tables[3] = tables[3].limit(1).selectExpr("* except (is_main_sleep, minute_asleep)", "'True' is_main_sleep", "cast(null as long) minute_asleep")
    with pytest.raises(Exception, match="is_main_sleep"):
        day_panel(*tables).collect()


def test_first_event_from_the_anchor_on(spark):
    events = spark.createDataFrame([(1, DAY - timedelta(1), "a"), (1, DAY, "c"), (1, DAY, "b"), (1, DAY + timedelta(9), "d"), (2, DAY, "e")],
                                   "person_id long, day date, value string")
    anchors = spark.createDataFrame([(1, DAY), (1, DAY + timedelta(2)), (1, DAY + timedelta(10))], "person_id long, anchor_date date")
    args = {"date_col": "day", "anchor": anchors, "aggregate": "first"}
    found = event_feature(events, anchor_range=[0, None], **args)
    bounded = event_feature(events, anchor_range=[0, 1000], **args)
    assert found.columns == [c for c in bounded.columns if c != "date_range_end"]
    assert sorted(found.collect()) == sorted(bounded.select(*found.columns).collect()) and found.count() == 2
    dates_alone = event_feature(events.drop("value"), anchor_range=[0, None], **args)
    assert sorted(dates_alone.collect()) == sorted(found.drop("value").collect())
