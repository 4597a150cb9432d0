"""Wearable jobs against DuckDB SQL, plus hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from cohortspark.plans import wearables

from .conftest import assert_same, duck, sf_dir

CASES = [
    (wearables.wear_time, wearables.WEAR_TIME_SQL),
    (wearables.wear_minutes_hr, wearables.WEAR_MINUTES_HR_SQL),
    (wearables.daily_hr, wearables.DAILY_HR_SQL),
    (wearables.sdann, wearables.SDANN_SQL),
    (wearables.bout_cadence, wearables.BOUT_CADENCE_SQL),
    (wearables.resting_hr, wearables.RESTING_HR_SQL),
    (wearables.cadence_pattern, wearables.CADENCE_PATTERN_SQL),
    (wearables.wake_intervals, wearables.WAKE_INTERVALS_SQL),
    (wearables.hr_zones, wearables.HR_ZONES_SQL),
    (wearables.daily_activity, wearables.DAILY_ACTIVITY_SQL),
    (wearables.daily_sleep, wearables.DAILY_SLEEP_SQL),
    (wearables.deep_sleep_segments, wearables.DEEP_SLEEP_SEGMENTS_SQL),
    (wearables.sleep_level_first, wearables.SLEEP_LEVEL_FIRST_SQL),
    (wearables.sleep_level_last, wearables.SLEEP_LEVEL_LAST_SQL),
    (wearables.clean_activity, wearables.CLEAN_ACTIVITY_SQL),
    (wearables.clean_sleep, wearables.CLEAN_SLEEP_SQL),
    (wearables.activity_attrition, wearables.ACTIVITY_ATTRITION_SQL),
    (wearables.sleep_attrition, wearables.SLEEP_ATTRITION_SQL),
    (wearables.wearable_study_activity, wearables.WEARABLE_STUDY_ACTIVITY_SQL),
    (wearables.wearable_study_sleep, wearables.WEARABLE_STUDY_SLEEP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_wearable_job_matches_sql(spark, folder, job, sql):
    d = sf_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


STEPS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("steps", T.LongType()),
])
HR = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("heart_rate_value", T.LongType()),
])


def ts(h, m, day=1):
    return dt.datetime(2022, 3, day, h, m)


def test_daily_sleep_rejects_other_text(spark):
    schema = "person_id long, sleep_date date, is_main_sleep string, minute_in_bed long, " \
        "minute_asleep long, minute_after_wakeup long, minute_awake long, minute_restless long, " \
        "minute_deep long, minute_light long, minute_rem long, minute_wake long"
    rows = [(1, dt.date(2022, 1, 1), "True") + (None,) * 9]
    from cohortspark.wearables.sleep import daily_sleep
    with pytest.raises(Exception):
        daily_sleep(spark.createDataFrame(rows, schema)).collect()


def test_wearable_study_both_halves(spark, scratch_dir):
    import os

    d = sf_dir("sf0.01")
    act, slp = wearables.wearable_study(spark, d, os.path.join(scratch_dir, "study"))
    assert_same(act, duck(d), wearables.WEARABLE_STUDY_ACTIVITY_SQL)
    assert_same(slp, duck(d), wearables.WEARABLE_STUDY_SLEEP_SQL)
