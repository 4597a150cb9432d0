"""Late files, bad flags, odd text and growing tables: small made-up inputs with known results."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortspark.functions.schema import conform_schema
from cohortspark.omop import vitals
from cohortspark.operators.joins import broadcast_if_small
from cohortspark.sources.extract import read_extract, write_extract
from cohortspark.sources.tables import Tables
from cohortspark.streaming import daily


def add_file(df, folder, days_old=0):
    """Write ``df`` as one more file of a table folder, dated ``days_old`` days back."""
    staged = tempfile.mkdtemp()
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    part = next(f for f in os.listdir(staged) if f.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, part)
    os.rename(os.path.join(staged, part), target)
    then = datetime.now().timestamp() - 86400 * days_old
    os.utime(target, (then, then))


def minutes(spark, day, schema):
    return spark.createDataFrame([(1, datetime(2024, 1, day, 9), 50)], schema)


@pytest.mark.parametrize("job, table, schema", [
    (daily.stream_wear_time, "steps_intraday", daily.STEPS_SCHEMA),
    (daily.stream_daily_hr, "heart_rate_minute_level", daily.HEART_RATE_SCHEMA),
])
def test_old_files_count_and_default_state_resumes(spark, job, table, schema):
    landing = tempfile.mkdtemp()
    folder = os.path.join(landing, f"{table}.parquet")
    add_file(minutes(spark, 2, schema), folder)
    assert [r.date for r in job(spark, landing).collect()] == [date(2024, 1, 2)]
    add_file(minutes(spark, 1, schema), folder, days_old=30)
    assert sorted(r.date for r in job(spark, landing).collect()) == [date(2024, 1, 1), date(2024, 1, 2)]


def test_old_encounter_files_count(spark):
    landing = tempfile.mkdtemp()

    def visits(person, day):
        return spark.createDataFrame([(person, date(2024, 1, day), "EHR site 1")], "person_id long, visit_end_date date, src_id string")

    for name, column, _ in daily.ENCOUNTER_SOURCES:
        add_file(visits(1, 5).withColumnRenamed("visit_end_date", column), os.path.join(landing, f"{name}.parquet"))
    assert daily.stream_last_encounter(spark, landing).count() == 1
    add_file(visits(2, 3), os.path.join(landing, "visit_occurrence.parquet"), days_old=30)
    add_file(visits(1, 4), os.path.join(landing, "visit_occurrence.parquet"), days_old=20)
    assert {tuple(r) for r in daily.stream_last_encounter(spark, landing).collect()} == {(1, date(2024, 1, 5)), (2, date(2024, 1, 3))}


def test_extract_keeps_every_text(spark):
    texts = [None, "", '""', '"', "a,b", "line\nbreak", " edge ", "\\", "plain"]
    folder = os.path.join(tempfile.mkdtemp(), "extract")
    write_extract(spark.createDataFrame(list(enumerate(texts)), "id long, value string"), folder)
    loaded = read_extract(spark, folder, {"id": "bigint", "value": "string"})
    assert [r.value for r in loaded.orderBy("id").collect()] == texts


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", ["bigint", "double", "date", "timestamp"])
def test_text_that_does_not_convert_fails(spark, ansi, kind):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception):
            conform_schema(spark.createDataFrame([("abc",)], "x string"), {"x": kind}).collect()
        assert conform_schema(spark.createDataFrame([(None,)], "x string"), {"x": kind}).first().x is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_sizes_are_measured_anew_when_a_table_grows(spark):
    folder = tempfile.mkdtemp()
    below = os.path.join(folder, "concept.parquet", "part=1")
    add_file(spark.range(3), below)
    table = os.path.join(folder, "concept.parquet")

    def hinted():
        return "isBroadcastable=true" in str(broadcast_if_small(spark.read.parquet(table), 5)._jdf.queryExecution().logical()) or \
            "broadcast" in str(broadcast_if_small(spark.read.parquet(table), 5)._jdf.queryExecution().logical()).lower()

    assert hinted() and Tables(spark, folder).row_count("concept") == 3
    add_file(spark.range(9), below)
    assert not hinted() and Tables(spark, folder).row_count("concept") == 12


def test_cohort_builder_vitals_follow_the_tree(spark):
    """Two seeds in a made-up tree, a look-alike path and a null value."""
    tree = spark.createDataFrame([
        (1, 3036277, "9.1", "height [measurement_rank1]", 1, 1), (2, 101, "9.1.2", "standing", 1, 1),
        (3, 3023540, "9.3", "height [measurement_rank1]", 1, 1), (12, 102, "9.12", "other", 1, 1), (4, 103, "9.3.4", "lying", 1, 1),
    ], "id long, concept_id long, path string, full_text string, is_standard int, is_selectable int")
    rows = [(1, 101, 170.0, 8582), (2, 102, 1.0, 8582), (3, 103, None, None), (4, 3023540, 180.0, 5)]
    measurement = spark.createDataFrame(rows, "person_id long, measurement_concept_id long, value_as_number double, unit_concept_id long").withColumn(
        "measurement_date", F.lit(date(2024, 1, 1)))
    concept = spark.createDataFrame([(8582, "centimeter")], "concept_id long, concept_name string")
    found = {(r.person_id, r.height, r.unit_concept_name) for r in vitals.heights(measurement, tree, concept).collect()}
    assert found == {(1, 170.0, "centimeter"), (3, None, None), (4, 180.0, None)}
