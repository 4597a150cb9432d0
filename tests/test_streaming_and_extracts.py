"""Streaming jobs (restart, late files, replay) and CSV extract round trips."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cohortspark.plans import conditions, extracts, encounters, wearables
from cohortspark.sources.extract import read_extract, write_extract
from cohortspark.streaming import daily

from .conftest import rows_of, sf_dir


def _split_table(src_dir: str, name: str, dst_dir: str, parts: int) -> list[str]:
    """Cut a table into row-ordered files, as late device syncs would deliver it."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _landing(tmp: str, name: str) -> tuple[str, str]:
    data_dir = os.path.join(tmp, "landing")
    table_dir = os.path.join(data_dir, f"{name}.parquet")
    os.makedirs(table_dir)
    return data_dir, table_dir


def _approx_equal(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v))
            else:
                assert u == v


@pytest.mark.parametrize("name,job,batch_job", [
    ("steps_intraday", daily.stream_wear_time, wearables.wear_time),
    ("heart_rate_minute_level", daily.stream_daily_hr, wearables.daily_hr),
])
def test_stream_survives_restart_and_late_files(spark, name, job, batch_job):
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    staging = os.path.join(tmp, "staging")
    os.makedirs(staging)
    files = _split_table(src, name, staging, 6)
    data_dir, table_dir = _landing(tmp, name)
    out = os.path.join(tmp, "out")
    # First run sees half the files, then stops.
    for f in files[:3]:
        os.rename(f, os.path.join(table_dir, os.path.basename(f)))
    job(spark, data_dir, out_dir=out).count()
    # The rest arrive later (including the backfilled days at the end).
    for f in files[3:]:
        os.rename(f, os.path.join(table_dir, os.path.basename(f)))
    job(spark, data_dir, out_dir=out)
    # A run with nothing new changes nothing.
    got = rows_of(job(spark, data_dir, out_dir=out))
    want = rows_of(batch_job(spark, src))
    _approx_equal(got, want)


def test_last_encounter_upsert_matches_batch(spark):
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    data_dir = os.path.join(tmp, "landing")
    for name, _, _ in daily.ENCOUNTER_SOURCES:
        table_dir = os.path.join(data_dir, f"{name}.parquet")
        os.makedirs(table_dir)
        _split_table(src, name, table_dir, 3)
    out = os.path.join(tmp, "out")
    got = rows_of(daily.stream_last_encounter(spark, data_dir, out_dir=out))
    again = rows_of(daily.stream_last_encounter(spark, data_dir, out_dir=out))
    want = rows_of(encounters.encounter_last(spark, src))
    assert got == want
    assert again == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_round_trip(spark, folder):
    d = sf_dir(folder)
    out = tempfile.mkdtemp()
    exported = rows_of(extracts.export_condition_extract(spark, d, out_dir=out))
    want = rows_of(conditions.all_conditions(spark, d))
    assert exported == want
    # Writing again replaces the earlier extract rather than adding to it.
    extracts.export_condition_extract(spark, d, out_dir=out)
    loaded = rows_of(extracts.load_condition_extract(spark, d, extract_dir=out))
    assert loaded == want


def test_extract_keeps_any_text(spark):
    texts = ["", None, "\x01", "\x01\x01", "a\x01", "\x01\n", " ", '"', ",", "a\r\nb", "\\"]
    folder = os.path.join(tempfile.mkdtemp(), "extract")
    write_extract(spark.createDataFrame(list(enumerate(texts)), "n int, t string"), folder)
    for as_text in (True, False):
        found = read_extract(spark, folder, {"n": "int", "t": "string"}, as_text).collect()
        assert [t for _, t in sorted(map(tuple, found))] == texts


def test_extract_load_fails_on_bad_values(spark):
    folder = tempfile.mkdtemp()
    # Made-up extract shard with a person id that is not a number.
    with open(os.path.join(folder, "part-00000.csv"), "w") as fh:
        fh.write("person_id,condition_start_entry_date,condition_source_value\n")
        fh.write("12,2020-01-02,I50.9\n")
        fh.write("x7,2020-01-03,I10\n")
    with pytest.raises(Exception):
        extracts.load_condition_extract(spark, "", extract_dir=folder).collect()
    bad_date = tempfile.mkdtemp()
    with open(os.path.join(bad_date, "part-00000.csv"), "w") as fh:
        fh.write("person_id,condition_start_entry_date,condition_source_value\n")
        fh.write("12,02/01/2020,I50.9\n")
    with pytest.raises(Exception):
        extracts.load_condition_extract(spark, "", extract_dir=bad_date).collect()


def test_replayed_batch_is_not_double_counted(spark):
    """A crash after a batch's output was written but before it was committed
    makes Spark replay that batch; the result must not change."""
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    staging = os.path.join(tmp, "staging")
    os.makedirs(staging)
    data_dir, table_dir = _landing(tmp, "heart_rate_minute_level")
    for f in _split_table(src, "heart_rate_minute_level", staging, 4):
        os.rename(f, os.path.join(table_dir, os.path.basename(f)))
    out = os.path.join(tmp, "out")
    daily.stream_daily_hr(spark, data_dir, out_dir=out).count()
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate the crash: forget that the last batch committed (marker and its checksum).
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    got = rows_of(daily.stream_daily_hr(spark, data_dir, out_dir=out))
    _approx_equal(got, rows_of(wearables.daily_hr(spark, src)))
    assert os.path.exists(os.path.join(commits, str(last)))


def test_running_stream_picks_up_new_files(spark):
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    staging = os.path.join(tmp, "staging")
    os.makedirs(staging)
    files = _split_table(src, "steps_intraday", staging, 3)
    data_dir, table_dir = _landing(tmp, "steps_intraday")
    os.rename(files[0], os.path.join(table_dir, os.path.basename(files[0])))
    out = os.path.join(tmp, "out")
    q = daily.start_daily_stream(spark, data_dir, out, "wear_time", every="1 second")
    try:
        q.processAllAvailable()
        for f in files[1:]:
            os.rename(f, os.path.join(table_dir, os.path.basename(f)))
        q.processAllAvailable()
    finally:
        q.stop()
    got = rows_of(daily.current_rows(spark, os.path.join(out, "table"), ["person_id", "date"]))
    assert got == rows_of(wearables.wear_time(spark, src))


def test_encounters_are_merged_into_a_snapshot(spark, monkeypatch):
    """A read takes the newest snapshot and the batches after it, not all batches."""
    monkeypatch.setattr(daily, "MERGE_EVERY", 4)
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    data_dir, out = os.path.join(tmp, "landing"), os.path.join(tmp, "out")
    for name, _, _ in daily.ENCOUNTER_SOURCES:
        table_dir = os.path.join(data_dir, f"{name}.parquet")
        os.makedirs(table_dir)
        _split_table(src, name, table_dir, 6)
    found = daily.stream_last_encounter(spark, data_dir, out_dir=out, files_per_batch=1)
    assert rows_of(found) == rows_of(encounters.encounter_last(spark, src))
    read = {f.split("/out/", 1)[1].split("/attempt=")[0] for f in found.inputFiles()}
    assert read == {"table_snapshots/upto=3", "table/batch_id=4", "table/batch_id=5"}


def test_unfinished_snapshot_is_written_again(spark):
    table = os.path.join(tempfile.mkdtemp(), "table")
    for batch, date in enumerate(["2020-01-02", "2020-01-01"]):
        daily._write_latest(table)(spark.sql(f"select 1L person_id, date'{date}' encounter_date"), batch)
    os.makedirs(os.path.join(table + "_snapshots", "upto=1", "attempt=0"))
    assert daily.compact(spark, table, merge=daily.latest_date) == 1
    assert [str(r[1]) for r in daily.last_encounters(spark, table).collect()] == ["2020-01-02"]


def test_encounter_merge_replay_changes_nothing(spark):
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    data_dir = os.path.join(tmp, "landing")
    for name, _, _ in daily.ENCOUNTER_SOURCES:
        table_dir = os.path.join(data_dir, f"{name}.parquet")
        os.makedirs(table_dir)
        _split_table(src, name, table_dir, 2)
    out = os.path.join(tmp, "out")
    first = rows_of(daily.stream_last_encounter(spark, data_dir, out_dir=out))
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate a crash after the last batch merged but before it committed.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = rows_of(daily.stream_last_encounter(spark, data_dir, out_dir=out))
    assert replayed == first == rows_of(encounters.encounter_last(spark, src))


def test_compacted_table_reads_the_same(spark):
    src = sf_dir("sf0.01")
    tmp = tempfile.mkdtemp()
    staging = os.path.join(tmp, "staging")
    os.makedirs(staging)
    files = _split_table(src, "steps_intraday", staging, 4)
    data_dir, table_dir = _landing(tmp, "steps_intraday")
    out = os.path.join(tmp, "out")
    table = os.path.join(out, "table")
    for f in files[:2]:
        os.rename(f, os.path.join(table_dir, os.path.basename(f)))
    daily.stream_wear_time(spark, data_dir, out_dir=out)
    assert daily.compact(spark, table, ["person_id", "date"]) is not None
    for f in files[2:]:
        os.rename(f, os.path.join(table_dir, os.path.basename(f)))
    got = rows_of(daily.stream_wear_time(spark, data_dir, out_dir=out))
    assert got == rows_of(wearables.wear_time(spark, src))
    daily.compact(spark, table, ["person_id", "date"])
    assert rows_of(daily.current_rows(spark, table, ["person_id", "date"])) == got
