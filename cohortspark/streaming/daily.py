"""Incremental daily wearable measures and an incrementally merged encounter table.

Minute files keep arriving (devices sync late, so old days are backfilled
after newer ones). These jobs read them with Structured Streaming and keep
the daily tables current:

* ``stream_wear_time`` and ``stream_daily_hr`` keep one streaming aggregation
  keyed by (person, day). Its state lives in the query's checkpoint, so a
  stopped job resumes where it left off; there is no watermark, because a
  backfilled day must still count however late it arrives. Every micro-batch
  emits the (person, day) rows it changed (update mode).
* ``stream_last_encounter`` merges batches of health-record rows into a
  person-keyed table where dates only move later. Each batch is reduced to its
  latest date per person first.

Each micro-batch's output is written to a new attempt folder under
``<table>/batch_id=<n>``; a batch re-run after a failure writes the same rows
again, and readers take the newest finished attempt of each batch, so output
is exactly once even though the sink is plain Parquet and nothing is ever
deleted. Every ``MERGE_EVERY`` batches the jobs merge the table into a snapshot,
one row per key. A read takes the newest snapshot and the few batches after
it, however long the job has been running.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..omop.clinical import is_ehr_source
from ..operators.rank import top_one
from ..session import work_dir
from ..sources.tables import committed_subdirs, is_directory, table_path

STEPS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("steps", T.LongType()),
])
HEART_RATE_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("heart_rate_value", T.LongType()),
])


#: Input of one micro-batch.
BATCH_BYTES = 64 << 30


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files of table ``name``: a folder of Parquet files, or one file.

    Files are taken oldest first, up to ``BATCH_BYTES`` (or ``files_per_batch``
    files) per micro-batch. A file counts whatever its modification time:
    copies and restored backups keep old ones.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single file: a one-file glob under its folder.
    return reader.option("basePath", folder).parquet(path[:-1] + "[" + path[-1] + "]")


def _attempt_dir(folder: str) -> str:
    """A new attempt folder: time-ordered name, never reused."""
    return os.path.join(folder, f"attempt={time.time_ns():020d}{uuid.uuid4().hex[:8]}")


def _batch_writer(table: str, merge: Merge):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new attempt beside the old one; replays
        # are deterministic, so any finished attempt holds the same rows and
        # readers take the newest. Nothing is ever deleted.
        target = _attempt_dir(os.path.join(table, f"batch_id={batch_id}"))
        batch.write.mode("errorifexists").parquet(target)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            compact(batch.sparkSession, table, merge=merge)

    return write


def _finished_attempts(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """``{number: newest finished attempt path}`` of ``<prefix>=<number>`` sub-folders."""
    out = {}
    for name in _subdirs(spark, folder):
        if not name.startswith(prefix + "="):
            continue
        attempts = committed_subdirs(spark, os.path.join(folder, name))
        attempts = [a for a in attempts if a.startswith("attempt=")]
        if attempts:
            out[int(name.split("=", 1)[1])] = os.path.join(folder, name, max(attempts))
    return out


def _subdirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def _read_batches(spark: SparkSession, table: str, after: int | None = None, upto: int | None = None):
    """The finished batches of an update table, with a ``batch_id`` column.

    One scan over the chosen attempt folders; ``batch_id`` comes from the
    folder names (partition discovery under the table folder).
    """
    paths = [
        path
        for batch_id, path in sorted(_finished_attempts(spark, table, "batch_id").items())
        if not ((after is not None and batch_id <= after) or (upto is not None and batch_id > upto))
    ]
    if not paths:
        return None
    df = spark.read.option("basePath", table).parquet(*paths)
    return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("bigint"))


def _snapshots(table: str) -> str:
    return table.rstrip("/") + "_snapshots"


#: Batches after which a job merges them into a new snapshot. Writing one costs the whole table, so not every batch does.
MERGE_EVERY = 16

#: Makes one row per key out of a table's rows, which carry the ``batch_id`` that wrote them.
Merge = Callable[[DataFrame], DataFrame]


def latest_batch(*keys: str) -> Merge:
    """The row that the latest batch wrote for each key."""
    return lambda rows: top_one(rows, list(keys), [F.col("batch_id").desc()]).drop("batch_id")


def latest_date(rows: DataFrame) -> DataFrame:
    """Each person's latest date."""
    return rows.groupBy("person_id").agg(F.max("encounter_date").alias("encounter_date"))


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Latest written row per key of an update table (the table as of now)."""
    return _merged(spark, table, latest_batch(*keys))


def _merged(spark: SparkSession, table: str, merge: Merge, upto: int | None = None) -> DataFrame:
    """The table as of now, or of batch ``upto``: the newest snapshot merged with the batches after it."""
    snapshots = {n: path for n, path in _finished_attempts(spark, _snapshots(table), "upto").items() if upto is None or n <= upto}
    last = max(snapshots, default=None)
    rows = _read_batches(spark, table, after=last, upto=upto)
    if last is not None:
        snapshot = spark.read.parquet(snapshots[last]).withColumn("batch_id", F.lit(last).cast("bigint"))
        rows = snapshot if rows is None else rows.unionByName(snapshot)
    if rows is None:
        raise FileNotFoundError(f"no finished batch under {table}")
    return merge(rows)


def compact(spark: SparkSession, table: str, keys: list[str] | None = None, merge: Merge | None = None) -> int | None:
    """Write the current rows as a snapshot covering every finished batch.

    Rows are merged by ``merge``, or else the latest row for ``keys`` counts. The batch folders stay where they are;
    removing those the snapshot covers is left to whoever owns the storage. Returns the last batch covered.
    """
    upto = max(_finished_attempts(spark, table, "batch_id"), default=None)
    if upto is not None and upto not in _finished_attempts(spark, _snapshots(table), "upto"):
        rows = _merged(spark, table, merge or latest_batch(*keys), upto)
        # A crash may leave an unfinished snapshot behind, so each attempt has a folder of its own.
        rows.write.mode("errorifexists").parquet(_attempt_dir(os.path.join(_snapshots(table), f"upto={upto}")))
    return upto


def run_update_stream(
    aggregated: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start an update-mode stream that logs changed rows per person, day and batch into ``table``.

    With ``every`` (e.g. ``"5 minutes"``) the query keeps running and picks up
    new files at that interval; without it, it consumes what is there and stops.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(table, latest_batch("person_id", "date")))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def start_daily_stream(
    spark: SparkSession, data_dir: str, out_dir: str, measure: str, every: str = "5 minutes",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep a daily table (``measure``: ``wear_time`` or ``daily_hr``) current, forever.

    Returns the running query; read the table with ``current_rows(spark,
    <out_dir>/table, ["person_id", "date"])`` at any time.
    """
    if measure == "wear_time":
        source = stream_table(spark, data_dir, "steps_intraday", STEPS_SCHEMA, files_per_batch)
        updates = wear_time_updates(source)
    elif measure == "daily_hr":
        source = stream_table(spark, data_dir, "heart_rate_minute_level", HEART_RATE_SCHEMA, files_per_batch)
        updates = daily_hr_updates(source)
    else:
        raise ValueError(f"unknown daily measure {measure!r}")
    return run_update_stream(
        updates, os.path.join(out_dir, "table"), os.path.join(out_dir, "checkpoint"), every
    )


def wear_time_updates(steps: DataFrame) -> DataFrame:
    """Streaming aggregation: per (person, day) the 24 hourly step sums -> wear_time."""
    hour = F.hour("datetime")
    sums = [F.sum(F.when(hour == h, F.col("steps"))).alias(f"h{h}") for h in range(24)]
    daily = steps.groupBy("person_id", F.to_date("datetime").alias("date")).agg(*sums)
    worn = [F.coalesce((F.col(f"h{h}") > 0).cast("int"), F.lit(0)) for h in range(24)]
    total = worn[0]
    for w in worn[1:]:
        total = total + w
    return daily.select("person_id", "date", total.cast("bigint").alias("wear_time"))


def daily_hr_updates(heart_rate: DataFrame) -> DataFrame:
    """Streaming aggregation: per (person, day) min, max, mean, sample deviation."""
    hr = F.col("heart_rate_value")
    return heart_rate.groupBy("person_id", F.to_date("datetime").alias("date")).agg(
        F.min(hr).alias("min_daily_heart_rate"),
        F.max(hr).alias("max_daily_heart_rate"),
        F.avg(hr).alias("mean_daily_heart_rate"),
        F.stddev_samp(hr).alias("sd_daily_heart_rate"),
    )


#: Bumped whenever a job's streaming state changes shape, so a new version
#: never resumes from an incompatible checkpoint.
STATE_VERSION = "v2"


def _default_dir(spark: SparkSession, job: str, data_dir: str, tables: list[str]) -> str:
    """State folder for a job over a data folder.

    The name hashes the folder's path, so later runs resume where the last one
    stopped. A table that is a single file adds its size and modification
    time: when replaced, it starts anew instead of being mistaken for a file
    already consumed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = [data_dir.rstrip("/")]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            status = fs.getFileStatus(path)
            if status.isDirectory():
                continue
            stamp.append(f"{name}:{status.getLen()}:{status.getModificationTime()}")
    tag = hashlib.sha1("|".join(stamp).encode()).hexdigest()[:16]
    return work_dir(spark, f"streams/{job}/{STATE_VERSION}/{tag}")


def stream_wear_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep daily wear time current as step files arrive; return the table."""
    out = out_dir or _default_dir(spark, "wear_time", data_dir, ["steps_intraday"])
    steps = stream_table(spark, data_dir, "steps_intraday", STEPS_SCHEMA, files_per_batch)
    q = run_update_stream(wear_time_updates(steps), os.path.join(out, "table"), os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return current_rows(spark, os.path.join(out, "table"), ["person_id", "date"])


def stream_daily_hr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep daily heart-rate statistics current as minute files arrive; return the table."""
    out = out_dir or _default_dir(spark, "daily_hr", data_dir, ["heart_rate_minute_level"])
    hr = stream_table(spark, data_dir, "heart_rate_minute_level", HEART_RATE_SCHEMA, files_per_batch)
    q = run_update_stream(daily_hr_updates(hr), os.path.join(out, "table"), os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return current_rows(spark, os.path.join(out, "table"), ["person_id", "date"])


# Encounter sources: (table, date column, EHR-site rows only).
ENCOUNTER_SOURCES = [
    ("measurement", "measurement_date", True),
    ("condition_occurrence", "condition_start_date", True),
    ("procedure_occurrence", "procedure_date", True),
    ("visit_occurrence", "visit_end_date", True),
    ("drug_exposure", "drug_exposure_start_date", False),
]


def _write_latest(table: str):
    """Write each batch as one row per person, its latest date; output grows with the batch alone."""
    write = _batch_writer(table, latest_date)

    def reduce_(batch: DataFrame, batch_id: int) -> None:
        write(latest_date(batch.where(F.col("person_id").isNotNull())), batch_id)

    return reduce_


def last_encounters(spark: SparkSession, table: str, out_col: str = "last_medical_encounter_entry_date") -> DataFrame:
    """The current person-keyed table: each person's latest date."""
    try:
        return _merged(spark, table, latest_date).withColumnRenamed("encounter_date", out_col)
    except FileNotFoundError:
        return spark.createDataFrame([], f"person_id bigint, {out_col} date")


def stream_last_encounter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Merge new health-record batches into a person-keyed latest-encounter table.

    Each micro-batch is reduced to one row per person (its latest date), and
    every few batches are merged into the table: a new person is inserted, an
    existing person's date only moves later. Taking a maximum is idempotent,
    so replaying a batch after a restart changes nothing.
    """
    out = out_dir or _default_dir(
        spark, "last_encounter", data_dir, [name for name, _, _ in ENCOUNTER_SOURCES]
    )
    parts = None
    for name, date_col, ehr_only in ENCOUNTER_SOURCES:
        schema = spark.read.parquet(table_path(data_dir, name)).schema
        s = stream_table(spark, data_dir, name, schema, files_per_batch)
        if ehr_only:
            s = s.where(is_ehr_source(F.col("src_id")))
        s = s.select("person_id", F.col(date_col).alias("encounter_date"))
        parts = s if parts is None else parts.unionByName(s)
    table = os.path.join(out, "table")
    q = (
        parts.writeStream.foreachBatch(_write_latest(table))
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return last_encounters(spark, table)
