"""Named table scans over a folder of Parquet tables.

A health-record export is one Parquet dataset per table, ``<folder>/<name>.parquet``.
``Tables`` hands out lazy DataFrames for those names. Nothing is read until a
job runs, and Catalyst prunes columns and pushes filters into each scan, so a
two-column projection of ``measurement`` reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (a file or a directory of parts)."""
    return os.path.join(folder, f"{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a directory, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of sub-folders of ``path`` that hold a finished Spark write (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            sub = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(sub, "_SUCCESS")):
                out.append(sub.getName())
    return sorted(out)


# Schemas already inferred, by path, time, and size of all files below: inferring
# opens Parquet footers, which costs more than the rest of planning a small
# job. A table that is rewritten gets a new stamp and is inferred again.
_schemas: dict[tuple, object] = {}
_row_counts: dict[tuple, int] = {}


def _stamp(spark: SparkSession, path: str) -> tuple | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status, below = fs.getFileStatus(hpath), fs.getContentSummary(hpath)
    return (path, status.getModificationTime(), below.getLength(), below.getFileCount())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table as a lazy DataFrame."""
    path = table_path(folder, name)
    stamp = _stamp(spark, path)
    schema = _schemas.get(stamp) if stamp else None
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    if stamp:
        _schemas[stamp] = df.schema
    return df


class Tables:
    """Lazy, memoised access to the tables of one export folder.

    ``tables["measurement"]`` returns the same DataFrame object each time, so
    a job that uses a table twice gives Spark one scan node to reuse.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def row_count(self, name: str) -> int:
        """Rows of a table; Parquet answers this from its footers without reading data.

        Remembered by the table's path, size and modification time.
        """
        if name not in self._counts:
            stamp = _stamp(self.spark, table_path(self.folder, name))
            if stamp is not None and stamp in _row_counts:
                self._counts[name] = _row_counts[stamp]
            else:
                self._counts[name] = self[name].count()
                if stamp is not None:
                    _row_counts[stamp] = self._counts[name]
        return self._counts[name]

    def register_views(self, names) -> None:
        """Expose the named tables to ``spark.sql`` as temporary views."""
        for name in names:
            self[name].createOrReplaceTempView(name)
