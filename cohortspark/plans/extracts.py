"""Saved extracts: export an event table as CSV shards and load it back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.extract import read_extract, write_extract
from ..sources.tables import Tables
from .conditions import ALL_CONDITION_COLUMNS, all_conditions_feature


def condition_extract_dir(spark: SparkSession) -> str:
    """A new folder for an extract written without an explicit destination."""
    return work_dir(spark, "extracts/all_conditions", fresh=True)


def export_condition_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = True
) -> DataFrame:
    """Write all coded condition events as CSV shards and return the rows as
    read back from that folder.

    Given a folder, the export replaces an earlier extract there (``replace``,
    the default, asks for that); without one it writes to a new folder.
    """
    folder = out_dir or condition_extract_dir(spark)
    mode = "overwrite" if (out_dir and replace) else "errorifexists"
    write_extract(all_conditions_feature(Tables(spark, data_dir)), folder, mode=mode)
    return read_extract(spark, folder, ALL_CONDITION_COLUMNS, as_text=False)


def load_condition_extract(
    spark: SparkSession, data_dir: str, extract_dir: str | None = None
) -> DataFrame:
    """Load a saved condition extract (all text), restore its types, deduplicate.

    Without ``extract_dir`` the extract is first exported from the tables in
    ``data_dir``. Values that do not convert fail the job.
    """
    folder = extract_dir
    if folder is None:
        folder = condition_extract_dir(spark)
        write_extract(all_conditions_feature(Tables(spark, data_dir)), folder)
    return read_extract(spark, folder, ALL_CONDITION_COLUMNS, as_text=True).distinct()
