"""Saved extracts: write an event table as CSV shards and read it back typed.

An extract is a folder of header-bearing CSV part files written by Spark in
parallel, one per output partition, so exporting scales with the cluster and
never funnels rows through one process. Reading takes a declared schema and
casts text to it with ANSI casts, so a value that does not convert fails the
job instead of turning into a silent null.

CSV quirks are handled explicitly: nulls are written as empty unquoted fields
and empty strings as a quoted ``""``; values with commas, quotes, newlines or
edge spaces are quoted and escaped by doubling quotes, so text round-trips
exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.schema import conform_schema, spark_type

#: Stands for a quoted empty field while reading. Text made up of this character alone is written with one more of it.
_EMPTY = "\x01"
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_extract(
    df: DataFrame, folder: str, mode: str = "errorifexists", partition_by: Sequence[str] | None = None
) -> None:
    """Write ``df`` to ``folder`` as CSV shards with a header line.

    By default an existing folder is an error; ``mode="overwrite"`` (the
    caller's explicit choice) replaces the earlier extract there.
    ``partition_by`` splits the extract into sub-folders by those columns.
    """
    alone = {f.name: F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.StringType)}
    df = df.withColumns({n: F.when(c.rlike(rf"^{_EMPTY}+\z"), F.concat(c, F.lit(_EMPTY))).otherwise(c) for n, c in alone.items()})
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(folder)


def read_extract(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str | T.DataType],
    as_text: bool = True,
) -> DataFrame:
    """Read every CSV shard under ``folder`` and restore the declared types.

    With ``as_text`` (the default) every column is read as text and cast,
    which is how an extract written by another tool is taken in; otherwise
    the CSV reader parses the declared types directly.
    """
    if as_text:
        struct = T.StructType([T.StructField(n, T.StringType()) for n in schema])
    else:
        struct = T.StructType([T.StructField(n, spark_type(t)) for n, t in schema.items()])
    reader = spark.read.schema(struct)
    for key, value in _CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.option("emptyValue", _EMPTY).option("mode", "FAILFAST").csv(folder)
    texts = [f.name for f in struct.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.regexp_replace(F.col(c), rf"^{_EMPTY}({_EMPTY}*)\z", "$1") for c in texts})
    if as_text:
        # Text that should be a date must be an ISO date; reject anything else
        # before the cast so a malformed field never becomes null.
        for name, type_name in schema.items():
            if isinstance(spark_type(type_name), T.DateType):
                col = F.col(name)
                df = df.withColumn(
                    name,
                    F.when(col.isNull() | col.rlike(r"^\d{4}-\d{2}-\d{2}$"), col).otherwise(
                        F.raise_error(F.concat(F.lit(f"{name}: not a date: "), col))
                    ),
                )
    return conform_schema(df, schema)
