"""Small literal tables (code lists, pattern tables) as inline SQL ``VALUES``.

An inline table is a ``LocalRelation``: Spark knows its exact size, ships it
with the plan (no job to build it), and two builds of the same table are the
same plan, which keeps plan-level caches effective.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value) -> str:
    """A value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """A DataFrame of the given rows; ``types`` are Spark SQL type names."""
    rows = list(rows)
    if not rows:
        schema = ", ".join(f"`{c}` {t}" for c, t in zip(columns, types))
        return spark.createDataFrame([], schema)
    values = ",\n".join("(" + ", ".join(sql_literal(v) for v in r) + ")" for r in rows)
    names = ", ".join(f"`{c}`" for c in columns)
    casts = ", ".join(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in zip(columns, types))
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({names})")
