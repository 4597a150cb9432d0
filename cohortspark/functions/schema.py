"""Schema contracts: null guards, strict casts and declared-column checks.

Checks on ``df.schema`` start no Spark job. Value checks (a text flag that is
neither ``'true'`` nor ``'false'``) stay lazy: the cast raises inside the
executors when the row is read, so the job fails instead of emitting rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


class SchemaError(ValueError):
    """A table lacks a declared column or has it with another type."""


def spark_type(name: str | T.DataType) -> T.DataType:
    if isinstance(name, T.DataType):
        return name
    try:
        return _TYPE_NAMES[name.lower()]
    except KeyError as exc:
        raise SchemaError(f"unknown type name {name!r}") from exc


def require_non_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows that are null in any of ``columns``.

    Uses ``IS NOT NULL`` rather than ``dropna`` so a NaN value is kept.
    """
    cond = None
    for name in columns:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def strict_bool(text: Column, column_name: str = "value") -> Column:
    """``'true'`` -> true, ``'false'`` -> false, null -> null; anything else fails."""
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(text == F.lit("true"), F.lit(True))
        .when(text == F.lit("false"), F.lit(False))
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit(f"{column_name}: expected 'true' or 'false', got '"),
                    text,
                    F.lit("'"),
                )
            ).cast("boolean")
        )
    )


def check_schema(df: DataFrame, declared: Mapping[str, str | T.DataType]) -> DataFrame:
    """Raise unless ``df`` has every declared column with the declared type.

    Extra columns pass. Returns ``df`` so it can sit in a ``transform`` chain.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, type_name in declared.items():
        want = spark_type(type_name)
        got = fields.get(name)
        if got is None:
            problems.append(f"missing column {name}")
        elif got != want:
            problems.append(f"{name} is {got.simpleString()}, expected {want.simpleString()}")
    if problems:
        raise SchemaError("; ".join(problems))
    return df


def _or_fail(converted: Column, text: Column, name: str) -> Column:
    """``converted``, but an error where it is null and ``text`` is not."""
    return F.when(text.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"{name}: cannot convert "), text)))


def conform_schema(df: DataFrame, declared: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast columns to a minimum schema, the few ways an extract drifts.

    Allowed: text to bigint, date, timestamp or strict boolean; timestamp to
    date; integer widening. Text that does not convert fails the job rather
    than becoming null, whatever the session's ANSI setting. Other mismatches
    raise at once.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for name, type_name in declared.items():
        want = spark_type(type_name)
        got = fields.get(name)
        if got is None:
            raise SchemaError(f"missing column {name}")
        if got == want:
            continue
        col = F.col(name)
        if isinstance(got, T.StringType):
            if isinstance(want, T.BooleanType):
                new = strict_bool(col, name)
            elif isinstance(want, T.DateType):
                new = _or_fail(F.try_to_date(col, "yyyy-MM-dd"), col, name)
            elif isinstance(want, (T.TimestampType, T.TimestampNTZType, T.LongType, T.IntegerType, T.DoubleType)):
                new = _or_fail(col.try_cast(want), col, name)
            else:
                raise SchemaError(f"cannot convert {name} from string to {want.simpleString()}")
        elif isinstance(got, (T.TimestampType, T.TimestampNTZType)) and isinstance(want, T.DateType):
            new = F.to_date(col)
        elif isinstance(got, (T.ByteType, T.ShortType, T.IntegerType)) and isinstance(
            want, (T.LongType, T.DoubleType)
        ):
            new = col.cast(want)
        else:
            raise SchemaError(
                f"cannot convert {name} from {got.simpleString()} to {want.simpleString()}"
            )
        out = out.withColumn(name, new)
    return out
