"""The feature step every extractor ends with.

    drop null persons -> anchor to a cohort (optional) -> reduce -> DISTINCT -> check schema

How the anchor and the reduction combine:

=====================  ==========  ==============================  ====================
anchor                 ``all``     first/last/min/max/quantile:NN  closest[:direction]
=====================  ==========  ==============================  ====================
none                   all rows    per person                      error
given, no range        semi join   semi join, then per person      as-of join
given, with a range    range join  range join, per (person, date)  range join + closest
=====================  ==========  ==============================  ====================

Bare ``closest`` means ``closest:nearest``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.schema import check_schema, require_non_null
from . import anchor as anchor_ops
from . import reduce as reduce_ops

_SIMPLE = ("all", "first", "last", "min", "max")


def parse_aggregate(aggregate: str) -> tuple[str, str | float | None]:
    """Split ``"quantile:50"`` into ``("quantile", 0.5)`` and so on."""
    if aggregate in _SIMPLE:
        return aggregate, None
    if aggregate.startswith("quantile:"):
        pct = float(aggregate.split(":", 1)[1])
        if not 0 <= pct <= 100:
            raise ValueError(f"quantile out of range in {aggregate!r}")
        return "quantile", pct / 100.0
    if aggregate == "closest":
        return "closest", "nearest"
    if aggregate.startswith("closest:"):
        direction = aggregate.split(":", 1)[1]
        if direction not in ("backward", "forward", "nearest"):
            raise ValueError(f"unknown closest direction in {aggregate!r}")
        return "closest", direction
    raise ValueError(f"unknown aggregate {aggregate!r}")


def event_feature(
    events: DataFrame,
    *,
    date_col: str,
    val_col: str | None = None,
    person_col: str = "person_id",
    aggregate: str = "all",
    anchor: DataFrame | None = None,
    anchor_range: Sequence[int | str | None] | None = None,
    anchor_person_col: str = "person_id",
    anchor_date_col: str = "anchor_date",
    required_cols: Sequence[str] | None = None,
    output_schema: Mapping[str, str] | None = None,
    people_rows: int | None = None,
) -> DataFrame:
    """Turn an event table into a feature table, optionally anchored to a cohort.

    ``people_rows`` bounds the number of people (see ``anchor_members``).
    """
    kind, arg = parse_aggregate(aggregate)
    already_distinct = False
    df = require_non_null(events, required_cols if required_cols is not None else [person_col])
    has_range = anchor_range is not None and any(b is not None for b in anchor_range)

    if anchor is None:
        if kind == "closest":
            raise ValueError("closest needs an anchor")
    elif kind == "closest" and not has_range:
        df = anchor_ops.asof_join(
            df,
            anchor,
            str(arg),
            date_col=date_col,
            person_col=person_col,
            anchor_person_col=anchor_person_col,
            anchor_date_col=anchor_date_col,
        )
        kind = "all"
    elif kind == "first" and list(anchor_range) == [0, None]:
        # The first event from the anchor date on. The as-of join holds one event a day for each
        # person, where a range join would pair every anchor with all later events.
        df = anchor_ops.asof_join(
            df, anchor, "forward", date_col=date_col, person_col=person_col,
            anchor_person_col=anchor_person_col, anchor_date_col=anchor_date_col,
        ).select(*df.columns, "anchor_pid", "anchor_date", F.col("anchor_date").alias("date_range_start"))
        kind = "all"
    elif kind in ("min", "max") and has_range and None in anchor_range and val_col is not None:
        df = anchor_ops.running_extreme(
            df, anchor, *anchor_range, kind, date_col=date_col, val_col=val_col, person_col=person_col,
            anchor_person_col=anchor_person_col, anchor_date_col=anchor_date_col)
        kind = "all"
    elif has_range:
        start, end = anchor_range
        df = anchor_ops.anchor_window(
            df,
            anchor,
            start,
            end,
            date_col=date_col,
            person_col=person_col,
            anchor_person_col=anchor_person_col,
            anchor_date_col=anchor_date_col,
            distinct=kind == "all",
        )
        already_distinct = kind == "all"
    else:
        df = anchor_ops.anchor_members(df, anchor, person_col, anchor_person_col, people_rows)

    if kind == "first":
        df = reduce_ops.reduce_first(df, date_col, person_col)
    elif kind == "last":
        df = reduce_ops.reduce_last(df, date_col, person_col)
    elif kind in ("min", "max", "quantile"):
        if val_col is None:
            raise ValueError(f"{aggregate} needs a value column")
        if kind == "min":
            df = reduce_ops.reduce_min(df, val_col, person_col)
        elif kind == "max":
            df = reduce_ops.reduce_max(df, val_col, person_col)
        else:
            df = reduce_ops.reduce_quantile(df, val_col, float(arg), person_col)
    elif kind == "closest":
        df = reduce_ops.reduce_closest(df, date_col, str(arg), person_col)

    if not already_distinct:
        df = df.distinct()
    if output_schema:
        check_schema(df, output_schema)
    return df
