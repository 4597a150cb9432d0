"""Lining events up against a cohort's index dates.

Three joins cover every way a feature meets its cohort:

* ``anchor_members`` - semi join: events of people in the cohort.
* ``anchor_window`` - range join: events within ``[index + start, index + end]``
  (offsets in days, or bounds taken from anchor columns).
* ``asof_join`` - per anchor, the latest event on or before it, the earliest
  on or after it, or the nearest.

``running_extreme`` gives the least or greatest value in a window with an open end.

Scale notes. ``anchor_window`` never joins on the person alone when both
bounds are finite: anchors are exploded into the fixed-width day bins their
window covers (bins a quarter of the window wide), events fall in exactly one
bin, and the equi-join on ``(person, bin)`` compares an event only with
anchors whose window comes near it. A person holding a third of all events therefore spreads over as many
join keys as they have bins, instead of forming one giant key. The as-of
join first keeps one event per person and day (a partial-aggregating top-1),
so the per-person window that follows sees at most one row per calendar day
from each side, however many raw events a person has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import broadcast_if_bounded
from .rank import ascending, top_one

Bound = int | str | None


def anchor_members(
    events: DataFrame,
    anchors: DataFrame,
    person_col: str = "person_id",
    anchor_person_col: str = "person_id",
    people_rows: int | None = None,
) -> DataFrame:
    """Events of people who appear in ``anchors``; adds no columns.

    ``people_rows`` is an upper bound on the cohort's people (the person
    table's row count). When it is small enough the cohort's people are
    broadcast, so the much larger event table is filtered in place instead
    of being shuffled by person, where one heavy person would load one task.
    Without a bound, Spark decides (adaptive execution measures the cohort).
    """
    keys = broadcast_if_bounded(
        anchors.select(F.col(anchor_person_col).alias("__anchor_person"))
        .where(F.col("__anchor_person").isNotNull())
        .distinct(),
        people_rows,
    )
    return events.join(
        keys, events[person_col] == keys["__anchor_person"], how="left_semi"
    )


def _bound(anchor_date: Column, bound: Bound) -> Column | None:
    if bound is None:
        return None
    if isinstance(bound, str):
        return F.col(bound)
    return F.date_add(anchor_date, int(bound))


def day_bins(windows: DataFrame, width: Column | int) -> DataFrame:
    """One row for each ``__bin`` of ``width`` days that a window covers."""
    low, high = (F.floor(F.unix_date(c) / width).cast("bigint") for c in ("date_range_start", "date_range_end"))
    return windows.withColumn("__bin", F.explode(F.sequence(low, high)))


#: Bin widths for recorded intervals, up to the longest that dates can span. An interval goes into the first
#: class that is at least as wide as itself, where it covers one or two bins.
INTERVAL_CLASSES = [16, 256, 4096, 65_536, 8_388_608]


def interval_class() -> Column:
    days = F.datediff("date_range_end", "date_range_start") + 1
    return F.coalesce(*[F.when(days <= width, width) for width in INTERVAL_CLASSES])


def anchor_window(
    events: DataFrame,
    anchors: DataFrame,
    start: Bound,
    end: Bound,
    *,
    date_col: str,
    person_col: str = "person_id",
    anchor_person_col: str = "person_id",
    anchor_date_col: str = "anchor_date",
    bin_days: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Range join of events to anchors, both ends inclusive.

    ``start``/``end`` are day offsets from the anchor date, names of anchor
    columns holding the bound, or ``None`` for an open end. Output: the event
    columns plus ``anchor_pid``, ``anchor_date`` and whichever of
    ``date_range_start``/``date_range_end`` is bounded; one row per matching
    (anchor row, event row) pair. An anchor whose bound is null, or whose end
    precedes its start, matches nothing.

    With ``distinct`` the result holds each distinct row once. Events are then
    deduplicated inside the same hash partitioning the binned join uses, so
    this costs no shuffle beyond the join's own.
    """
    if start is None and end is None:
        raise ValueError("anchor_window needs at least one bound; use anchor_members")
    a_date = F.col(anchor_date_col)
    lo, hi = _bound(a_date, start), _bound(a_date, end)
    sel = [
        F.col(anchor_person_col).alias("anchor_pid"),
        a_date.alias("anchor_date"),
    ]
    if lo is not None:
        sel.append(lo.alias("date_range_start"))
    if hi is not None:
        sel.append(hi.alias("date_range_end"))
    a = anchors.select(*sel).where(F.col("anchor_pid").isNotNull())
    for name in ("date_range_start", "date_range_end"):
        if name in a.columns:
            a = a.where(F.col(name).isNotNull())
    if distinct:
        a = a.distinct()
    ev_date = F.col(date_col)
    event_cols = events.columns

    if lo is not None and hi is not None:
        a = a.where(F.col("date_range_end") >= F.col("date_range_start"))
        if isinstance(start, int) and isinstance(end, int):
            # A quarter of the window: an anchor spans about five bins, and an
            # event meets anchors from a span only ~25% wider than the window.
            width = F.lit(bin_days or max(1, -(-(end - start + 1) // 4)))
            a = a.withColumn("__width", width)
            e_binned = events.withColumn("__width", width)
        else:
            # Recorded intervals differ in length, and a recorded end may lie thousands of years ahead.
            # An event looks for them once in each length class in use, mostly one or two.
            a = a.withColumn("__width", interval_class())
            lengths = anchors.select(lo.alias("date_range_start"), hi.alias("date_range_end")).where("date_range_end >= date_range_start")
            e_binned = events.withColumn("__width", F.explode(lengths.select(F.collect_set(interval_class())).scalar()))
        a_binned = day_bins(a, F.col("__width"))
        e_binned = e_binned.where(ev_date.isNotNull()).withColumn(
            "__bin", F.floor(F.unix_date(ev_date) / F.col("__width")).cast("bigint")
        )
        if distinct:
            e_binned = e_binned.repartition(person_col, "__width", "__bin").distinct()
        joined = e_binned.join(
            a_binned,
            (e_binned[person_col] == a_binned["anchor_pid"])
            & (e_binned["__width"] == a_binned["__width"])
            & (e_binned["__bin"] == a_binned["__bin"])
            & (ev_date >= a_binned["date_range_start"])
            & (ev_date <= a_binned["date_range_end"]),
            how="inner",
        )
    else:
        # One open end: the result itself grows with (events x anchors) per
        # person, so a person-keyed join costs no more than its output.
        # Adaptive execution splits a skewed person across tasks.
        cond = events[person_col] == a["anchor_pid"]
        if lo is not None:
            cond = cond & (ev_date >= a["date_range_start"])
        if hi is not None:
            cond = cond & (ev_date <= a["date_range_end"])
        joined = events.where(ev_date.isNotNull()).join(a, cond, how="inner")
        if distinct:
            joined = joined.distinct()
    extra = [
        c
        for c in ("anchor_pid", "anchor_date", "date_range_start", "date_range_end")
        if c in a.columns
    ]
    if lo is not None and hi is not None:
        return joined.select(*[e_binned[c] for c in event_cols], *[a_binned[c] for c in extra])
    return joined.select(*[events[c] for c in event_cols], *[a[c] for c in extra])


def running_extreme(
    events: DataFrame,
    anchors: DataFrame,
    start: Bound,
    end: Bound,
    kind: str,
    *,
    date_col: str,
    val_col: str,
    person_col: str = "person_id",
    anchor_person_col: str = "person_id",
    anchor_date_col: str = "anchor_date",
) -> DataFrame:
    """Least or greatest value (``kind``: ``min`` or ``max``) in a window with one open end.

    ``(person, anchor_date, value)`` for each anchor that has events in its window. The events of a person are put in
    order, one a day, and the extreme so far is carried along, from the past for an open start and from
    the future for an open end. Pairing every anchor with all events on its open side would grow with both.
    """
    if (start is None) == (end is None):
        raise ValueError("running_extreme needs exactly one bound")
    extreme = F.min if kind == "min" else F.max
    days = events.where(F.col(person_col).isNotNull() & F.col(date_col).isNotNull()).groupBy(
        F.col(person_col).alias("__p"), F.col(date_col).alias("__d")).agg(extreme(val_col).alias("__v"))
    bound = _bound(F.col(anchor_date_col), end if start is None else start)
    points = anchors.select(F.col(anchor_person_col).alias("__p"), bound.alias("__d"), F.col(anchor_date_col).alias("anchor_date"))
    points = points.where(F.col("__p").isNotNull() & F.col("__d").isNotNull()).distinct().withColumn("__anchor", F.lit(1))
    both = days.withColumn("__anchor", F.lit(0)).unionByName(points, allowMissingColumns=True)
    # Events come before anchors of the same day, as both ends of a window belong to it.
    order = F.col("__d").asc() if start is None else F.col("__d").desc()
    so_far = Window.partitionBy("__p").orderBy(order, "__anchor").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumns({"__v": extreme("__v").over(so_far), "__seen": F.min("__anchor").over(so_far)})
    return carried.where("__anchor = 1 and __seen = 0").groupBy(F.col("__p").alias(person_col), "anchor_date").agg(
        extreme("__v").alias(val_col))


def asof_join(
    events: DataFrame,
    anchors: DataFrame,
    direction: str,
    *,
    date_col: str,
    person_col: str = "person_id",
    anchor_person_col: str = "person_id",
    anchor_date_col: str = "anchor_date",
    tie_order: Sequence[str] | None = None,
) -> DataFrame:
    """As-of join: one event per distinct anchor (person, date).

    ``direction`` is ``backward`` (latest event on or before the anchor date),
    ``forward`` (earliest on or after) or ``nearest`` (fewest days either way;
    at equal distance the later event wins). Among events of one day the
    first under ``tie_order`` (default: the remaining event columns ascending,
    nulls last) is taken. Anchors with no such event are dropped. Output:
    the person, ``anchor_date``, the other event columns and ``anchor_pid``.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown as-of direction {direction!r}")
    rest = [c for c in events.columns if c not in (person_col, date_col)]
    tie = list(tie_order) if tie_order is not None else rest
    best = top_one(
        events.where(F.col(date_col).isNotNull() & F.col(person_col).isNotNull()),
        [person_col, date_col],
        ascending(tie) or [F.col(date_col)],
    )
    payload_cols = [date_col, *rest]
    payload_type = T.StructType(
        [T.StructField(f.name, f.dataType) for f in events.select(*payload_cols).schema.fields]
    )
    ev = best.select(
        F.col(person_col).alias("__p"),
        F.col(date_col).alias("__d"),
        F.lit(0).alias("__k"),
        F.struct(*payload_cols).alias("__e"),
    )
    an = (
        anchors.select(
            F.col(anchor_person_col).alias("__p"),
            F.col(anchor_date_col).alias("__d"),
        )
        .where(F.col("__p").isNotNull() & F.col("__d").isNotNull())
        .distinct()
        .select("__p", "__d", F.lit(1).alias("__k"), F.lit(None).cast(payload_type).alias("__e"))
    )
    both = ev.unionByName(an)
    running = (Window.unboundedPreceding, Window.currentRow)
    # Events sort before anchors on the same day, so an event on the anchor
    # date counts in either direction.
    w_back = Window.partitionBy("__p").orderBy(F.col("__d").asc(), F.col("__k").asc()).rowsBetween(*running)
    w_fwd = Window.partitionBy("__p").orderBy(F.col("__d").desc(), F.col("__k").asc()).rowsBetween(*running)
    if direction in ("backward", "nearest"):
        both = both.withColumn("__b", F.last("__e", ignorenulls=True).over(w_back))
    if direction in ("forward", "nearest"):
        both = both.withColumn("__f", F.last("__e", ignorenulls=True).over(w_fwd))
    anchored = both.where(F.col("__k") == 1)
    if direction == "backward":
        chosen = F.col("__b")
    elif direction == "forward":
        chosen = F.col("__f")
    else:
        back_gap = F.datediff(F.col("__d"), F.col(f"__b.{date_col}"))
        fwd_gap = F.datediff(F.col(f"__f.{date_col}"), F.col("__d"))
        chosen = (
            F.when(F.col("__b").isNull(), F.col("__f"))
            .when(F.col("__f").isNull(), F.col("__b"))
            .when(fwd_gap <= back_gap, F.col("__f"))
            .otherwise(F.col("__b"))
        )
    picked = anchored.select("__p", "__d", chosen.alias("__c")).where(F.col("__c").isNotNull())
    return picked.select(
        F.col("__p").alias(person_col),
        F.col("__d").alias("anchor_date"),
        *[F.col(f"__c.{c}").alias(c) for c in payload_cols],
        F.col("__p").alias("anchor_pid"),
    )
