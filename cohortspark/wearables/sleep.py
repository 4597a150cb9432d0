"""Sleep: daily summaries, level segments, episodes and awake intervals.

An episode is one person's main sleep of one night (grouped by the night's
``sleep_date``); per person there is at most one per calendar day, so the
per-person ordering windows below are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.schema import check_schema, strict_bool
from ..operators.rank import top_one

MINUTE_COLUMNS = [
    "minute_in_bed", "minute_asleep", "minute_after_wakeup", "minute_awake", "minute_restless",
    "minute_deep", "minute_light", "minute_rem", "minute_wake",
]

SEGMENT_COLUMNS = {
    "person_id": "bigint",
    "sleep_date": "date",
    "sleep_datetime": "timestamp_ntz",
    "sleep_duration": "double",
    "is_main_sleep": "boolean",
    "sleep_level": "string",
}

ASLEEP_LEVELS = ["deep", "light", "rem", "asleep"]


def daily_sleep(sleep_daily_summary: DataFrame) -> DataFrame:
    """Distinct nightly summaries, ``is_main_sleep`` as a checked boolean."""
    return sleep_daily_summary.select(
        "person_id",
        F.col("sleep_date").alias("date"),
        strict_bool(F.col("is_main_sleep"), "is_main_sleep").alias("is_main_sleep"),
        *MINUTE_COLUMNS,
    ).distinct()


def sleep_levels(
    sleep_level: DataFrame, levels: Sequence[str], main_only: bool = False
) -> DataFrame:
    """Segments at the given levels (optionally main sleep only)."""
    rows = sleep_level.where(F.col("level").isin(list(levels)))
    if main_only:
        rows = rows.where(F.col("is_main_sleep") == "true")
    return rows.select(
        "person_id",
        "sleep_date",
        F.col("start_datetime").alias("sleep_datetime"),
        F.col("duration_in_min").alias("sleep_duration"),
        strict_bool(F.col("is_main_sleep"), "is_main_sleep").alias("is_main_sleep"),
        F.col("level").alias("sleep_level"),
    )


def sleep_level_edge(
    sleep_level: DataFrame, levels: Sequence[str], which: str = "first", main_only: bool = True
) -> DataFrame:
    """The first or last segment of each night among the given levels.

    Ties on the start time go to the shorter segment, then the level name.
    """
    if which not in ("first", "last"):
        raise ValueError("which must be 'first' or 'last'")
    seg = sleep_levels(sleep_level, levels, main_only)
    start = F.col("sleep_datetime")
    order = [
        start.asc_nulls_last() if which == "first" else start.desc_nulls_last(),
        F.col("sleep_duration").asc_nulls_last(),
        F.col("sleep_level").asc_nulls_last(),
    ]
    out = top_one(seg, ["person_id", "sleep_date"], order)
    return check_schema(out, SEGMENT_COLUMNS)


def main_sleep_episodes(sleep_level: DataFrame) -> DataFrame:
    """``(person_id, sleep_date, start_sleep, end_sleep)`` of each main sleep.

    End is the latest segment start plus its duration (rounded to seconds).
    """
    seg = sleep_level.where(F.col("is_main_sleep") == "true")
    seg_end = F.timestamp_add(
        "SECOND", F.round(F.col("duration_in_min") * 60).cast("bigint"), F.col("start_datetime")
    )
    return seg.groupBy("person_id", "sleep_date").agg(
        F.min("start_datetime").alias("start_sleep"), F.max(seg_end).alias("end_sleep")
    )


def wake_intervals(sleep_level: DataFrame) -> DataFrame:
    """Per episode: its end and the start of the same person's next episode.

    ``(person_id, end_sleep, next_sleep)``; ``next_sleep`` is null for a
    person's last episode.
    """
    ep = main_sleep_episodes(sleep_level)
    w = Window.partitionBy("person_id").orderBy(
        F.col("start_sleep").asc_nulls_last(), F.col("sleep_date").asc()
    )
    return ep.select(
        "person_id", "end_sleep", F.lead("start_sleep").over(w).alias("next_sleep")
    )
