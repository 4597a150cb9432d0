"""Wearable jobs: daily measures, sleep segments, cleaning and the study job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..omop.encounters import people_with_encounters
from ..omop.person import date_of_birth
from ..session import work_dir
from ..sources.tables import Tables
from ..wearables import activity, cadence, cleaning, sleep, zones
from .encounters import encounter_events


def wear_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wear time: clock hours with any steps."""
    return activity.wear_time(Tables(spark, data_dir)["steps_intraday"])


def wear_minutes_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily wear time: minutes with a positive heart rate."""
    return activity.wear_minutes_hr(Tables(spark, data_dir)["heart_rate_minute_level"])


def daily_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily heart-rate min, max, mean and sample deviation."""
    return activity.daily_hr(Tables(spark, data_dir)["heart_rate_minute_level"])


def sdann(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spread of 5-minute average beat intervals."""
    return activity.sdann(Tables(spark, data_dir)["heart_rate_minute_level"])


def bout_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean cadence in walking bouts of two or more brisk minutes."""
    return activity.bout_cadence(Tables(spark, data_dir)["steps_intraday"])


def resting_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate resting heart rate."""
    t = Tables(spark, data_dir)
    return activity.resting_hr(t["steps_intraday"], t["heart_rate_minute_level"])


def cadence_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily awake minutes in each step-cadence band."""
    t = Tables(spark, data_dir)
    return cadence.cadence_pattern(t["steps_intraday"], t["heart_rate_minute_level"], t["sleep_level"])


def hr_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minutes in each age-based heart-rate zone, with the zone's bounds."""
    t = Tables(spark, data_dir)
    return zones.heart_rate_zones(
        t["heart_rate_minute_level"], date_of_birth(t["person"]), t.row_count("person")
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct daily activity summaries."""
    return activity.daily_activity(Tables(spark, data_dir)["activity_summary"])


def daily_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct daily sleep summaries with a checked boolean main-sleep flag."""
    return sleep.daily_sleep(Tables(spark, data_dir)["sleep_daily_summary"])


def wake_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awake intervals between consecutive main sleeps."""
    return sleep.wake_intervals(Tables(spark, data_dir)["sleep_level"])


def deep_sleep_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All deep-sleep segments, main sleep or not."""
    seg = sleep.sleep_levels(Tables(spark, data_dir)["sleep_level"], ["deep"], main_only=False)
    return sleep.check_schema(seg.distinct(), sleep.SEGMENT_COLUMNS)


def sleep_level_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First asleep segment of each main sleep: sleep onset."""
    return sleep.sleep_level_edge(Tables(spark, data_dir)["sleep_level"], sleep.ASLEEP_LEVELS, "first")


def sleep_level_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last asleep segment of each main sleep: final awakening."""
    return sleep.sleep_level_edge(Tables(spark, data_dir)["sleep_level"], sleep.ASLEEP_LEVELS, "last")


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned daily activity of adults (no encounter requirement)."""
    t = Tables(spark, data_dir)
    return cleaning.clean_activity(
        t["activity_summary"], t["steps_intraday"], date_of_birth(t["person"]),
        people_rows=t.row_count("person"),
    )


def clean_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned main nightly sleep of adults (no encounter requirement)."""
    t = Tables(spark, data_dir)
    return cleaning.clean_sleep(
        t["sleep_daily_summary"], date_of_birth(t["person"]), people_rows=t.row_count("person")
    )


def activity_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and days left after each activity cleaning rule."""
    t = Tables(spark, data_dir)
    return cleaning.activity_attrition(
        t["activity_summary"], t["steps_intraday"], date_of_birth(t["person"]),
        people_rows=t.row_count("person"),
    )


def sleep_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and nights left after each sleep cleaning rule."""
    t = Tables(spark, data_dir)
    return cleaning.sleep_attrition(
        t["sleep_daily_summary"], date_of_birth(t["person"]), people_rows=t.row_count("person")
    )


def _write_table(
    spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, overwrite: bool = False
) -> DataFrame:
    # Without an explicit folder each run gets its own. An existing folder is
    # only replaced when the caller says so; otherwise the write fails.
    path = out_dir or work_dir(spark, name, fresh=True)
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return spark.read.parquet(path)


def wearable_study_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """The wearable study job, activity half, written as a table and read back.

    Cleaned daily activity of adults who have any health-record encounter.
    """
    t = Tables(spark, data_dir)
    people = people_with_encounters(encounter_events(t), t.row_count("person"))
    cleaned = cleaning.clean_activity(
        t["activity_summary"], t["steps_intraday"], date_of_birth(t["person"]),
        people_rows=t.row_count("person"),
    ).join(people, "person_id", "left_semi")
    return _write_table(spark, cleaned, "wearable_study/activity", out_dir, overwrite)


def wearable_study_sleep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """The wearable study job, sleep half, written as a table and read back."""
    t = Tables(spark, data_dir)
    people = people_with_encounters(encounter_events(t), t.row_count("person"))
    cleaned = cleaning.clean_sleep(
        t["sleep_daily_summary"], date_of_birth(t["person"]), people_rows=t.row_count("person")
    ).join(people, "person_id", "left_semi")
    return _write_table(spark, cleaned, "wearable_study/sleep", out_dir, overwrite)


def wearable_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The whole wearable study job: cleaned activity and cleaned sleep tables.

    Both halves share one encounter-people set and one birth-date table; the
    two tables are written under ``out_dir`` (``activity`` and ``sleep``) and
    returned as read back.
    """
    t = Tables(spark, data_dir)
    people_rows = t.row_count("person")
    people = people_with_encounters(encounter_events(t), people_rows)
    dob = date_of_birth(t["person"])
    activity_table = cleaning.clean_activity(
        t["activity_summary"], t["steps_intraday"], dob, people_rows=people_rows
    ).join(people, "person_id", "left_semi")
    sleep_table = cleaning.clean_sleep(
        t["sleep_daily_summary"], dob, people_rows=people_rows
    ).join(people, "person_id", "left_semi")
    base = out_dir or work_dir(spark, "wearable_study", fresh=True)
    return (
        _write_table(spark, activity_table, "", f"{base}/activity", overwrite),
        _write_table(spark, sleep_table, "", f"{base}/sleep", overwrite),
    )


# --- Test SQL (DuckDB): the same results stated independently. ---

_DAY = "CAST(datetime AS DATE)"
_MOD = "(60 * hour(datetime) + minute(datetime))"

_WEAR = f"""
  hourly AS (SELECT person_id, {_DAY} AS date, hour(datetime) AS h, sum(steps) AS s
             FROM steps_intraday GROUP BY ALL),
  wt AS (SELECT person_id, date, count(*) FILTER (WHERE s > 0) AS wear_time
         FROM hourly GROUP BY person_id, date)"""

WEAR_TIME_SQL = f"WITH {_WEAR}\nSELECT * FROM wt\n"

WEAR_MINUTES_HR_SQL = f"""
SELECT person_id, {_DAY} AS date, count(*) AS wear_time_hr
FROM heart_rate_minute_level WHERE heart_rate_value > 0 GROUP BY ALL
"""

DAILY_HR_SQL = f"""
SELECT person_id, {_DAY} AS date, min(heart_rate_value) AS min_daily_heart_rate,
       max(heart_rate_value) AS max_daily_heart_rate,
       avg(heart_rate_value) AS mean_daily_heart_rate,
       stddev_samp(heart_rate_value) AS sd_daily_heart_rate
FROM heart_rate_minute_level GROUP BY ALL
"""

SDANN_SQL = f"""
WITH b AS (SELECT person_id, {_DAY} AS d, floor({_MOD} / 5) AS k, count(*) AS n,
                  avg(heart_rate_value) AS m
           FROM heart_rate_minute_level GROUP BY ALL HAVING count(*) >= 5)
SELECT person_id, d AS sdann_date, stddev_samp(CASE WHEN m <> 0 THEN 6000 / m END) AS sdann_value,
       count(*) AS sdann_total_valid_interval
FROM b GROUP BY ALL
"""

BOUT_CADENCE_SQL = f"""
WITH k AS (SELECT person_id, {_DAY} AS d, date_trunc('minute', datetime) AS t, steps
           FROM steps_intraday WHERE steps BETWEEN 60 AND 250),
w AS (SELECT *, lag(t) OVER (PARTITION BY person_id, d ORDER BY t) AS p,
                lead(t) OVER (PARTITION BY person_id, d ORDER BY t) AS n FROM k)
SELECT person_id, d AS bout_cadence_date, avg(steps) AS bout_cadence_value
FROM w WHERE date_diff('minute', p, t) <= 1 OR date_diff('minute', t, n) <= 1
GROUP BY ALL
"""

RESTING_HR_SQL = f"""
WITH still AS (SELECT person_id, {_DAY} AS d, floor({_MOD} / 10) AS k FROM steps_intraday
               GROUP BY ALL HAVING count(*) FILTER (WHERE steps = 0) = 10),
hr AS (SELECT h.person_id, CAST(h.datetime AS DATE) AS d, h.heart_rate_value AS v
       FROM heart_rate_minute_level h JOIN still s ON h.person_id = s.person_id
        AND CAST(h.datetime AS DATE) = s.d
        AND floor((60 * hour(h.datetime) + minute(h.datetime)) / 10) = s.k),
r AS (SELECT person_id, d, v,
             row_number() OVER (PARTITION BY person_id, d ORDER BY v ASC NULLS LAST) - 1 AS idx,
             count(v) OVER (PARTITION BY person_id, d) AS n FROM hr)
SELECT person_id, d AS date,
       max(CASE WHEN v IS NOT NULL AND idx = floor((n - 1) * 0.1 + 0.5) THEN v END)
         AS approx_resting_heart_rate
FROM r GROUP BY ALL
"""

HR_ZONES_SQL = f"""
WITH dob AS (SELECT DISTINCT person_id, CAST(birth_datetime AS DATE) AS date_of_birth FROM person
             WHERE birth_datetime IS NOT NULL),
  days AS (SELECT DISTINCT h.person_id, {_DAY} AS date,
                  220 - floor(({_DAY} - dob.date_of_birth) / 365.25) AS mx
           FROM heart_rate_minute_level h JOIN dob ON h.person_id = dob.person_id
           WHERE h.heart_rate_value IS NOT NULL),
  bounds AS (SELECT person_id, date, z.zone_name, z.lo, z.hi FROM days,
    LATERAL (VALUES ('Out of Range', 30, ceil(0.5 * mx) - 1),
                    ('Fat Burn', ceil(0.5 * mx), ceil(0.7 * mx) - 1),
                    ('Cardio', ceil(0.7 * mx), ceil(0.85 * mx) - 1),
                    ('Peak', ceil(0.85 * mx), 220)) AS z(zone_name, lo, hi))
SELECT b.person_id, b.date, b.zone_name, CAST(b.lo AS BIGINT) AS min_heart_rate,
       CAST(b.hi AS BIGINT) AS max_heart_rate,
       count(h.heart_rate_value) AS minute_in_zone
FROM bounds b LEFT JOIN heart_rate_minute_level h ON h.person_id = b.person_id
  AND CAST(h.datetime AS DATE) = b.date AND h.heart_rate_value BETWEEN b.lo AND b.hi
GROUP BY ALL
"""

_EPISODES = """
  ep AS (SELECT person_id, sleep_date, min(start_datetime) AS s,
                max(start_datetime + to_seconds(CAST(round(duration_in_min * 60) AS BIGINT))) AS e
         FROM sleep_level WHERE is_main_sleep = 'true' GROUP BY ALL),
  iv AS (SELECT person_id, e AS end_sleep,
                lead(s) OVER (PARTITION BY person_id ORDER BY s, sleep_date) AS next_sleep
         FROM ep)"""

WAKE_INTERVALS_SQL = f"WITH {_EPISODES}\nSELECT * FROM iv\n"

_BANDS = """CASE WHEN steps = 0 THEN 'non_movement'
         WHEN steps BETWEEN 1 AND 19 THEN 'incidental_movement'
         WHEN steps BETWEEN 20 AND 39 THEN 'sporadic_movement'
         WHEN steps BETWEEN 40 AND 59 THEN 'purposeful_movement'
         WHEN steps BETWEEN 60 AND 79 THEN 'slow_walking'
         WHEN steps BETWEEN 80 AND 99 THEN 'medium_walking'
         WHEN steps BETWEEN 100 AND 119 THEN 'brisk_walking'
         ELSE 'all_faster_ambulation' END"""

CADENCE_PATTERN_SQL = f"""
WITH {_EPISODES},
  m AS (SELECT st.person_id, st.datetime, st.steps FROM steps_intraday st
        JOIN heart_rate_minute_level h ON st.person_id = h.person_id AND st.datetime = h.datetime
        WHERE h.heart_rate_value > 0),
  c AS (SELECT m.person_id, CAST(m.datetime AS DATE) AS date, {_BANDS} AS band
        FROM m JOIN iv ON m.person_id = iv.person_id
         AND m.datetime BETWEEN iv.end_sleep AND iv.next_sleep)
SELECT person_id, date,
  sum(CASE WHEN band = 'non_movement' THEN 1 END) AS non_movement,
  sum(CASE WHEN band = 'incidental_movement' THEN 1 END) AS incidental_movement,
  sum(CASE WHEN band = 'sporadic_movement' THEN 1 END) AS sporadic_movement,
  sum(CASE WHEN band = 'purposeful_movement' THEN 1 END) AS purposeful_movement,
  sum(CASE WHEN band = 'slow_walking' THEN 1 END) AS slow_walking,
  sum(CASE WHEN band = 'medium_walking' THEN 1 END) AS medium_walking,
  sum(CASE WHEN band = 'brisk_walking' THEN 1 END) AS brisk_walking,
  sum(CASE WHEN band = 'all_faster_ambulation' THEN 1 END) AS all_faster_ambulation
FROM c GROUP BY ALL
"""

_ACTIVITY_COLS = (
    "person_id, date, steps, fairly_active_minutes, lightly_active_minutes, "
    "sedentary_minutes, very_active_minutes"
)

DAILY_ACTIVITY_SQL = f"SELECT DISTINCT {_ACTIVITY_COLS} FROM activity_summary\n"

_SLEEP_COLS = (
    "minute_in_bed, minute_asleep, minute_after_wakeup, minute_awake, minute_restless, "
    "minute_deep, minute_light, minute_rem, minute_wake"
)

_DAILY_SLEEP = f"""
  sl AS (SELECT DISTINCT person_id, sleep_date AS date,
                CASE is_main_sleep WHEN 'true' THEN true WHEN 'false' THEN false END AS is_main_sleep,
                {_SLEEP_COLS}
         FROM sleep_daily_summary)"""

DAILY_SLEEP_SQL = f"WITH {_DAILY_SLEEP}\nSELECT * FROM sl\n"

_SEGMENTS = """
  seg AS (SELECT DISTINCT person_id, sleep_date, start_datetime AS sleep_datetime,
                 duration_in_min AS sleep_duration, is_main_sleep = 'true' AS is_main_sleep,
                 level AS sleep_level
          FROM sleep_level WHERE {where})"""

DEEP_SLEEP_SEGMENTS_SQL = (
    "WITH " + _SEGMENTS.format(where="level = 'deep'") + "\nSELECT * FROM seg\n"
)

_EDGE = (
    "WITH "
    + _SEGMENTS.format(
        where="level IN ('deep', 'light', 'rem', 'asleep') AND is_main_sleep = 'true'"
    )
    + """,
  r AS (SELECT *, row_number() OVER (PARTITION BY person_id, sleep_date
                                     ORDER BY sleep_datetime {direction}, sleep_duration ASC,
                                              sleep_level ASC) AS rn FROM seg)
SELECT person_id, sleep_date, sleep_datetime, sleep_duration, is_main_sleep, sleep_level
FROM r WHERE rn = 1
"""
)

SLEEP_LEVEL_FIRST_SQL = _EDGE.format(direction="ASC")
SLEEP_LEVEL_LAST_SQL = _EDGE.format(direction="DESC")

_DOB = """
  dob AS (SELECT DISTINCT person_id, CAST(birth_datetime AS DATE) AS date_of_birth FROM person)"""

_ACTIVITY_START = f"""
WITH {_WEAR}, {_DOB},
  a AS (SELECT DISTINCT {_ACTIVITY_COLS} FROM activity_summary),
  s AS (SELECT a.*, dob.date_of_birth, wt.wear_time
        FROM a JOIN dob ON a.person_id = dob.person_id
        JOIN wt ON a.person_id = wt.person_id AND a.date = wt.date),
  f AS (SELECT *, coalesce(wear_time >= 10, false) AS r1, coalesce(steps >= 100, false) AS r2,
               coalesce(steps <= 45000, false) AS r3,
               coalesce((date - date_of_birth) / 365.25 >= 18, false) AS r4 FROM s)"""

CLEAN_ACTIVITY_SQL = _ACTIVITY_START + """
SELECT DISTINCT {cols}, date_of_birth, wear_time FROM f WHERE r1 AND r2 AND r3 AND r4
""".replace("{cols}", _ACTIVITY_COLS)

ACTIVITY_ATTRITION_SQL = _ACTIVITY_START + """
SELECT 0 AS step, 'start' AS rule, count(DISTINCT person_id) AS n_persons, count(*) AS n_days FROM f
UNION ALL SELECT 1, 'wear_time_min', count(DISTINCT person_id), count(*) FROM f WHERE r1
UNION ALL SELECT 2, 'steps_min', count(DISTINCT person_id), count(*) FROM f WHERE r1 AND r2
UNION ALL SELECT 3, 'steps_max', count(DISTINCT person_id), count(*) FROM f WHERE r1 AND r2 AND r3
UNION ALL SELECT 4, 'age_min', count(DISTINCT person_id), count(*) FROM f
  WHERE r1 AND r2 AND r3 AND r4
"""

_SLEEP_START = f"""
WITH {_DAILY_SLEEP}, {_DOB},
  s AS (SELECT sl.*, dob.date_of_birth FROM sl JOIN dob ON sl.person_id = dob.person_id),
  f AS (SELECT *, coalesce(minute_asleep >= 0, false) AS r1,
               coalesce(minute_asleep <= 1440, false) AS r2,
               coalesce((date - date_of_birth) / 365.25 >= 18, false) AS r3,
               coalesce(is_main_sleep, false) AS r4 FROM s),
  k AS (SELECT * FROM f WHERE r1 AND r2 AND r3 AND r4),
  share AS (SELECT person_id, count(*) FILTER (WHERE minute_asleep < 240) AS short_n,
                   count(*) AS n FROM k GROUP BY person_id),
  kept AS (SELECT k.* FROM k JOIN share USING (person_id) WHERE short_n * 100 <= n * 30)"""

CLEAN_SLEEP_SQL = _SLEEP_START + f"""
SELECT DISTINCT person_id, date, is_main_sleep, {_SLEEP_COLS}, date_of_birth FROM kept
"""

SLEEP_ATTRITION_SQL = _SLEEP_START + """
SELECT 0 AS step, 'start' AS rule, count(DISTINCT person_id) AS n_persons, count(*) AS n_days FROM f
UNION ALL SELECT 1, 'minutes_min', count(DISTINCT person_id), count(*) FROM f WHERE r1
UNION ALL SELECT 2, 'minutes_max', count(DISTINCT person_id), count(*) FROM f WHERE r1 AND r2
UNION ALL SELECT 3, 'age_min', count(DISTINCT person_id), count(*) FROM f WHERE r1 AND r2 AND r3
UNION ALL SELECT 4, 'main_sleep', count(DISTINCT person_id), count(*) FROM k
UNION ALL SELECT 5, 'short_sleep', count(DISTINCT person_id), count(*) FROM kept
"""

_ENCOUNTER_PEOPLE = """
  ehr AS (SELECT person_id FROM measurement WHERE lower(src_id) LIKE 'ehr site%'
          UNION SELECT person_id FROM condition_occurrence WHERE lower(src_id) LIKE 'ehr site%'
          UNION SELECT person_id FROM procedure_occurrence WHERE lower(src_id) LIKE 'ehr site%'
          UNION SELECT person_id FROM visit_occurrence WHERE lower(src_id) LIKE 'ehr site%'
          UNION SELECT person_id FROM drug_exposure)"""

WEARABLE_STUDY_ACTIVITY_SQL = _ACTIVITY_START + f""",
{_ENCOUNTER_PEOPLE}
SELECT DISTINCT {_ACTIVITY_COLS}, date_of_birth, wear_time FROM f
WHERE r1 AND r2 AND r3 AND r4 AND person_id IN (SELECT person_id FROM ehr)
"""

WEARABLE_STUDY_SLEEP_SQL = _SLEEP_START + f""",
{_ENCOUNTER_PEOPLE}
SELECT DISTINCT person_id, date, is_main_sleep, {_SLEEP_COLS}, date_of_birth FROM kept
WHERE person_id IN (SELECT person_id FROM ehr)
"""
