"""Lab-result jobs: creatinine around inpatient stays, and HbA1c summaries.

The creatinine jobs share one design: events are creatinine results (by exact
concept name, non-null value), anchors are the distinct (person, visit start)
of inpatient or emergency visits, and the feature step does the rest
(semi, range or as-of join, then the reduction). Each job is a lazy plan;
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import terms
from ..catalog.presets import preset
from ..omop import clinical
from ..omop.phenotypes import heart_failure
from ..operators.anchor import asof_join
from ..operators.feature import event_feature
from ..operators.rank import quantiles_by_index
from ..sources.tables import Tables
from .conditions import HEART_FAILURE_SQL

CREATININE = preset("AllCreatinineData")
HGBA1C = preset("AllHgba1cData")

LAB_COLUMNS = {
    "person_id": "bigint",
    "all_creatinine_entry_date": "date",
    "all_creatinine_value": "double",
    "all_creatinine_value_unit": "string",
}
WINDOW_COLUMNS = {
    **LAB_COLUMNS,
    "anchor_pid": "bigint",
    "anchor_date": "date",
    "date_range_start": "date",
    "date_range_end": "date",
}
ASOF_COLUMNS = {
    "person_id": "bigint",
    "anchor_date": "date",
    "all_creatinine_entry_date": "date",
    "all_creatinine_value": "double",
    "all_creatinine_value_unit": "string",
    "anchor_pid": "bigint",
}


def creatinine_events(t: Tables) -> DataFrame:
    """All creatinine results with a value (repeats kept)."""
    return clinical.lab_preset_events(t["measurement"], t["concept"], CREATININE)


def inpatient_anchors(t: Tables, with_end: bool = False) -> DataFrame:
    """Distinct (person, visit start[, visit end]) of inpatient or emergency visits."""
    v = t["visit_occurrence"].where(F.col("visit_concept_id").isin(terms.INPATIENT_OR_EMERGENCY))
    cols = [F.col("person_id"), F.col("visit_start_date").alias("anchor_date")]
    if with_end:
        cols.append(F.col("visit_end_date"))
    return v.select(*cols).distinct()


def _creatinine_feature(t: Tables, **kwargs) -> DataFrame:
    return event_feature(
        creatinine_events(t),
        date_col=CREATININE.date_col,
        val_col=CREATININE.value_name,
        required_cols=["person_id", CREATININE.value_name],
        **kwargs,
    )


def labs_of_inpatient_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatinine results of everyone who ever had an inpatient or emergency visit."""
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t, anchor=inpatient_anchors(t), output_schema=LAB_COLUMNS,
        people_rows=t.row_count("person"),
    )


def labs_near_inpatient_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatinine results within 30 days either side of each inpatient visit start."""
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t, anchor=inpatient_anchors(t), anchor_range=[-30, 30], output_schema=WINDOW_COLUMNS
    )


def labs_during_inpatient_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatinine results between the start and end date of each inpatient visit."""
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t,
        anchor=inpatient_anchors(t, with_end=True),
        anchor_range=["anchor_date", "visit_end_date"],
        output_schema=WINDOW_COLUMNS,
    )


def lab_before_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest creatinine result on or before each inpatient visit start."""
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t, anchor=inpatient_anchors(t), aggregate="closest:backward", output_schema=ASOF_COLUMNS
    )


def lab_after_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest creatinine result on or after each inpatient visit start."""
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t, anchor=inpatient_anchors(t), aggregate="closest:forward", output_schema=ASOF_COLUMNS
    )


def lab_nearest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatinine result nearest in time to each inpatient visit start (later wins ties)."""
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t, anchor=inpatient_anchors(t), aggregate="closest:nearest", output_schema=ASOF_COLUMNS
    )


def _window_reduce(spark: SparkSession, data_dir: str, aggregate: str, schema) -> DataFrame:
    t = Tables(spark, data_dir)
    return _creatinine_feature(
        t, anchor=inpatient_anchors(t), anchor_range=[-30, 30], aggregate=aggregate,
        output_schema=schema,
    )


_WINDOW_VALUE = {"person_id": "bigint", "anchor_date": "date", "all_creatinine_value": "double"}


def lab_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest creatinine value within 30 days of each inpatient visit start."""
    return _window_reduce(spark, data_dir, "min", _WINDOW_VALUE)


def lab_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest creatinine value within 30 days of each inpatient visit start."""
    return _window_reduce(spark, data_dir, "max", _WINDOW_VALUE)


def lab_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median creatinine (an observed value) within 30 days of each visit start."""
    return _window_reduce(spark, data_dir, "quantile:50", _WINDOW_VALUE)


def lab_window_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest creatinine result within 30 days of each visit start, whole row."""
    return _window_reduce(spark, data_dir, "first", WINDOW_COLUMNS)


def lab_window_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest creatinine result within 30 days of each visit start, whole row."""
    return _window_reduce(spark, data_dir, "last", WINDOW_COLUMNS)


def lab_window_closest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatinine result closest to each visit start within 30 days, whole row."""
    return _window_reduce(spark, data_dir, "closest", WINDOW_COLUMNS)


def all_hgba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hemoglobin A1c results with date, value and recorded unit."""
    t = Tables(spark, data_dir)
    ev = clinical.lab_preset_events(t["measurement"], t["concept"], HGBA1C)
    return event_feature(
        ev, date_col=HGBA1C.date_col, val_col=HGBA1C.value_name,
        required_cols=["person_id", HGBA1C.value_name],
    )


def hba1c_person_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, median and 90th percentile of all HbA1c results (observed values)."""
    t = Tables(spark, data_dir)
    ev = clinical.lab_preset_events(t["measurement"], t["concept"], HGBA1C).where(
        F.col("person_id").isNotNull()
    )
    return quantiles_by_index(
        ev, ["person_id"], HGBA1C.value_name, {"hgba1c_median": 0.5, "hgba1c_p90": 0.9}
    )


def heart_failure_baseline_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest creatinine on or before each heart-failure patient's entry date."""
    t = Tables(spark, data_dir)
    hf = heart_failure(t["condition_occurrence"], t["concept"], t["visit_occurrence"])
    ev = creatinine_events(t).where(F.col("person_id").isNotNull())
    base = asof_join(
        ev, hf, "backward", date_col=CREATININE.date_col,
        anchor_date_col="heart_failure_entry_date",
    )
    return base.select(
        "person_id",
        F.col("anchor_date").alias("heart_failure_entry_date"),
        "all_creatinine_entry_date",
        "all_creatinine_value",
        "all_creatinine_value_unit",
    )


# --- Test SQL (DuckDB), written naively: join then rank, no rewrites. ---

_CREAT = """
  creat AS (
    SELECT m.person_id, m.measurement_date AS all_creatinine_entry_date,
           m.value_as_number AS all_creatinine_value,
           m.unit_source_value AS all_creatinine_value_unit
    FROM measurement m JOIN concept c ON m.measurement_concept_id = c.concept_id
    WHERE c.concept_name IN ('Creatinine',
                             'Creatinine | Serum or Plasma | Chemistry - non-challenge',
                             'Creatinine [Mass/volume] in Serum or Plasma')
      AND m.value_as_number IS NOT NULL AND m.person_id IS NOT NULL),
  anchors AS (
    SELECT DISTINCT person_id, visit_start_date AS anchor_date
    FROM visit_occurrence WHERE visit_concept_id IN (9201, 9203))"""

LABS_OF_INPATIENT_PEOPLE_SQL = f"""
WITH {_CREAT}
SELECT DISTINCT * FROM creat
WHERE person_id IN (SELECT person_id FROM anchors)
"""

_PAIRS = f"""
WITH {_CREAT},
  pairs AS (
    SELECT e.*, a.person_id AS anchor_pid, a.anchor_date,
           a.anchor_date - 30 AS date_range_start, a.anchor_date + 30 AS date_range_end
    FROM creat e JOIN anchors a ON e.person_id = a.person_id
     AND e.all_creatinine_entry_date BETWEEN a.anchor_date - 30 AND a.anchor_date + 30)"""

LABS_NEAR_INPATIENT_VISIT_SQL = _PAIRS + "\nSELECT DISTINCT * FROM pairs\n"

LABS_DURING_INPATIENT_VISIT_SQL = f"""
WITH {_CREAT},
  stays AS (SELECT DISTINCT person_id, visit_start_date AS anchor_date, visit_end_date
            FROM visit_occurrence WHERE visit_concept_id IN (9201, 9203))
SELECT DISTINCT e.*, a.person_id AS anchor_pid, a.anchor_date,
       a.anchor_date AS date_range_start, a.visit_end_date AS date_range_end
FROM creat e JOIN stays a ON e.person_id = a.person_id
 AND e.all_creatinine_entry_date BETWEEN a.anchor_date AND a.visit_end_date
"""

_ASOF = """
WITH {creat},
  cand AS (
    SELECT a.person_id, a.anchor_date, e.all_creatinine_entry_date, e.all_creatinine_value,
           e.all_creatinine_value_unit,
           row_number() OVER (PARTITION BY a.person_id, a.anchor_date
                              ORDER BY {order}, e.all_creatinine_value ASC NULLS LAST,
                                       e.all_creatinine_value_unit ASC NULLS LAST) AS rn
    FROM anchors a JOIN creat e ON e.person_id = a.person_id {cond})
SELECT person_id, anchor_date, all_creatinine_entry_date, all_creatinine_value,
       all_creatinine_value_unit, person_id AS anchor_pid
FROM cand WHERE rn = 1
"""

LAB_BEFORE_VISIT_SQL = _ASOF.format(
    creat=_CREAT, order="e.all_creatinine_entry_date DESC",
    cond="AND e.all_creatinine_entry_date <= a.anchor_date",
)
LAB_AFTER_VISIT_SQL = _ASOF.format(
    creat=_CREAT, order="e.all_creatinine_entry_date ASC",
    cond="AND e.all_creatinine_entry_date >= a.anchor_date",
)
LAB_NEAREST_VISIT_SQL = _ASOF.format(
    creat=_CREAT,
    order="abs(e.all_creatinine_entry_date - a.anchor_date) ASC, e.all_creatinine_entry_date DESC",
    cond="",
)

LAB_WINDOW_MIN_SQL = _PAIRS + """
SELECT person_id, anchor_date, min(all_creatinine_value) AS all_creatinine_value
FROM pairs GROUP BY person_id, anchor_date
"""

LAB_WINDOW_MAX_SQL = _PAIRS + """
SELECT person_id, anchor_date, max(all_creatinine_value) AS all_creatinine_value
FROM pairs GROUP BY person_id, anchor_date
"""

LAB_WINDOW_MEDIAN_SQL = _PAIRS + """,
  ranked AS (
    SELECT person_id, anchor_date, all_creatinine_value,
           row_number() OVER (PARTITION BY person_id, anchor_date
                              ORDER BY all_creatinine_value) - 1 AS idx,
           count(*) OVER (PARTITION BY person_id, anchor_date) AS n
    FROM pairs)
SELECT person_id, anchor_date, all_creatinine_value FROM ranked
WHERE idx = floor((n - 1) * 0.5 + 0.5)
"""

_WINDOW_ROW = _PAIRS + """,
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id, anchor_date
                                 ORDER BY {order}, all_creatinine_value ASC NULLS LAST,
                                          all_creatinine_value_unit ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM pairs))
SELECT person_id, all_creatinine_entry_date, all_creatinine_value, all_creatinine_value_unit,
       anchor_pid, anchor_date, date_range_start, date_range_end
FROM ranked WHERE rn = 1
"""

LAB_WINDOW_FIRST_SQL = _WINDOW_ROW.format(order="all_creatinine_entry_date ASC")
LAB_WINDOW_LAST_SQL = _WINDOW_ROW.format(order="all_creatinine_entry_date DESC")
LAB_WINDOW_CLOSEST_SQL = _WINDOW_ROW.format(
    order="abs(all_creatinine_entry_date - anchor_date) ASC, all_creatinine_entry_date DESC"
)

_HBA1C = """
  a1c AS (
    SELECT m.person_id, m.measurement_date, m.value_as_number, m.unit_source_value
    FROM measurement m JOIN concept c ON m.measurement_concept_id = c.concept_id
    WHERE c.concept_name IN ('Hemoglobin A1c/Hemoglobin.total in Blood by Electrophoresis',
                             'Hemoglobin A1c/Hemoglobin.total in Blood by calculation',
                             'Hemoglobin A1c/Hemoglobin.total in Blood by IFCC protocol',
                             'Hemoglobin A1c/Hemoglobin.total in Blood',
                             'Hemoglobin A1c/Hemoglobin.total in Blood by HPLC')
      AND m.value_as_number IS NOT NULL AND m.person_id IS NOT NULL)"""

ALL_HGBA1C_SQL = f"""
WITH {_HBA1C}
SELECT DISTINCT person_id, measurement_date AS all_hgba1c_entry_date,
       value_as_number AS all_hgba1c_value, unit_source_value AS all_hgba1c_value_unit
FROM a1c
"""

HBA1C_PERSON_QUANTILES_SQL = f"""
WITH {_HBA1C},
  ranked AS (
    SELECT person_id, value_as_number,
           row_number() OVER (PARTITION BY person_id ORDER BY value_as_number) - 1 AS idx,
           count(*) OVER (PARTITION BY person_id) AS n
    FROM a1c)
SELECT person_id,
       max(CASE WHEN idx = floor((n - 1) * 0.5 + 0.5) THEN value_as_number END) AS hgba1c_median,
       max(CASE WHEN idx = floor((n - 1) * 0.9 + 0.5) THEN value_as_number END) AS hgba1c_p90
FROM ranked GROUP BY person_id
"""

HEART_FAILURE_BASELINE_CREATININE_SQL = (
    f"WITH {_CREAT},\n  hf AS ("
    + HEART_FAILURE_SQL
    + """),
  cand AS (
    SELECT h.person_id, h.heart_failure_entry_date, e.all_creatinine_entry_date,
           e.all_creatinine_value, e.all_creatinine_value_unit,
           row_number() OVER (PARTITION BY h.person_id, h.heart_failure_entry_date
                              ORDER BY e.all_creatinine_entry_date DESC,
                                       e.all_creatinine_value ASC NULLS LAST,
                                       e.all_creatinine_value_unit ASC NULLS LAST) AS rn
    FROM hf h JOIN creat e ON e.person_id = h.person_id
     AND e.all_creatinine_entry_date <= h.heart_failure_entry_date)
SELECT person_id, heart_failure_entry_date, all_creatinine_entry_date, all_creatinine_value,
       all_creatinine_value_unit
FROM cand WHERE rn = 1
"""
)
