"""Generic feature jobs: the feature step on a named source or on user SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..omop.events import event_source
from ..operators.feature import event_feature as feature_step
from ..sources.sql import sql_source
from ..sources.tables import Tables
from .conditions import HEART_FAILURE_SQL

#: Example user query: metformin exposures as an event table.
METFORMIN_EXPOSURES_SQL = """
SELECT d.person_id, d.drug_exposure_start_date AS metformin_entry_date
FROM drug_exposure d
JOIN concept c ON d.drug_concept_id = c.concept_id
WHERE lower(c.concept_name) LIKE '%metformin%'
"""


def sql_event_feature(
    spark: SparkSession,
    data_dir: str,
    query: str = METFORMIN_EXPOSURES_SQL,
    date_col: str = "metformin_entry_date",
    aggregate: str = "first",
) -> DataFrame:
    """Any SQL over the export's tables, turned into a feature.

    By default: each person's first metformin exposure. The SQL result goes
    through the feature step (null persons dropped, reduction, DISTINCT,
    schema check) exactly as a built-in extractor's would.
    """
    t = Tables(spark, data_dir)
    events = sql_source(t, query, ["drug_exposure", "concept", "measurement", "condition_occurrence",
                                   "procedure_occurrence", "visit_occurrence", "person"])
    return feature_step(
        events, date_col=date_col, aggregate=aggregate,
        output_schema={"person_id": "bigint", date_col: "date"},
    )


def event_feature(
    spark: SparkSession,
    data_dir: str,
    source: str = "AllHgba1cData",
    anchor_source: str = "heart_failure",
    anchor_range=(-180, 180),
    aggregate: str = "closest",
) -> DataFrame:
    """The feature step on a named source, anchored to a named cohort.

    By default: the HbA1c result closest to each heart-failure patient's
    entry date, within 180 days either side.
    """
    t = Tables(spark, data_dir)
    src = event_source(t, source)
    anchor = event_source(t, anchor_source)
    return feature_step(
        src.events,
        date_col=src.date_col,
        val_col=src.val_col,
        aggregate=aggregate,
        anchor=anchor.events,
        anchor_range=list(anchor_range) if anchor_range is not None else None,
        anchor_date_col=anchor.date_col,
        required_cols=["person_id"] + ([src.val_col] if src.val_col else []),
        people_rows=t.row_count("person"),
    )


SQL_EVENT_FEATURE_SQL = f"""
SELECT person_id, min(metformin_entry_date) AS metformin_entry_date
FROM ({METFORMIN_EXPOSURES_SQL}) WHERE person_id IS NOT NULL GROUP BY person_id
"""


EVENT_FEATURE_SQL = (
    "WITH hf AS (" + HEART_FAILURE_SQL + """),
  a1c AS (
    SELECT m.person_id, m.measurement_date AS all_hgba1c_entry_date,
           m.value_as_number AS all_hgba1c_value, m.unit_source_value AS all_hgba1c_value_unit
    FROM measurement m JOIN concept c ON m.measurement_concept_id = c.concept_id
    WHERE c.concept_name IN ('Hemoglobin A1c/Hemoglobin.total in Blood by Electrophoresis',
                             'Hemoglobin A1c/Hemoglobin.total in Blood by calculation',
                             'Hemoglobin A1c/Hemoglobin.total in Blood by IFCC protocol',
                             'Hemoglobin A1c/Hemoglobin.total in Blood',
                             'Hemoglobin A1c/Hemoglobin.total in Blood by HPLC')
      AND m.value_as_number IS NOT NULL AND m.person_id IS NOT NULL),
  pairs AS (
    SELECT DISTINCT e.*, h.person_id AS anchor_pid, h.heart_failure_entry_date AS anchor_date,
           h.heart_failure_entry_date - 180 AS date_range_start,
           h.heart_failure_entry_date + 180 AS date_range_end
    FROM a1c e JOIN hf h ON e.person_id = h.person_id
     AND e.all_hgba1c_entry_date BETWEEN h.heart_failure_entry_date - 180
                                     AND h.heart_failure_entry_date + 180),
  ranked AS (
    SELECT *, row_number() OVER (
             PARTITION BY person_id, anchor_date
             ORDER BY abs(all_hgba1c_entry_date - anchor_date), all_hgba1c_entry_date DESC,
                      all_hgba1c_value ASC NULLS LAST, all_hgba1c_value_unit ASC NULLS LAST) AS rn
    FROM pairs)
SELECT person_id, all_hgba1c_entry_date, all_hgba1c_value, all_hgba1c_value_unit, anchor_pid,
       anchor_date, date_range_start, date_range_end
FROM ranked WHERE rn = 1
"""
)
