"""Computable phenotypes: heart failure and hypertension.

Both reduce to per-person minimum dates over a few event streams, so each is
one or two scans plus map-side-combined aggregates; the heart-failure
definition reads the diagnosis table once for both of its arms.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import icd_codes, terms
from ..operators.sets import earliest_of
from .clinical import coded_conditions, medications, setting_flags
from .vitals import first_high_bp


def heart_failure(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    visit_occurrence: DataFrame,
    codes: Mapping[str, Sequence[str]] = icd_codes.HEART_FAILURE,
    outpatient_count: int = 2,
    out_col: str = "heart_failure_entry_date",
) -> DataFrame:
    """One inpatient or ``outpatient_count`` outpatient diagnoses.

    Entry is the earlier of the first inpatient diagnosis date and the
    ``outpatient_count``-th distinct outpatient date (no gap rule). A row may
    count as both. ``person_id`` keeps its input type.
    """
    rows = setting_flags(coded_conditions(condition_occurrence, concept, codes), visit_occurrence)
    # One row per person and day, so the window is bounded by the calendar.
    days = (
        rows.where("person_id is not null and condition_start_date is not null and (inpatient or outpatient)")
        .groupBy("person_id", "condition_start_date")
        .agg(F.max("inpatient").alias("inpatient"), F.max("outpatient").alias("outpatient"))
    )
    by_date = Window.partitionBy("person_id").orderBy("condition_start_date")
    counted = days.withColumn("__outpatient_days", F.count_if("outpatient").over(by_date))
    return (
        counted.where(F.col("inpatient") | (F.col("__outpatient_days") >= outpatient_count))
        .groupBy("person_id")
        .agg(F.min("condition_start_date").alias(out_col))
    )


def hypertension(
    drug_exposure: DataFrame,
    concept: DataFrame,
    measurement: DataFrame,
    med_terms=terms.ANTI_HYPERTENSIVES,
    out_col: str = "hypertension_entry_date",
) -> DataFrame:
    """Earlier of the first anti-hypertensive exposure and the first high BP pair."""
    meds = (
        medications(drug_exposure, concept, med_terms, "__d")
        .groupBy("person_id")
        .agg(F.min("__d").alias("__d"))
    )
    bp = first_high_bp(measurement, out_col="__d")
    return earliest_of([meds, bp], ["__d", "__d"], out_col)
