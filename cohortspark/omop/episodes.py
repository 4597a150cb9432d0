"""Episodes of care: continuous treatment with a drug class, and hospital admissions with their readmissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import terms
from ..catalog.presets import Preset
from ..operators.intervals import merge_intervals
from .catalog_features import medication_exposures


def medication_eras(drug_exposure: DataFrame, concept: DataFrame, presets: Sequence[Preset], gap_days: int = 30) -> DataFrame:
    """Treatment periods per (feature, person): days covered by exposures, with at most ``gap_days`` uncovered days in a row."""
    exposures = medication_exposures(drug_exposure, concept, presets, ["drug_exposure_start_date", "drug_exposure_end_date"])
    eras = merge_intervals(exposures, ["feature", "person_id"], "drug_exposure_start_date", "drug_exposure_end_date", gap_days + 1)
    return eras.select(
        "feature", "person_id", F.col("first_day").alias("era_start_date"), F.col("last_day").alias("era_end_date"),
        F.col("n_intervals").alias("n_exposures"), "days_covered")


def hospital_readmissions(visit_occurrence: DataFrame, within_days: int = 30) -> DataFrame:
    """Hospital admissions, each with the person's next one.

    Stays that share a day are one admission, so a transfer is no readmission.
    """
    stays = visit_occurrence.where(F.col("visit_concept_id").isin(terms.INPATIENT_OR_EMERGENCY) & F.col("person_id").isNotNull())
    admissions = merge_intervals(stays, ["person_id"], "visit_start_date", "visit_end_date", 0)
    following = F.lead("first_day").over(Window.partitionBy("person_id").orderBy("first_day"))
    days = F.datediff("next_admission_date", "last_day")
    return admissions.withColumn("next_admission_date", following).select(
        "person_id", F.col("first_day").alias("admission_date"), F.col("last_day").alias("discharge_date"),
        F.col("n_intervals").alias("n_stays"), "next_admission_date", days.alias("days_to_readmission"),
        F.coalesce(days <= within_days, F.lit(False)).alias("readmitted"))
