"""Vital signs: blood-pressure pairing, the first high reading, and vital-sign
groups selected through the cohort-builder concept tree.

Systolic and diastolic readings are separate measurement rows that share a
timestamp. Pairing is an equi-join on (person, timestamp): the key is as fine
as the readings themselves, so even a person with a huge number of
measurements spreads across many join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.hierarchy import descendants_by_path
from ..operators.joins import broadcast_if_small
from ..session import cut_lineage

# Measurement source values of systolic and diastolic pressure (LOINC and SNOMED).
SYSTOLIC_CODES = ["8480-6", "8459-0", "271649006"]
DIASTOLIC_CODES = ["8462-4", "8453-3", "271650006"]


def _readings(measurement: DataFrame, codes: Sequence[str], value_col: str) -> DataFrame:
    return measurement.where(
        F.col("measurement_source_value").isin(list(codes))
        & F.col("measurement_datetime").isNotNull()
    ).select(
        F.col("person_id"),
        F.col("measurement_datetime").alias("__ts"),
        F.col("value_as_number").alias(value_col),
    )


def blood_pressure_pairs(
    measurement: DataFrame,
    systolic_min: float | None = None,
    diastolic_min: float | None = None,
) -> DataFrame:
    """Systolic/diastolic pairs at the same moment.

    ``(person_id, measurement_date, bp_systolic, bp_diastolic)``, one row per
    pair: m systolic and n diastolic readings at one time give m x n rows.
    Optional minimums are applied to each side before the join.
    """
    sys_ = _readings(measurement, SYSTOLIC_CODES, "bp_systolic")
    dia = _readings(measurement, DIASTOLIC_CODES, "bp_diastolic")
    if systolic_min is not None:
        sys_ = sys_.where(F.col("bp_systolic") >= systolic_min)
    if diastolic_min is not None:
        dia = dia.where(F.col("bp_diastolic") >= diastolic_min)
    pairs = sys_.join(dia, on=["person_id", "__ts"], how="inner")
    return pairs.select(
        "person_id",
        F.to_date("__ts").alias("measurement_date"),
        "bp_systolic",
        "bp_diastolic",
    )


def first_high_bp(
    measurement: DataFrame,
    systolic_min: float = 140,
    diastolic_min: float = 90,
    require_both: bool = True,
    out_col: str = "measurement_date",
) -> DataFrame:
    """Each person's first date with a high pair.

    By default both limits must be met (140/90 qualifies, 150/85 does not);
    ``require_both=False`` takes either. Some pair of a moment is high exactly
    if the highest readings of that moment are, so no pairs are formed.
    """
    systolic = F.col("measurement_source_value").isin(SYSTOLIC_CODES)
    diastolic = F.col("measurement_source_value").isin(DIASTOLIC_CODES)
    moments = (
        measurement.where((systolic | diastolic) & F.col("measurement_datetime").isNotNull() & F.col("person_id").isNotNull())
        .groupBy("person_id", "measurement_datetime")
        .agg(
            F.max(F.when(systolic, F.col("value_as_number"))).alias("__systolic"),
            F.max(F.when(diastolic, F.col("value_as_number"))).alias("__diastolic"),
            (F.count_if(systolic) > 0).alias("__has_systolic"),
            (F.count_if(diastolic) > 0).alias("__has_diastolic"),
        )
        .where("__has_systolic and __has_diastolic")
    )
    high = [F.col("__systolic") >= systolic_min, F.col("__diastolic") >= diastolic_min]
    return moments.where(high[0] & high[1] if require_both else high[0] | high[1]).groupBy("person_id").agg(
        F.min(F.to_date("measurement_datetime")).alias(out_col)
    )


# Seed concepts of the cohort-builder vital-sign groups (standard LOINC ids).
BMI_SEEDS = [3038553]
HEIGHT_SEEDS = [3036277, 3023540]
WEIGHT_SEEDS = [3025315, 3013762]
SYSTOLIC_SEEDS = [4152194, 3018586, 3004249]
DIASTOLIC_SEEDS = [4154790, 3012888, 3034703]
EJECTION_FRACTION_SEEDS = [3027172, 3027385, 3016171, 3004651, 3019817, 3007326]


def _hierarchy_measurements(measurement: DataFrame, cb_criteria: DataFrame, seeds) -> DataFrame:
    ids = broadcast_if_small(descendants_by_path(cb_criteria, seeds))
    return measurement.join(ids, measurement["measurement_concept_id"] == ids["concept_id"], "left_semi")


def _unit_names(concept: DataFrame, m: DataFrame) -> DataFrame:
    """Add ``__unit_name``. The few rows of one vital sign are saved, so that ``measurement`` is read once for them and their units."""
    m = cut_lineage(m.select("person_id", "measurement_date", "value_as_number", "unit_concept_id"))
    used = m.select(F.col("unit_concept_id").alias("concept_id")).where(
        F.col("concept_id").isNotNull()
    ).distinct()
    units = broadcast_if_small(
        concept.select("concept_id", "concept_name").join(used, "concept_id", "left_semi")
    )
    units = units.select(F.col("concept_id").alias("__unit"), F.col("concept_name").alias("__unit_name"))
    return m.join(units, m["unit_concept_id"] == units["__unit"], "left")


def bmi(measurement: DataFrame, cb_criteria: DataFrame, seeds=BMI_SEEDS) -> DataFrame:
    """Recorded body-mass index values: ``person_id, measurement_date, bmi``."""
    m = _hierarchy_measurements(measurement, cb_criteria, seeds)
    return m.select("person_id", "measurement_date", F.col("value_as_number").alias("bmi"))


def heights(
    measurement: DataFrame, cb_criteria: DataFrame, concept: DataFrame, seeds=HEIGHT_SEEDS
) -> DataFrame:
    """Recorded heights with unit names: ``person_id, measurement_date, height, unit_concept_name``."""
    m = _unit_names(concept, _hierarchy_measurements(measurement, cb_criteria, seeds))
    return m.select(
        "person_id", "measurement_date", F.col("value_as_number").alias("height"),
        F.col("__unit_name").alias("unit_concept_name"),
    )


def weights(
    measurement: DataFrame, cb_criteria: DataFrame, concept: DataFrame, seeds=WEIGHT_SEEDS
) -> DataFrame:
    """Recorded weights with unit names: ``person_id, weight_entry_date, weight_value, weight_unit``."""
    m = _unit_names(concept, _hierarchy_measurements(measurement, cb_criteria, seeds))
    return m.select(
        "person_id", F.col("measurement_date").alias("weight_entry_date"),
        F.col("value_as_number").alias("weight_value"), F.col("__unit_name").alias("weight_unit"),
    )


def _pressure(measurement: DataFrame, cb_criteria: DataFrame, seeds) -> DataFrame:
    m = _hierarchy_measurements(measurement, cb_criteria, seeds)
    return m.select(
        "person_id", F.to_date("measurement_datetime").alias("measurement_date"), "value_as_number"
    )


def systolic_bp(measurement: DataFrame, cb_criteria: DataFrame, seeds=SYSTOLIC_SEEDS) -> DataFrame:
    """Systolic pressures by standard concept, dated by the measurement time."""
    return _pressure(measurement, cb_criteria, seeds)


def diastolic_bp(measurement: DataFrame, cb_criteria: DataFrame, seeds=DIASTOLIC_SEEDS) -> DataFrame:
    """Diastolic pressures by standard concept, dated by the measurement time."""
    return _pressure(measurement, cb_criteria, seeds)


def ejection_fraction(
    measurement: DataFrame, cb_criteria: DataFrame, seeds=EJECTION_FRACTION_SEEDS
) -> DataFrame:
    """Recorded left-ventricular ejection fractions: ``person_id, measurement_date, ef``."""
    m = _hierarchy_measurements(measurement, cb_criteria, seeds)
    return m.select("person_id", "measurement_date", F.col("value_as_number").alias("ef"))
