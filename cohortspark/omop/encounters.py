"""Health-record encounter dates across the five event tables.

An encounter date is a measurement, diagnosis or procedure date, or a visit's
end date, of a record from an EHR site, or the start date of any drug
exposure. The five projections are unioned and reduced per person: the
union is aggregated map-side in every branch before the shuffle on person,
so a person with a huge share of the records costs no more than anyone else
after the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_bounded
from .clinical import is_ehr_source

DATE = "encounter_date"


def ehr_dates(records: DataFrame, date_col: str) -> DataFrame:
    """``(person_id, encounter_date)`` of the records from EHR sites; the date may be null."""
    return records.where(is_ehr_source(F.col("src_id"))).select("person_id", F.col(date_col).alias(DATE))


def encounter_events(
    measurement: DataFrame,
    condition_occurrence: DataFrame,
    procedure_occurrence: DataFrame,
    visit_occurrence: DataFrame,
    drug_exposure: DataFrame,
) -> DataFrame:
    """``(person_id, encounter_date)`` over all five sources; the date may be null."""
    out = drug_exposure.select("person_id", F.col("drug_exposure_start_date").alias(DATE))
    for records, date_col in (
        (measurement, "measurement_date"), (condition_occurrence, "condition_start_date"),
        (procedure_occurrence, "procedure_date"), (visit_occurrence, "visit_end_date"),
    ):
        out = out.unionByName(ehr_dates(records, date_col))
    return out


def encounter_first(events: DataFrame, out_col: str = "first_medical_encounter_entry_date") -> DataFrame:
    """Earliest encounter date per person (null if all that person's dates are null)."""
    return events.groupBy("person_id").agg(F.min(DATE).alias(out_col))


def encounter_last(events: DataFrame, out_col: str = "last_medical_encounter_entry_date") -> DataFrame:
    """Latest encounter date per person (null if all that person's dates are null)."""
    return events.groupBy("person_id").agg(F.max(DATE).alias(out_col))


def encounter_dates(events: DataFrame, out_col: str = "medical_encounter_entry_date") -> DataFrame:
    """Distinct (person, encounter date); a null date is one value of its own."""
    return events.select("person_id", F.col(DATE).alias(out_col)).distinct()


def encounter_count(events: DataFrame) -> DataFrame:
    """Distinct encounter days per person (a null date counts once) as ``len``."""
    return (
        encounter_dates(events, DATE)
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("len"))
    )


def people_with_encounters(events: DataFrame, people_rows: int | None = None) -> DataFrame:
    """Distinct persons with any encounter record.

    Broadcast when ``people_rows`` (an upper bound, such as the person
    table's row count) is small enough.
    """
    return broadcast_if_bounded(
        events.select("person_id").where(F.col("person_id").isNotNull()).distinct(), people_rows
    )
