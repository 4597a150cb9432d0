"""Person-level attributes from survey, registry and program tables.

Deaths, causes of death, state of residence, wearable-study consent,
genome-data availability, primary consent date and area socioeconomic
measures from a masked three-digit ZIP answer. Every lookup table here
(the ZIP-area map, the consent module's concept set) is bounded by a
vocabulary or a geography, not by the number of people, and is broadcast
only after its size has been counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.hierarchy import descendants_by_closure
from ..operators.joins import broadcast_if_small

#: Observation source concept of the ZIP-code survey answer.
ZIP_QUESTION = 1585250


def deaths(death: DataFrame) -> DataFrame:
    """``person_id, death_entry_date``."""
    return death.select("person_id", F.col("death_date").alias("death_entry_date"))


def death_causes(death: DataFrame, concept: DataFrame) -> DataFrame:
    """``person_id, death_cause_date, death_cause_value``; unknown causes are null.

    The date is ``death_cause_date`` when the table has it, else ``death_date``.
    """
    date_col = "death_cause_date" if "death_cause_date" in death.columns else "death_date"
    used = death.select(F.col("cause_concept_id").alias("concept_id")).where("concept_id != 0").distinct()
    labels = broadcast_if_small(
        concept.select("concept_id", "concept_name").join(used, "concept_id", "left_semi")
    ).select(F.col("concept_id").alias("__cause"), F.col("concept_name").alias("death_cause_value"))
    out = death.join(labels, death["cause_concept_id"] == labels["__cause"], "left")
    return out.select("person_id", F.col(date_col).alias("death_cause_date"), "death_cause_value")


def state_of_residence(person_ext: DataFrame) -> DataFrame:
    """``person_id, state_of_residence_value``."""
    return person_ext.select(
        "person_id", F.col("state_of_residence_source_value").alias("state_of_residence_value")
    )


def wear_study(wear: DataFrame) -> DataFrame:
    """Wearable-study consent answer with start and end dates."""
    return wear.select(
        "person_id",
        F.col("resultsconsent_wear").alias("wear_study_consent"),
        F.col("wear_consent_start_date").alias("wear_study_consent_start_date"),
        F.col("wear_consent_end_date").alias("wear_study_consent_end_date"),
    )


def genome_cohort(cb_search_person: DataFrame) -> DataFrame:
    """People with whole-genome variant data: ``person_id``."""
    return cb_search_person.where(F.col("has_whole_genome_variant") == 1).select("person_id").distinct()


def consent_date(
    observation: DataFrame,
    concept: DataFrame,
    concept_ancestor: DataFrame,
    module_name: str = "Consent PII",
    module_class: str = "Module",
) -> DataFrame:
    """Each person's primary consent date.

    The earliest ``observation_date`` whose source concept descends (closure
    table) from the consent module concept.
    """
    module = concept.where(
        (F.col("concept_name") == module_name) & (F.col("concept_class_id") == module_class)
    ).select("concept_id")
    under = broadcast_if_small(descendants_by_closure(concept_ancestor, module))
    obs = observation.join(
        under, observation["observation_source_concept_id"] == under["concept_id"], "left_semi"
    )
    return obs.groupBy("person_id").agg(F.min("observation_date").alias("primary_consent_date"))


def zip3(value: Column) -> Column:
    """The digits before the first ``*`` of a masked ZIP, as an integer; else null."""
    digits = F.regexp_extract(value, r"^([0-9]+)\*", 1)
    return F.when(digits != "", digits.cast("bigint"))


def zip_answers(observation: DataFrame) -> DataFrame:
    """ZIP survey answers (not 'Response removed'-style texts) with their ZIP3."""
    return observation.where(
        (F.col("observation_source_concept_id") == ZIP_QUESTION)
        & ~F.coalesce(F.col("value_as_string").like("Res%"), F.lit(False))
    ).withColumn("__zip3", zip3(F.col("value_as_string")))


def _zip_map(zip3_ses_map: DataFrame) -> DataFrame:
    return broadcast_if_small(zip3_ses_map).withColumnRenamed("zip3", "__map_zip3")


def deprivation_index(
    observation: DataFrame, zip3_ses_map: DataFrame, cb_search_person: DataFrame
) -> DataFrame:
    """Area deprivation index of device wearers (``has_fitbit = 1``)."""
    wearers = cb_search_person.where(F.col("has_fitbit") == 1).select("person_id")
    z = zip_answers(observation).join(wearers, "person_id", "left_semi")
    m = _zip_map(zip3_ses_map)
    out = z.join(m, z["__zip3"] == m["__map_zip3"], "inner")
    return out.select(
        "person_id",
        F.col("observation_date").alias("deprivation_index_entry_date"),
        F.col("deprivation_index").alias("deprivation_index_value"),
    )


def socioeconomics(
    observation: DataFrame, zip3_ses_map: DataFrame, person_ext: DataFrame
) -> DataFrame:
    """Area socioeconomic measures and state of residence of ZIP answers."""
    z = zip_answers(observation)
    m = _zip_map(zip3_ses_map)
    out = z.join(m, z["__zip3"] == m["__map_zip3"], "inner")
    states = person_ext.select("person_id", F.col("state_of_residence_source_value").alias("state_of_residence"))
    out = out.join(states, "person_id", "left")
    return out.select(
        "person_id",
        "observation_datetime",
        F.to_date("observation_datetime").alias("date"),
        F.col("value_as_string").alias("zip_code"),
        F.col("fraction_assisted_income").alias("assisted_income"),
        F.col("fraction_high_school_edu").alias("high_school_education"),
        "median_income",
        F.col("fraction_no_health_ins").alias("no_health_insurance"),
        F.col("fraction_poverty").alias("poverty"),
        F.col("fraction_vacant_housing").alias("vacant_housing"),
        "deprivation_index",
        F.col("acs").alias("american_community_survey_year"),
        "state_of_residence",
    )
