"""Survey answers by question concept."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog.presets import SURVEYS, Preset


def survey_answers(
    ds_survey: DataFrame, question_ids: Iterable[int], value_name: str, date_col: str
) -> DataFrame:
    """``person_id, <value>_survey_question, <value>_survey_response, <date_col>``."""
    ids = [int(q) for q in question_ids]
    return ds_survey.where(F.col("question_concept_id").isin(ids)).select(
        "person_id",
        F.col("question").alias(f"{value_name}_survey_question"),
        F.col("answer").alias(f"{value_name}_survey_response"),
        F.to_date("survey_datetime").alias(date_col),
    )


def survey_preset(ds_survey: DataFrame, preset: Preset) -> DataFrame:
    return survey_answers(ds_survey, preset.codes, preset.value_name, preset.date_col)


def all_survey_answers(ds_survey: DataFrame, presets: Iterable[Preset] = SURVEYS) -> DataFrame:
    """Long table of every survey preset: feature (its date column's name), person, question, answer, date."""
    feats = {}
    for p in presets:
        for q in p.codes:
            feats[int(q)] = p.date_col
    mapping = F.create_map(*[x for q, v in feats.items() for x in (F.lit(q), F.lit(v))])
    return ds_survey.where(F.col("question_concept_id").isin(list(feats))).select(
        mapping[F.col("question_concept_id")].alias("feature"),
        "person_id",
        "question",
        "answer",
        F.to_date("survey_datetime").alias("entry_date"),
    ).distinct()


def latest_answers(ds_survey: DataFrame, presets: Iterable[Preset] = SURVEYS) -> DataFrame:
    """One row per person with a column for each preset: the answers of the latest day that has any.

    Answers are distinct and ascending; null ones and those without a date don't count. A preset the
    person never answered is null.
    """
    presets = list(presets)
    dated = all_survey_answers(ds_survey, presets).where("answer is not null and entry_date is not null")
    days = dated.groupBy("person_id", "feature", "entry_date").agg(F.sort_array(F.collect_set("answer")).alias("answers"))
    latest = days.groupBy("person_id").pivot("feature", [p.date_col for p in presets]).agg(F.max_by("answers", "entry_date"))
    return latest.select("person_id", *[F.col(p.date_col).alias(p.date_col.removesuffix("_entry_date")) for p in presets])
