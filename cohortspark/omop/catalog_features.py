"""Many presets in one pass: a long ``(feature, person_id, entry_date, ...)`` table.

Studies usually want dozens of presets at once. Running each preset as its
own query would scan the event table once per preset; here each source table
is scanned once (hospitalizations once more for presets without codes). Rows are tagged with every preset they match (one row per
match), then reduced per (feature, person).

For diagnoses the tagging is a broadcast join of the condition rows with a
literal table of all presets' patterns (see ``operators.codesets``). For
drugs, labs and procedures the tagging happens on ``concept``, giving a small
``(concept_id, feature)`` table that is size-checked and broadcast to the
event scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog.presets import Preset
from ..functions.codes import ICD9, ICD10, like_any
from ..functions.schema import strict_bool
from ..operators.codesets import icd_pattern_rows, tag_by_patterns, tag_concepts_by_terms
from ..operators.joins import broadcast_if_small
from ..operators.literals import literal_table
from ..session import cut_lineage
from .clinical import hospitalizations, setting_flags, with_source_vocabulary


def dates_by_reduction(tagged: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Each person's earliest ``entry_date`` for ``first`` presets, every distinct one for the
    others, in one aggregation: only the others have the date in their grouping key."""
    every = [p.date_col for p in presets if p.reduction != "first"]
    own_day = F.when(F.col("feature").isin(every), F.col("entry_date")).alias("__day")
    return tagged.groupBy("feature", "person_id", own_day).agg(F.min("entry_date").alias("entry_date")).drop("__day")


def condition_first_dates(
    condition_occurrence: DataFrame, concept: DataFrame, presets: Sequence[Preset]
) -> DataFrame:
    """First diagnosis date per (feature, person) for ICD presets."""
    patterns = list(icd_pattern_rows({p.date_col: p.codes for p in presets}))
    # Rows no pattern of any preset can match are dropped first, by a few
    # hashed lookups, before the vocabulary join and the key expansion.
    co = condition_occurrence.where(
        F.col("person_id").isNotNull()
        & like_any(F.col("condition_source_value"), [p for _, _, p in patterns])
    ).select("person_id", "condition_start_date", "condition_source_value", "condition_source_concept_id")
    co = with_source_vocabulary(co, concept, [ICD9, ICD10])
    tagged = tag_by_patterns(co, "condition_source_value", "vocabulary_id", patterns)
    return tagged.groupBy("feature", "person_id").agg(
        F.min("condition_start_date").alias("entry_date")
    )


def medication_exposures(
    drug_exposure: DataFrame, concept: DataFrame, presets: Sequence[Preset], columns: Sequence[str]
) -> DataFrame:
    """``feature, person_id`` and ``columns`` of each exposure, once for every drug-term preset that it matches."""
    c = concept.where(F.col("concept_id") != 0)
    feats = cut_lineage(tag_concepts_by_terms(c, {p.date_col: p.codes for p in presets}))
    feats = broadcast_if_small(feats.withColumnRenamed("concept_id", "__cid"))
    de = drug_exposure.where(F.col("person_id").isNotNull()).select("person_id", "drug_concept_id", *columns)
    return de.join(feats, de["drug_concept_id"] == feats["__cid"], "inner").select("feature", "person_id", *columns)


def medication_first_dates(
    drug_exposure: DataFrame, concept: DataFrame, presets: Sequence[Preset]
) -> DataFrame:
    """First exposure date per (feature, person) for drug-term presets."""
    exposures = medication_exposures(drug_exposure, concept, presets, ["drug_exposure_start_date"])
    return exposures.groupBy("feature", "person_id").agg(F.min("drug_exposure_start_date").alias("entry_date"))


def lab_values(measurement: DataFrame, concept: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Distinct (feature, person, date, value, unit) for lab presets; null values dropped.

    Concepts are tagged by whole, case-sensitive name (a broadcast equi-join
    with the presets' name table); lab concept ids in a preset are matched
    as ids.
    """
    by_name = [
        (p.value_name, None, name) for p in presets for name in p.codes.get("concept_names") or []
    ]
    by_id = [
        (p.value_name, int(cid)) for p in presets for cid in p.codes.get("concept_codes") or []
    ]
    feats = tag_by_patterns(concept.select("concept_id", "concept_name"), "concept_name", None, by_name)
    feats = feats.select("concept_id", "feature")
    if by_id:
        ids = literal_table(concept.sparkSession, by_id, ["feature", "concept_id"], ["string", "bigint"])
        feats = feats.unionByName(ids.select("concept_id", "feature"))
    feats = broadcast_if_small(feats.distinct().withColumnRenamed("concept_id", "__cid"))
    m = measurement.where(
        F.col("person_id").isNotNull() & F.col("value_as_number").isNotNull()
    ).select("person_id", "measurement_concept_id", "measurement_date", "value_as_number", "unit_source_value")
    joined = m.join(feats, m["measurement_concept_id"] == feats["__cid"], "inner")
    return joined.select(
        "feature",
        "person_id",
        F.col("measurement_date").alias("entry_date"),
        F.col("value_as_number").alias("value"),
        F.col("unit_source_value").alias("unit"),
    ).distinct()


def procedure_dates(
    procedure_occurrence: DataFrame, concept: DataFrame, presets: Sequence[Preset]
) -> DataFrame:
    """Procedure dates per preset: every distinct date for ``all`` presets,
    the earliest per person for ``first`` presets."""
    patterns = [(p.date_col, "CPT4", code) for p in presets for code in p.codes]
    c = concept.select("concept_id", "concept_code", "vocabulary_id")
    feats = tag_by_patterns(c, "concept_code", "vocabulary_id", patterns)
    feats = broadcast_if_small(
        feats.select(F.col("concept_id").alias("__cid"), "feature").distinct()
    )
    po = procedure_occurrence.where(F.col("person_id").isNotNull()).select(
        "person_id", "procedure_source_concept_id", "procedure_date"
    )
    joined = po.join(feats, po["procedure_source_concept_id"] == feats["__cid"], "inner").select(
        "feature", "person_id", F.col("procedure_date").alias("entry_date")
    )
    return dates_by_reduction(joined, presets)


def inpatient_first_dates(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    visit_occurrence: DataFrame,
    presets: Sequence[Preset],
) -> DataFrame:
    """First inpatient diagnosis date per (feature, person) for inpatient presets."""
    patterns = list(icd_pattern_rows({p.date_col: p.codes for p in presets}))
    co = condition_occurrence.where(
        F.col("person_id").isNotNull()
        & like_any(F.col("condition_source_value"), [p for _, _, p in patterns])
    ).select(
        "person_id", "condition_start_date", "condition_source_value", "condition_source_concept_id",
        "condition_type_concept_id", "visit_occurrence_id",
    )
    co = with_source_vocabulary(co, concept, [ICD9, ICD10])
    tagged = tag_by_patterns(co, "condition_source_value", "vocabulary_id", patterns)
    rows = setting_flags(tagged, visit_occurrence).where("inpatient")
    return rows.groupBy("feature", "person_id").agg(
        F.min("condition_start_date").alias("entry_date")
    )


def hospitalization_dates(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    visit_occurrence: DataFrame,
    presets: Sequence[Preset],
) -> DataFrame:
    """Hospitalization dates per preset: every distinct date for ``all`` presets,
    each person's earliest for ``first`` presets. A preset without codes takes
    every qualifying hospitalization."""
    rows = hospitalizations(
        condition_occurrence.where(F.col("person_id").isNotNull()),
        concept, visit_occurrence, None, "entry_date", code_col="__code",
        vocabulary_col="vocabulary_id",
    )
    coded = [p for p in presets if p.codes is not None]
    uncoded = [p for p in presets if p.codes is None]
    parts = []
    if coded:
        patterns = list(icd_pattern_rows({p.date_col: p.codes for p in coded}))
        parts.append(
            tag_by_patterns(rows, "__code", "vocabulary_id", patterns).select(
                "feature", "person_id", "entry_date"
            )
        )
    for p in uncoded:
        parts.append(rows.select(F.lit(p.date_col).alias("feature"), "person_id", "entry_date"))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    return dates_by_reduction(tagged, presets)


def sleep_segments(sleep_level: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Segments of every sleep-level preset: all matching segments for ``all``
    presets, each night's first or last for the others.

    One scan: segments are tagged with every preset whose levels (and
    main-sleep rule) they meet, through a broadcast literal table, then
    deduplicated and ranked within each preset's night.
    """
    rows = [
        (p.name, level, bool(p.options.get("main_only", False)), p.reduction)
        for p in presets
        for level in p.codes
    ]
    table = F.broadcast(
        literal_table(
            sleep_level.sparkSession, rows, ["feature", "__level", "__main_only", "__reduction"],
            ["string", "string", "boolean", "string"],
        )
    )
    seg = sleep_level.select(
        "person_id",
        "sleep_date",
        F.col("start_datetime").alias("sleep_datetime"),
        F.col("duration_in_min").alias("sleep_duration"),
        F.col("is_main_sleep").alias("__main_text"),
        F.col("level").alias("sleep_level"),
    )
    tagged = seg.join(table, seg["sleep_level"] == table["__level"], "inner").where(
        ~F.col("__main_only") | (F.col("__main_text") == "true")
    )
    tagged = tagged.withColumn(
        "is_main_sleep", strict_bool(F.col("__main_text"), "is_main_sleep")
    )
    cols = ["feature", "person_id", "sleep_date", "sleep_datetime", "sleep_duration",
            "is_main_sleep", "sleep_level"]
    # A preset has one reduction, so only its own start column orders its nights.
    start, reduction = F.col("sleep_datetime"), F.col("__reduction")
    night = Window.partitionBy("feature", "person_id", "sleep_date").orderBy(
        F.when(reduction == "first", start).asc_nulls_last(),
        F.when(reduction == "last", start).desc_nulls_last(),
        F.col("sleep_duration").asc_nulls_last(),
        F.col("sleep_level").asc_nulls_last(),
    )
    ranked = tagged.select(*cols, "__reduction").distinct().withColumn("__rank", F.row_number().over(night))
    return ranked.where((reduction == "all") | (F.col("__rank") == 1)).select(*cols)
