"""Health-record event extractors over OMOP tables.

Each function takes the source DataFrames and returns an event table
``(person_id, date, ...)`` ready for ``operators.feature.event_feature``.

Code sets are applied as early as possible: ICD patterns filter the
condition rows before any join (the vocabulary test that needs the source
concept comes after, on far fewer rows); drug, lab and procedure code sets
are resolved on the small ``concept`` table first and then semi-joined to the
event table, broadcast only when the resolved concept set has been counted
and found small.

Join keys that are often null (a condition's ``visit_occurrence_id`` is null
for a large share of rows) get a spread-out stand-in before a shuffle join, so
they cannot pile up in the one task that owns the null key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import terms
from ..catalog.presets import Preset
from ..functions.codes import ICD9, ICD10, concept_match, icd_match, like_any
from ..operators.codesets import tag_concepts_by_terms
from ..operators.idsets import rows_with_ids
from ..operators.joins import broadcast_if_small
from ..session import cut_lineage


def _all_patterns(code_sets: Iterable[Mapping[str, Sequence[str]] | None]) -> list[str] | None:
    out: list[str] = []
    for codes in code_sets:
        if codes is None:
            return None
        for key in ("icd9", "icd10"):
            out.extend(codes.get(key) or [])
    return out


def concept_vocabulary(concept: DataFrame, vocabularies: Sequence[str] | None = None) -> DataFrame:
    """``(concept_id, vocabulary_id)``, optionally for some vocabularies only."""
    c = concept.select("concept_id", "vocabulary_id")
    if vocabularies is not None:
        c = c.where(F.col("vocabulary_id").isin(list(vocabularies)))
    return c


def with_source_vocabulary(
    conditions: DataFrame,
    concept: DataFrame,
    vocabularies: Sequence[str] | None = None,
    vocabulary_like: str | None = None,
) -> DataFrame:
    """Inner-join condition rows to their source concept's vocabulary."""
    vocab = concept_vocabulary(concept, vocabularies)
    if vocabulary_like is not None:
        vocab = vocab.where(F.col("vocabulary_id").like(vocabulary_like))
    vocab = broadcast_if_small(vocab.withColumnRenamed("concept_id", "__src_concept"))
    return conditions.join(
        vocab, conditions["condition_source_concept_id"] == vocab["__src_concept"], "inner"
    ).drop("__src_concept")


def flag_by_key(
    df: DataFrame, key: str, keys: DataFrame, keys_col: str, flag: str, spread: Sequence[str],
    value_col: str | None = None,
) -> DataFrame:
    """Add boolean ``flag``: ``df[key]`` occurs in ``keys[keys_col]``.

    Rows with a null key match nothing (flag false). In the shuffle a hash of
    their ``spread`` columns stands in for the key, so a key that is mostly
    null never concentrates in one partition. ``keys`` must be unique on
    ``keys_col``. With ``value_col``, that column of ``keys`` is carried
    over as well (null where there is no match).
    """
    cols = [F.col(keys_col).alias("__k")]
    if value_col:
        cols.append(F.col(value_col))
    k = keys.select(*cols).withColumn(flag, F.lit(True))
    stand_in = F.pmod(F.xxhash64(*spread), F.lit(1 << 30)).cast(df.schema[key].dataType)
    same = (F.coalesce(df[key], stand_in) == k["__k"]) & df[key].isNotNull()
    joined = df.join(k, same, "left").drop("__k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def coded_conditions(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    codes: Mapping[str, Sequence[str]] | None,
) -> DataFrame:
    """Condition rows matching an ICD code set, with ``vocabulary_id``.

    ``codes=None`` keeps every row whose source concept exists, whatever its
    vocabulary, and adds no column.
    """
    co = condition_occurrence
    if codes is None:
        # 0 is "no matching concept", never a coded diagnosis.
        return rows_with_ids(co.where(F.col("condition_source_concept_id") != 0), "condition_source_concept_id", concept, "concept_id")
    patterns = _all_patterns([codes]) or []
    co = co.where(like_any(F.col("condition_source_value"), patterns))
    co = with_source_vocabulary(co, concept, [ICD9, ICD10])
    return co.where(icd_match(F.col("vocabulary_id"), F.col("condition_source_value"), codes))


def conditions(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    codes: Mapping[str, Sequence[str]] | None,
    date_col: str = "condition_start_date",
    keep_code: bool = False,
) -> DataFrame:
    """Diagnosis events: ``person_id, <date_col>`` (+ ``condition_source_value``)."""
    co = coded_conditions(condition_occurrence, concept, codes)
    cols = [F.col("person_id"), F.col("condition_start_date").alias(date_col)]
    if keep_code:
        cols.append(F.col("condition_source_value"))
    return co.select(*cols)


def setting_flags(condition_rows: DataFrame, visit_occurrence: DataFrame) -> DataFrame:
    """Add ``inpatient`` and ``outpatient`` flags to condition rows.

    Inpatient: claim header type 38000200-38000214, or a visit of type 9201 or
    9203. Outpatient: header 38000230-38000244, or a 9202 visit. The visit is
    optional (left join), so a row without a visit can still qualify by type.
    """
    visits = visit_occurrence.select("visit_occurrence_id", "visit_concept_id")
    flagged = flag_by_key(
        condition_rows, "visit_occurrence_id", visits, "visit_occurrence_id", "__has_visit",
        spread=["person_id", "condition_start_date"], value_col="visit_concept_id",
    )
    vtype = F.col("visit_concept_id")
    ctype = F.col("condition_type_concept_id")
    inp = ctype.isin(terms.INPATIENT_HEADERS) | vtype.isin(terms.INPATIENT_OR_EMERGENCY)
    outp = ctype.isin(terms.OUTPATIENT_HEADERS) | vtype.isin(terms.OUTPATIENT)
    return (
        flagged.withColumn("inpatient", F.coalesce(inp, F.lit(False)))
        .withColumn("outpatient", F.coalesce(outp, F.lit(False)))
        .drop("__has_visit", "visit_concept_id")
    )


def inpatient_conditions(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    visit_occurrence: DataFrame,
    codes: Mapping[str, Sequence[str]] | None,
    date_col: str = "condition_start_date",
) -> DataFrame:
    """Diagnoses in an inpatient setting: ``person_id, <date_col>``."""
    rows = setting_flags(coded_conditions(condition_occurrence, concept, codes), visit_occurrence)
    return rows.where("inpatient").select(
        "person_id", F.col("condition_start_date").alias(date_col)
    )


def outpatient_conditions(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    visit_occurrence: DataFrame,
    codes: Mapping[str, Sequence[str]] | None,
) -> DataFrame:
    """Diagnoses in an outpatient setting: person, start date, raw code."""
    rows = setting_flags(coded_conditions(condition_occurrence, concept, codes), visit_occurrence)
    return rows.where("outpatient").select(
        "person_id", "condition_start_date", "condition_source_value"
    )


#: Hospitalization rule: a primary inpatient header or a final diagnosis.
PRIMARY_HEADER = 38000200
FINAL_DIAGNOSIS = 4230359


def hospitalizations(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    visit_occurrence: DataFrame,
    codes: Mapping[str, Sequence[str]] | None,
    date_col: str = "hospitalization_entry_date",
    code_col: str | None = None,
    vocabulary_col: str | None = None,
) -> DataFrame:
    """Hospitalizations with a coded primary or final diagnosis, dated by visit start.

    Condition rows join their visit (inner; visit 9201 or 9203) and their
    source concept (inner; vocabulary ``LIKE 'ICD%'``), and need header type
    38000200 or status 4230359, plus the code set when given.
    """
    co = condition_occurrence.where(
        F.col("visit_occurrence_id").isNotNull()
        & (
            (F.col("condition_type_concept_id") == PRIMARY_HEADER)
            | (F.col("condition_status_concept_id") == FINAL_DIAGNOSIS)
        )
    )
    if codes is not None:
        patterns = _all_patterns([codes]) or []
        co = co.where(like_any(F.col("condition_source_value"), patterns))
    co = with_source_vocabulary(co, concept, vocabulary_like="ICD%")
    if codes is not None:
        co = co.where(icd_match(F.col("vocabulary_id"), F.col("condition_source_value"), codes))
    visits = visit_occurrence.where(
        F.col("visit_concept_id").isin(terms.INPATIENT_OR_EMERGENCY)
    ).select(F.col("visit_occurrence_id").alias("__vid"), "visit_start_date")
    joined = co.join(visits, co["visit_occurrence_id"] == visits["__vid"], "inner")
    cols = [F.col("person_id"), F.col("visit_start_date").alias(date_col)]
    if code_col:
        cols.append(F.col("condition_source_value").alias(code_col))
    if vocabulary_col:
        cols.append(F.col("vocabulary_id").alias(vocabulary_col))
    return joined.select(*cols)


def inpatient_visits(visit_occurrence: DataFrame) -> DataFrame:
    """Start dates of inpatient or emergency visits: ``person_id, visit_start_date``."""
    return visit_occurrence.where(
        F.col("visit_concept_id").isin(terms.INPATIENT_OR_EMERGENCY)
    ).select("person_id", "visit_start_date")


def hospital_stays(visit_occurrence: DataFrame) -> DataFrame:
    """Inpatient or emergency stays, one for each person and start: ``person_id, visit_start_date, discharge_date``.

    The latest end of the stay's visits counts; a missing end, or one before the start, gives the start.
    """
    visits = visit_occurrence.where(F.col("visit_concept_id").isin(terms.INPATIENT_OR_EMERGENCY))
    return visits.groupBy("person_id", "visit_start_date").agg(
        F.greatest(F.max("visit_end_date"), F.col("visit_start_date")).alias("discharge_date"))


def procedure_concepts(concept: DataFrame, codes: Sequence[str]) -> DataFrame:
    """CPT-4 concepts whose code matches one of ``codes`` (LIKE patterns)."""
    return concept.where(
        (F.col("vocabulary_id") == "CPT4") & like_any(F.col("concept_code"), list(codes))
    ).select("concept_id")


def procedures(
    procedure_occurrence: DataFrame,
    concept: DataFrame,
    codes: Sequence[str],
    date_col: str = "procedure_date",
) -> DataFrame:
    """Procedure events by CPT-4 code: ``person_id, <date_col>``."""
    ids = broadcast_if_small(procedure_concepts(concept, codes))
    po = procedure_occurrence.join(
        ids, procedure_occurrence["procedure_source_concept_id"] == ids["concept_id"], "left_semi"
    )
    return po.select("person_id", F.col("procedure_date").alias(date_col))


def drug_concepts(concept: DataFrame, med_terms: Iterable[str | Sequence[str]]) -> DataFrame:
    """Concepts whose lower-cased name contains one of the drug terms."""
    c = concept.where(F.col("concept_id") != 0)
    return tag_concepts_by_terms(c, {"terms": list(med_terms)}).select("concept_id")


def medications(
    drug_exposure: DataFrame,
    concept: DataFrame,
    med_terms: Iterable[str | Sequence[str]],
    date_col: str = "drug_exposure_start_date",
) -> DataFrame:
    """Drug exposures by name terms: ``person_id, <date_col>``."""
    ids = broadcast_if_small(cut_lineage(drug_concepts(concept, med_terms)))
    de = drug_exposure.join(ids, drug_exposure["drug_concept_id"] == ids["concept_id"], "left_semi")
    return de.select("person_id", F.col("drug_exposure_start_date").alias(date_col))


def lab_concepts(
    concept: DataFrame,
    concept_codes: Iterable[int | str] | None = None,
    concept_names: Iterable[str] | None = None,
) -> DataFrame:
    return concept.where(
        concept_match(F.col("concept_id"), F.col("concept_name"), concept_codes, concept_names)
    ).select("concept_id")


def labs(
    measurement: DataFrame,
    concept: DataFrame,
    concept_names: Iterable[str] | None = None,
    concept_codes: Iterable[int | str] | None = None,
    date_col: str = "measurement_date",
    val_col: str = "value",
) -> DataFrame:
    """Lab results: ``person_id, <date_col>, <val_col>, <val_col>_unit``.

    No unit conversion; the unit is the recorded text.
    """
    ids = broadcast_if_small(lab_concepts(concept, concept_codes, concept_names))
    m = measurement.join(ids, measurement["measurement_concept_id"] == ids["concept_id"], "left_semi")
    return m.select(
        "person_id",
        F.col("measurement_date").alias(date_col),
        F.col("value_as_number").alias(val_col),
        F.col("unit_source_value").alias(f"{val_col}_unit"),
    )


def lab_preset_events(measurement: DataFrame, concept: DataFrame, preset: Preset) -> DataFrame:
    """Lab events of a lab preset, null values dropped, named by the preset."""
    names = preset.codes.get("concept_names")
    ids = preset.codes.get("concept_codes")
    ev = labs(measurement, concept, names, ids, preset.date_col, preset.value_name)
    return ev.where(F.col(preset.value_name).isNotNull())


def is_ehr_source(src_id: Column) -> Column:
    """True for records from an EHR site: lower-cased source starts 'ehr site'."""
    return F.lower(src_id).startswith("ehr site")
