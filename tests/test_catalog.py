"""Every named preset resolves, names its columns, accepts a matching code and
rejects a near miss."""

import pytest
from pyspark.sql import functions as F

from cohortspark.catalog.presets import ALL_PRESETS, BY_NAME, preset
from cohortspark.functions.codes import concept_match, icd_match, like_any, term_match


def test_catalog_size_and_unique_names():
    assert len(ALL_PRESETS) == 129
    assert len(BY_NAME) == len(ALL_PRESETS)


@pytest.mark.parametrize("p", ALL_PRESETS, ids=lambda p: p.name)
def test_preset_names_its_columns(p):
    assert preset(p.name) is p
    assert p.date_col
    if p.kind in ("lab", "survey"):
        assert p.value_name
    if p.kind != "sleep":
        assert p.date_col.endswith("_date")


def _example(pattern: str) -> str:
    return pattern.replace("%", "9").replace("_", "X")


ICD_PRESETS = [p for p in ALL_PRESETS if p.kind in ("condition", "inpatient", "hospitalization") and p.codes]


@pytest.mark.parametrize("p", ICD_PRESETS, ids=lambda p: p.name)
def test_icd_preset_match_and_near_miss(spark, p):
    rows = []
    for key, vocab, other in (("icd9", "ICD9CM", "ICD10CM"), ("icd10", "ICD10CM", "ICD9CM")):
        for pattern in p.codes.get(key) or []:
            code = _example(pattern)
            rows.append((vocab, code, True))
            # A leading space is a near miss: patterns are not trimmed.
            rows.append((vocab, " " + code, False))
            # The same code under the other vocabulary only matches if that list covers it.
            if not any(
                _example(x) == code or (x.endswith("%") and code.startswith(x[:-1]))
                for x in p.codes.get("icd10" if key == "icd9" else "icd9") or []
            ):
                rows.append((other, code, False))
            break
    df = spark.createDataFrame(rows, "vocab string, code string, want boolean")
    got = df.select(icd_match(F.col("vocab"), F.col("code"), p.codes).alias("m"), "want").collect()
    assert all(r["m"] == r["want"] for r in got), got


MED_PRESETS = [p for p in ALL_PRESETS if p.kind == "medication"]


@pytest.mark.parametrize("p", MED_PRESETS, ids=lambda p: p.name)
def test_medication_preset_match_and_near_miss(spark, p):
    term = p.codes[0]
    name = f"{_example(term).upper()} 10 MG ORAL TABLET"
    near = term[:-1] + "#"
    assert not any(t.lower() in near for t in p.codes if "%" not in t and "_" not in t)
    df = spark.createDataFrame([(name, True), (near, False)], "name string, want boolean")
    got = df.select(term_match(F.col("name"), p.codes).alias("m"), "want").collect()
    assert all(r["m"] == r["want"] for r in got), got


LAB_PRESETS = [p for p in ALL_PRESETS if p.kind == "lab"]


@pytest.mark.parametrize("p", LAB_PRESETS, ids=lambda p: p.name)
def test_lab_preset_exact_names(spark, p):
    name = p.codes["concept_names"][0]
    rows = [(1, name, True), (2, name + " ", False), (3, name.lower() if name.lower() != name else name.upper(), False)]
    df = spark.createDataFrame(rows, "id long, name string, want boolean")
    got = df.select(
        concept_match(F.col("id"), F.col("name"), concept_names=p.codes["concept_names"]).alias("m"), "want"
    ).collect()
    assert all(r["m"] == r["want"] for r in got), got


PROC_PRESETS = [p for p in ALL_PRESETS if p.kind == "procedure"]


@pytest.mark.parametrize("p", PROC_PRESETS, ids=lambda p: p.name)
def test_procedure_preset_codes(spark, p):
    code = p.codes[0]
    df = spark.createDataFrame([(code, True), (code + "0", False)], "code string, want boolean")
    got = df.select(like_any(F.col("code"), p.codes).alias("m"), "want").collect()
    assert all(r["m"] == r["want"] for r in got), got
