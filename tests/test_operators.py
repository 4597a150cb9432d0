"""Operator edge cases on small hand-built tables, and brute-force property tests."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortspark.functions.codes import icd_match, like_any, term_match
from cohortspark.functions.schema import SchemaError, check_schema, conform_schema
from cohortspark.omop import clinical, person_attributes, vitals
from cohortspark.omop.phenotypes import heart_failure
from cohortspark.operators.anchor import anchor_members, anchor_window, asof_join, day_bins, interval_class
from cohortspark.operators.feature import event_feature
from cohortspark.operators.hierarchy import descendants_by_path, descendants_by_closure
from cohortspark.operators.idsets import rows_with_ids
from cohortspark.operators.rank import quantile_by_index
from cohortspark.operators.reduce import reduce_first

D0 = dt.date(2020, 6, 1)


def day(n):
    return D0 + dt.timedelta(days=n)


EVENTS = "person_id long, d date, v double"
ANCHORS = "person_id long, anchor_date date"


def test_icd_patterns_by_vocabulary(spark):
    rows = [("ICD10CM", "I50"), ("ICD10CM", "I50.9"), ("ICD10CM", "I500"), ("ICD9CM", "I50.9"),
            ("ICD10CM", None)]
    df = spark.createDataFrame(rows, "vocab string, code string")
    codes = {"icd10": ["I50", "I50.%"]}
    out = [r[0] for r in df.select(icd_match(F.col("vocab"), F.col("code"), codes)).collect()]
    assert out == [True, True, False, False, False]


def test_like_any_shapes(spark):
    df = spark.createDataFrame([("K70.31",), ("K70.3",), ("K7",), ("a_c",), ("abc",)], "c string")
    out = [r[0] for r in df.select(like_any(F.col("c"), ["K70.3%", "a\\_c"])).collect()]
    assert out == [True, True, False, True, False]


def test_term_match_parts_and_wildcards(spark):
    names = [("Amlodipine 5 MG / Benazepril 10 MG",), ("benazepril",), ("Bempedoic acid tab",)]
    df = spark.createDataFrame(names, "n string")
    got = [r[0] for r in df.select(term_match(F.col("n"), [["benazepril", "amlodipine"]])).collect()]
    assert got == [True, False, False]
    got = [r[0] for r in df.select(term_match(F.col("n"), ["bempedoic_acid"])).collect()]
    assert got == [False, False, True]


def test_window_bounds_inclusive(spark):
    ev = spark.createDataFrame([(1, day(n), float(n)) for n in (-31, -30, 30, 31)], EVENTS)
    an = spark.createDataFrame([(1, D0)], ANCHORS)
    out = anchor_window(ev, an, -30, 30, date_col="d")
    assert sorted(r["d"] for r in out.collect()) == [day(-30), day(30)]


def test_window_column_bound_null_matches_nothing(spark):
    ev = spark.createDataFrame([(1, day(1), 1.0)], EVENTS)
    an = spark.createDataFrame([(1, D0, None), (2, D0, day(5))], "person_id long, anchor_date date, e date")
    assert anchor_window(ev, an, "anchor_date", "e", date_col="d").count() == 0


def test_far_future_end_covers_two_bins(spark):
    kind = "person_id long, anchor_date date, stop date"
    stays = spark.createDataFrame([(1, dt.date(2020, 1, 1), dt.date(9999, 12, 31)), (1, dt.date(9000, 1, 1), dt.date(9999, 12, 31))], kind)
    events = spark.createDataFrame([(1, dt.date(2019, 12, 31)), (1, dt.date(2020, 1, 1)), (1, dt.date(2020, 2, 1))], "person_id long, day date")
    windows = stays.selectExpr("anchor_date as date_range_start", "stop as date_range_end").withColumn("width", interval_class())
    assert day_bins(windows, F.col("width")).count() <= 4
    found = anchor_window(events, stays, 0, "stop", date_col="day")
    assert sorted(r["day"] for r in found.collect()) == [dt.date(2020, 1, 1), dt.date(2020, 2, 1)]
    assert anchor_window(events, stays.limit(0), 0, "stop", date_col="day").count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(st.tuples(st.integers(1, 2), st.integers(-400, 400)), max_size=40),
       stays=st.lists(st.tuples(st.integers(1, 2), st.integers(-300, 300), st.sampled_from([-1, 0, 3, 15, 16, 40, 300, 5000])), max_size=8))
def test_recorded_intervals_match_brute_force(spark, events, stays):
    ev = spark.createDataFrame([(p, day(d), 0.0) for p, d in events], EVENTS)
    an = spark.createDataFrame([(p, day(a), day(a + n)) for p, a, n in stays], "person_id long, anchor_date date, stop date")
    found = anchor_window(ev, an, "anchor_date", "stop", date_col="d").collect()
    want = [(p, d, a, a + n) for p, d in events for q, a, n in stays if p == q and a <= d <= a + n]
    assert sorted((r["person_id"], *((r[c] - D0).days for c in ("d", "anchor_date", "date_range_end"))) for r in found) == sorted(want)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(st.tuples(st.integers(1, 2), st.integers(-20, 20), st.one_of(st.none(), st.integers(0, 9))), max_size=30),
       anchors=st.lists(st.tuples(st.integers(1, 3), st.integers(-20, 20)), max_size=6),
       window=st.sampled_from([(None, 0), (None, -3), (0, None), (5, None)]), kind=st.sampled_from(["min", "max"]))
def test_extremes_of_open_windows_match_brute_force(spark, events, anchors, window, kind):
    ev = spark.createDataFrame([(p, day(d), None if v is None else float(v)) for p, d, v in events], EVENTS)
    an = spark.createDataFrame([(p, day(a)) for p, a in anchors], ANCHORS)
    found = event_feature(ev, date_col="d", val_col="v", aggregate=kind, anchor=an, anchor_range=window)
    assert found.columns == ["person_id", "anchor_date", "v"]
    low, high = window
    want = {}
    for q, a in anchors:
        inside = [v for p, d, v in events if p == q and (low is None or d >= a + low) and (high is None or d <= a + high)]
        if inside:
            values = [v for v in inside if v is not None]
            want[q, a] = (min if kind == "min" else max)(values) if values else None
    assert {(r["person_id"], (r["anchor_date"] - D0).days): r["v"] for r in found.collect()} == want


def test_open_window_extremes_pair_no_events(spark):
    """One pass over a person's days: no join of anchors with events."""
    ev, an = spark.createDataFrame([(1, D0, 1.0)], EVENTS), spark.createDataFrame([(1, D0)], ANCHORS)
    found = event_feature(ev, date_col="d", val_col="v", aggregate="max", anchor=an, anchor_range=[None, 0])
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", [16_384, 3])
def test_rows_with_ids(spark, most):
    ids = [0, 1, -1, 63, 64, 65, 32_767, 32_768, 32_769, -32_768, 2**31, 2**40, -(2**40)]
    keys = sorted({i + k for i in ids for k in (-1, 0, 1)})
    df = spark.createDataFrame([(k,) for k in [*keys, None, 1]], "k long")
    known = spark.createDataFrame([(i,) for i in [*ids, None, 1]], "id long")
    found = rows_with_ids(df, "k", known, "id", max_bitmaps=most)
    assert sorted(r[0] for r in found.collect()) == sorted([*(k for k in keys if k in ids), 1])


def test_conditions_of_a_full_vocabulary_are_not_shuffled(spark):
    concept = spark.range(1, 10_000_001).select(F.col("id").alias("concept_id"), F.lit("ICD10CM").alias("vocabulary_id"))
    rows = spark.range(9_999_999, 10_000_003).selectExpr(
        "1L person_id", "date'2020-01-01' condition_start_date", "'I10' condition_source_value", "id condition_source_concept_id")
    found = clinical.conditions(rows, concept, None)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and found.count() == 2


@pytest.mark.parametrize("direction,expected", [("backward", -2), ("forward", 2), ("nearest", 2)])
def test_asof_directions(spark, direction, expected):
    ev = spark.createDataFrame([(1, day(-2), 1.0), (1, day(2), 2.0)], EVENTS)
    an = spark.createDataFrame([(1, D0), (2, D0)], ANCHORS)
    out = asof_join(ev, an, direction, date_col="d").collect()
    assert [(r["person_id"], r["d"]) for r in out] == [(1, day(expected))]


def test_semi_join_keeps_events_once(spark):
    ev = spark.createDataFrame([(1, day(0), 1.0)], EVENTS)
    an = spark.createDataFrame([(1, day(1)), (1, day(2))], ANCHORS)
    assert anchor_members(ev, an).count() == 1


def test_first_tie_is_smallest_value_under_any_partitioning(spark):
    rows = [(1, D0, 7.0), (1, D0, 5.0)]
    for parts in (1, 2, 5):
        ev = spark.createDataFrame(rows, EVENTS).repartition(parts)
        assert reduce_first(ev, "d").collect()[0]["v"] == 5.0


@pytest.mark.parametrize("values,expected", [([1, 2, 3, 4], 3), ([1, 1, 1, 9], 1), ([None], None)])
def test_quantile_index_rule(spark, values, expected):
    df = spark.createDataFrame([(1, float(v) if v is not None else None) for v in values], "g long, v double")
    out = quantile_by_index(df, ["g"], "v", 0.5).collect()
    assert out[0]["v"] == expected


def test_conform_schema_booleans(spark):
    ok = spark.createDataFrame([("true",), (None,)], "b string")
    assert [r[0] for r in conform_schema(ok, {"b": "boolean"}).collect()] == [True, None]
    bad = spark.createDataFrame([("yes",)], "b string")
    with pytest.raises(Exception):
        conform_schema(bad, {"b": "boolean"}).collect()
    with pytest.raises(SchemaError):
        check_schema(ok, {"b": "boolean"})


def test_path_hierarchy_tokens(spark):
    rows = [(12, 500, "12", "root [x_rank1]", 1, 1)]
    rows += [(i, cid, path, "n", 1, 1) for i, (cid, path) in enumerate(
        [(1, "12"), (2, "12.5"), (3, "1.12"), (4, "1.12.5"), (5, "112.5")], start=100)]
    cb = spark.createDataFrame(rows, "id long, concept_id long, path string, full_text string, "
                                     "is_standard long, is_selectable long")
    got = sorted(r[0] for r in descendants_by_path(cb, [500]).collect())
    assert got == [1, 2, 3, 4, 500]


def test_closure_table(spark):
    ca = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (9, 4)], "ancestor_concept_id long, descendant_concept_id long")
    a = spark.createDataFrame([(1,)], "concept_id long")
    assert sorted(r[0] for r in descendants_by_closure(ca, a).collect()) == [1, 2]


def test_zip3_lookup(spark):
    df = spark.createDataFrame([("372**",), ("021**",), ("Response removed",), ("37203",)], "z string")
    assert [r[0] for r in df.select(person_attributes.zip3(F.col("z"))).collect()] == [372, 21, None, None]


MEAS = ("measurement_id long, person_id long, measurement_concept_id long, measurement_date date, "
        "measurement_datetime timestamp_ntz, measurement_source_value string, value_as_number double, "
        "unit_concept_id long, unit_source_value string, src_id string")


def test_bp_pairs_multiply_and_thresholds(spark):
    t = dt.datetime(2021, 1, 1, 9, 0)
    rows = [(1, 1, 0, t.date(), t, "8480-6", 150.0, None, None, None),
            (2, 1, 0, t.date(), t, "8459-0", 160.0, None, None, None),
            (3, 1, 0, t.date(), t, "8462-4", 95.0, None, None, None),
            (4, 1, 0, t.date(), t, "8453-3", 85.0, None, None, None)]
    m = spark.createDataFrame(rows, MEAS)
    assert vitals.blood_pressure_pairs(m).count() == 4
    t2 = dt.datetime(2021, 1, 2, 9, 0)
    rows = [(1, 2, 0, t2.date(), t2, "8480-6", 140.0, None, None, None),
            (2, 2, 0, t2.date(), t2, "8462-4", 90.0, None, None, None),
            (3, 3, 0, t2.date(), t2, "8480-6", 150.0, None, None, None),
            (4, 3, 0, t2.date(), t2, "8462-4", 85.0, None, None, None),
            (5, 4, 0, t2.date(), t2, "8480-6", 135.0, None, None, None),
            (6, 4, 0, t2.date(), t2, "8462-4", 95.0, None, None, None)]
    out = vitals.first_high_bp(spark.createDataFrame(rows, MEAS)).collect()
    assert [r["person_id"] for r in out] == [2]


COND = ("condition_occurrence_id long, person_id long, condition_start_date date, "
        "condition_source_value string, condition_source_concept_id long, "
        "condition_type_concept_id long, condition_status_concept_id long, visit_occurrence_id long")
VISIT = "visit_occurrence_id long, person_id long, visit_concept_id long, visit_start_date date, visit_end_date date"
CONCEPT = "concept_id long, concept_name string, vocabulary_id string, concept_code string, concept_class_id string"


def test_type_without_visit_is_inpatient_not_hospitalization(spark):
    concept = spark.createDataFrame([(10, "HF", "ICD10CM", "I50.9", "x")], CONCEPT)
    co = spark.createDataFrame([(1, 1, D0, "I50.9", 10, 38000200, 0, None)], COND)
    visits = spark.createDataFrame([], VISIT)
    codes = {"icd10": ["I50", "I50.%"]}
    assert clinical.inpatient_conditions(co, concept, visits, codes).count() == 1
    assert clinical.hospitalizations(co, concept, visits, codes).count() == 0


def test_heart_failure_outpatient_rule(spark):
    concept = spark.createDataFrame([(10, "HF", "ICD10CM", "I50.9", "x")], CONCEPT)
    visits = spark.createDataFrame([], VISIT)
    out_type = 38000230
    rows = [  # person 1: two outpatient codes on one day -> no row
        (1, 1, day(1), "I50.9", 10, out_type, 0, None), (2, 1, day(1), "I50.9", 10, out_type, 0, None),
        # person 2: days 1 and 5 -> day 5
        (3, 2, day(1), "I50.9", 10, out_type, 0, None), (4, 2, day(5), "I50.9", 10, out_type, 0, None),
        # person 3: those plus inpatient on day 3 -> day 3
        (5, 3, day(1), "I50.9", 10, out_type, 0, None), (6, 3, day(5), "I50.9", 10, out_type, 0, None),
        (7, 3, day(3), "I50.9", 10, 38000200, 0, None)]
    out = {r[0]: r[1] for r in heart_failure(spark.createDataFrame(rows, COND), concept, visits).collect()}
    assert out == {2: day(5), 3: day(3)}


# --- Property tests: the Spark operators against brute force in Python. ---

events_st = st.lists(
    st.tuples(st.integers(1, 3), st.integers(-40, 40), st.one_of(st.none(), st.integers(0, 5))),
    max_size=25,
)
anchors_st = st.lists(st.tuples(st.integers(1, 4), st.integers(-40, 40)), max_size=8)


def _brute_asof(events, anchors, direction):
    out = set()
    for p, a in set(anchors):
        cands = [(d, v) for q, d, v in events if q == p]
        if direction == "backward":
            cands = [c for c in cands if c[0] <= a]
            key = lambda c: (-c[0], c[1] is None, c[1] or 0)
        elif direction == "forward":
            cands = [c for c in cands if c[0] >= a]
            key = lambda c: (c[0], c[1] is None, c[1] or 0)
        else:
            key = lambda c: (abs(c[0] - a), -c[0], c[1] is None, c[1] or 0)
        if cands:
            d, v = min(cands, key=key)
            out.add((p, a, d, v))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=events_st, anchors=anchors_st, direction=st.sampled_from(["backward", "forward", "nearest"]))
def test_asof_matches_brute_force(spark, events, anchors, direction):
    ev = spark.createDataFrame([(p, day(d), None if v is None else float(v)) for p, d, v in events], EVENTS)
    an = spark.createDataFrame([(p, day(a)) for p, a in anchors], ANCHORS)
    got = {(r["person_id"], (r["anchor_date"] - D0).days, (r["d"] - D0).days,
            None if r["v"] is None else int(r["v"])) for r in asof_join(ev, an, direction, date_col="d").collect()}
    assert got == _brute_asof(events, anchors, direction)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=events_st, anchors=anchors_st, lo=st.integers(-20, 5), width=st.integers(0, 30))
def test_window_matches_brute_force(spark, events, anchors, lo, width):
    hi = lo + width
    ev = spark.createDataFrame([(p, day(d), None if v is None else float(v)) for p, d, v in events], EVENTS)
    an = spark.createDataFrame([(p, day(a)) for p, a in anchors], ANCHORS)
    got = sorted(((r["person_id"], (r["d"] - D0).days, (r["anchor_date"] - D0).days)
                  for r in anchor_window(ev, an, lo, hi, date_col="d").collect()))
    want = sorted((p, d, a) for p, d, v in events for q, a in anchors if p == q and a + lo <= d <= a + hi)
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=30),
       q=st.sampled_from([0.1, 0.5, 0.9]))
def test_quantile_matches_brute_force(spark, values, q):
    df = spark.createDataFrame([(1, None if v is None else float(v)) for v in values], "g long, v double")
    got = quantile_by_index(df, ["g"], "v", q).collect()[0]["v"]
    vals = sorted(v for v in values if v is not None)
    want = None if not vals else vals[int((len(vals) - 1) * q + 0.5)]
    assert (None if got is None else int(got)) == want


def test_cohort_plan_nesting_and_materialize(spark):
    from cohortspark.plans.cohort import build_cohort_table
    from cohortspark.sources.tables import Tables

    from .conftest import sf_dir

    plan = {
        "cohort": {"source": "hypertension"},
        "features": [
            {"name": "hf", "source": "FirstHfHospitalizationData", "anchor": "cohort",
             "range": [-365, 365], "aggregate": "first"},
            {"name": "creat", "source": "AllCreatinineData", "anchor": "hf",
             "range": [0, 30], "aggregate": "closest"},
        ],
    }
    t = Tables(spark, sf_dir("sf0.01"))
    plain = build_cohort_table(t, plan, how="inner")
    saved = build_cohort_table(t, plan, how="inner", materialize=True)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, saved.collect()))
    cols = plain.columns
    assert cols[:2] == ["person_id", "hypertension_entry_date"]
    assert "first_hf_hospitalization_entry_date" in cols and "all_creatinine_value" in cols
    # Inner widening: every row has both features, and the lab is within 30 days after the stay.
    for r in plain.collect():
        gap = (r["all_creatinine_entry_date"] - r["first_hf_hospitalization_entry_date"]).days
        assert 0 <= gap <= 30


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    events=events_st,
    anchors=st.lists(
        st.tuples(st.integers(1, 4), st.integers(-40, 40), st.one_of(st.none(), st.integers(-10, 60))),
        max_size=8,
    ),
    open_side=st.sampled_from(["none", "start", "end"]),
)
def test_column_and_open_windows_match_brute_force(spark, events, anchors, open_side):
    ev = spark.createDataFrame([(p, day(d), None if v is None else float(v)) for p, d, v in events], EVENTS)
    an = spark.createDataFrame(
        [(p, day(a), None if e is None else day(a + e)) for p, a, e in anchors],
        "person_id long, anchor_date date, stop date",
    )
    start, end = "anchor_date", "stop"
    if open_side == "start":
        start = None
    elif open_side == "end":
        end = None
    got = sorted(
        ((r["person_id"], (r["d"] - D0).days, (r["anchor_date"] - D0).days)
         for r in anchor_window(ev, an, start, end, date_col="d").collect())
    )
    want = []
    for p, d, _ in events:
        for q, a, e in anchors:
            if p != q:
                continue
            lo = a if start else None
            hi = None if end is None else (None if e is None else a + e)
            if end is not None and hi is None:
                continue
            if start and end and hi < lo:
                continue
            if (lo is None or d >= lo) and (hi is None or d <= hi):
                want.append((p, d, a))
    assert got == sorted(want)


def test_concept_tagging_by_terms(spark):
    from cohortspark.operators.codesets import tag_concepts_by_terms

    concept = spark.createDataFrame(
        [(1, "Amlodipine 5 MG / Benazepril 10 MG Oral Capsule"), (2, "benazepril 10 mg"),
         (3, "Bempedoic acid 180 MG"), (4, "INSULIN NPH HUMAN"), (5, None)],
        "concept_id long, concept_name string",
    )
    terms = {
        "combo": [["benazepril", "amlodipine"]],
        "bempedoic": ["bempedoic_acid"],
        "insulin": ["insulin NPH", ["insulin", "INSULIN"]],
    }
    got = sorted(tuple(r) for r in tag_concepts_by_terms(concept, terms).collect())
    assert got == [(1, "combo"), (3, "bempedoic"), (4, "insulin")]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=events_st, anchors=anchors_st, direction=st.sampled_from(["backward", "forward", "nearest"]))
def test_closest_in_window_matches_brute_force(spark, events, anchors, direction):
    ev = spark.createDataFrame([(p, day(d), None if v is None else float(v)) for p, d, v in events], EVENTS)
    an = spark.createDataFrame([(p, day(a)) for p, a in anchors], ANCHORS)
    out = event_feature(ev, date_col="d", val_col="v", aggregate=f"closest:{direction}", anchor=an,
                        anchor_range=[-10, 10])
    got = {(r["person_id"], (r["anchor_date"] - D0).days, (r["d"] - D0).days,
            None if r["v"] is None else int(r["v"])) for r in out.collect()}
    want = set()
    for p, a in set(anchors):
        cands = [(d, v) for q, d, v in events if q == p and a - 10 <= d <= a + 10]
        if direction == "backward":
            cands = [c for c in cands if c[0] <= a]
        elif direction == "forward":
            cands = [c for c in cands if c[0] >= a]
        if cands:
            d, v = min(cands, key=lambda c: (abs(c[0] - a), -c[0], c[1] is None, c[1] or 0))
            want.add((p, a, d, v))
    assert got == want


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    from cohortspark.plans import labs, wearables

    from .conftest import rows_of, sf_dir

    d = sf_dir("sf0.01")
    jobs = [labs.lab_window_first, labs.lab_before_visit, labs.lab_window_median, wearables.bout_cadence]
    base = [rows_of(job(spark, d)) for job in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        again = [rows_of(job(spark, d)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base
