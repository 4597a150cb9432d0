"""Declared cohort plans: a cohort plus anchored features, as one wide table.

A plan is plain data::

    {
      "cohort": {"source": "hypertension"},
      "features": [
        {"name": "hf_hosp", "source": "FirstHfHospitalizationData",
         "anchor": "cohort", "range": [-365, 365], "aggregate": "first"},
        {"name": "creat_after", "source": "AllCreatinineData",
         "anchor": "hf_hosp", "range": [0, 30], "aggregate": "closest"},
      ],
    }

Each feature is an event source (a catalog preset or a phenotype) put through
the feature step against its anchor: the cohort, or another feature's rows
(its person and date). Results are widened deepest first: a feature's own
dependants are merged onto it before it is merged onto its anchor. The whole
plan is one lazy DataFrame; Spark runs it as one job graph, sharing scans.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..omop.events import event_source
from ..operators.feature import event_feature
from ..operators.merge import ANCHOR_COLUMNS, merge_features
from ..session import cut_lineage
from ..sources.tables import Tables

#: The default plan: hypertension onset with outcomes and baseline labs around it.
DEFAULT_PLAN = {
    "cohort": {"source": "hypertension"},
    "features": [
        {"name": "hf_hospitalization", "source": "FirstHfHospitalizationData",
         "anchor": "cohort", "range": [-365, 365], "aggregate": "first"},
        {"name": "baseline_creatinine", "source": "AllCreatinineData",
         "anchor": "cohort", "aggregate": "closest:backward"},
        {"name": "hba1c_median", "source": "AllHgba1cData",
         "anchor": "cohort", "range": [-365, 365], "aggregate": "quantile:50"},
        {"name": "statin_start", "source": "FirstStatinsData",
         "anchor": "cohort", "range": [0, None], "aggregate": "first"},
        {"name": "creatinine_after_hf", "source": "AllCreatinineData",
         "anchor": "hf_hospitalization", "range": [0, 30], "aggregate": "closest"},
    ],
}


def build_cohort_table(
    t: Tables, plan: Mapping, how: str = "left", materialize: bool = False
) -> DataFrame:
    """Evaluate a declared plan into one wide table (one row per cohort entry).

    Within one plan Spark already reuses the identical exchanges of the
    cohort, so it is computed once. With ``materialize`` the cohort and each
    feature are also checkpointed to the shared folder: worth it for long
    plans whose features are reused by later jobs, or to bound the work a
    lost executor costs.
    """
    keep = cut_lineage if materialize else (lambda df: df)
    people_rows = t.row_count("person")
    cohort_src = event_source(t, plan["cohort"]["source"])
    cohort = keep(cohort_src.events.select("person_id", cohort_src.date_col).distinct())
    specs = {f["name"]: f for f in plan.get("features", [])}
    tables: dict[str, DataFrame] = {}
    date_cols: dict[str, str] = {"cohort": cohort_src.date_col}

    def build(name: str) -> DataFrame:
        if name in tables:
            return tables[name]
        spec = specs[name]
        anchor_name = spec.get("anchor", "cohort")
        if anchor_name == "cohort":
            anchor = cohort
        else:
            if anchor_name not in specs:
                raise KeyError(f"feature {name!r} anchors on unknown feature {anchor_name!r}")
            anchor = build(anchor_name)
        src = event_source(t, spec["source"])
        feat = event_feature(
            src.events,
            date_col=src.date_col,
            val_col=src.val_col,
            aggregate=spec.get("aggregate", src.aggregate),
            anchor=anchor.select("person_id", date_cols[anchor_name]),
            anchor_range=spec.get("range"),
            anchor_date_col=date_cols[anchor_name],
            people_rows=people_rows,
        )
        feat = keep(feat)
        tables[name] = feat
        date_cols[name] = src.date_col
        return feat

    for name in specs:
        build(name)

    # A column several features share (two creatinine features, say) is
    # named after its feature everywhere, so no feature's columns depend on
    # the order of widening.
    payload = {
        name: [c for c in tables[name].columns if c not in ANCHOR_COLUMNS and c != "person_id"]
        for name in specs
    }
    seen: dict[str, int] = {}
    for cols in payload.values():
        for c in cols:
            seen[c] = seen.get(c, 0) + 1
    for name, cols in payload.items():
        for c in cols:
            if seen[c] > 1 or c in cohort.columns:
                tables[name] = tables[name].withColumnRenamed(c, f"{c}_{name}")
                if date_cols.get(name) == c:
                    date_cols[name] = f"{c}_{name}"

    def widen(node: str, table: DataFrame) -> DataFrame:
        children = [n for n, s in specs.items() if s.get("anchor", "cohort") == node]
        merged_children = [(c, widen(c, tables[c])) for c in children]
        if not merged_children:
            return table
        # A node keeps its own anchor columns, so it can still merge upwards.
        return merge_features(table, merged_children, anchor_date_col=date_cols[node], how=how)

    return widen("cohort", cohort)


def load_plan(text: str) -> dict:
    """A declared plan from JSON text, checked for its required keys."""
    plan = json.loads(text)
    if "cohort" not in plan or "source" not in plan["cohort"]:
        raise ValueError("a plan needs cohort.source")
    for feature in plan.get("features", []):
        missing = {"name", "source"} - set(feature)
        if missing:
            raise ValueError(f"feature {feature!r} lacks {sorted(missing)}")
    return plan


def cohort_table(spark: SparkSession, data_dir: str, plan: Mapping | None = None) -> DataFrame:
    """Hypertension cohort widened with outcome and baseline-lab features."""
    return build_cohort_table(Tables(spark, data_dir), plan or DEFAULT_PLAN)
