"""Widening: join anchored features back onto their cohort.

Each feature joins on (person, index date) when it carries the index date
(it was range- or as-of-joined), else on the person alone. Clashing column
names get a ``_<feature name>`` suffix. ``how="left"`` keeps cohort members
without a feature row; the default keeps only members with every feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_COLUMNS = ("anchor_pid", "anchor_date", "date_range_start", "date_range_end")


def merge_features(
    cohort: DataFrame,
    features: Sequence[tuple[str, DataFrame]],
    *,
    anchor_date_col: str,
    person_col: str = "person_id",
    how: str = "inner",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Fold ``features`` (name, table) onto ``cohort`` one join at a time."""
    out = cohort
    for name, feat in features:
        dated = "anchor_date" in feat.columns
        key_person = "anchor_pid" if "anchor_pid" in feat.columns else person_col
        payload = [
            c for c in feat.columns
            if c not in ANCHOR_COLUMNS and c != person_col and (keep is None or c in keep)
        ]
        renamed = []
        taken = set(out.columns)
        for c in payload:
            new = c if c not in taken else f"{c}_{name}"
            renamed.append(F.col(c).alias(new))
            taken.add(new)
        keys = [F.col(key_person).alias("__m_person")]
        if dated:
            keys.append(F.col("anchor_date").alias("__m_date"))
        right = feat.select(*keys, *renamed)
        cond = out[person_col] == right["__m_person"]
        if dated:
            cond = cond & (out[anchor_date_col] == right["__m_date"])
        out = out.join(right, cond, how).drop("__m_person", "__m_date")
    return out
