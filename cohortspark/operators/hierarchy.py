"""Concept hierarchies: dotted-path trees and ancestor closure tables.

The cohort-builder tree stores each node's ancestry as a dotted path of node
ids (``"12.57.301"``). "Descendants of root R" is usually written as four
OR-ed LIKE patterns on the path, which forces a nested-loop join. Here the
path is split into its ids and exploded, so "R is one of the path's ids"
becomes an equi-join on the id; each node emits as many rows as its depth.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small


def descendants_by_path(
    cb_criteria: DataFrame,
    seed_concepts: Iterable[int],
    root_marker: str = "%_rank1]%",
) -> DataFrame:
    """Distinct ``concept_id`` of selectable standard nodes under the seeds' roots.

    Roots are nodes whose ``concept_id`` is a seed and whose ``full_text`` is
    LIKE ``root_marker``. A node is under a root when the root's id is a whole
    token of its dotted ``path`` (the root itself included).
    """
    seeds = [int(s) for s in seed_concepts]
    roots = cb_criteria.where(
        F.col("concept_id").isin(seeds) & F.col("full_text").like(root_marker)
    ).select(F.col("id").cast("string").alias("__root"))
    roots = broadcast_if_small(roots.distinct())
    nodes = cb_criteria.where(
        (F.col("is_standard") == 1) & (F.col("is_selectable") == 1)
    ).select("concept_id", F.explode(F.split(F.col("path"), r"\.")).alias("__token"))
    hit = nodes.join(roots, nodes["__token"] == roots["__root"], "left_semi")
    return hit.select("concept_id").where(F.col("concept_id").isNotNull()).distinct()


def descendants_by_closure(
    concept_ancestor: DataFrame, ancestors: DataFrame, ancestor_col: str = "concept_id"
) -> DataFrame:
    """Distinct ``descendant_concept_id`` of the given ancestors (closure table)."""
    a = broadcast_if_small(ancestors.select(F.col(ancestor_col).alias("__a")).distinct())
    return (
        concept_ancestor.join(a, concept_ancestor["ancestor_concept_id"] == a["__a"], "left_semi")
        .select(F.col("descendant_concept_id").alias("concept_id"))
        .distinct()
    )
