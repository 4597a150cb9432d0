"""Groups of similar rows: candidates from shared keys, components of links, and exact comparison in blocks.

Rows that share a key (a signature band, a hash bucket) are candidates. Each
is tied to the smallest id under the key, not to every other row, so the
number of candidate edges follows the number of rows. The components of these
edges are clusters; every truly similar pair found by some key lies in one.

A cluster may be large, so it is dealt into blocks, and each task compares two
blocks exactly. Tasks return ties to the smallest linked id and counts, never
the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def candidate_edges(keys: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` with a > b from each ``id`` to the smallest id under the same ``key``."""
    first = keys.groupBy("key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return keys.join(first, "key").where("id > b").select(F.col("id").alias("a"), "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable over edges ``(a, b)``, for every id that has an edge.

    Rounds alternate two steps: tie all larger neighbours of a node to its smallest one, then tie a node and all
    its smaller neighbours to the smallest. The edges become stars in a number of rounds that grows with the
    logarithm of the longest path. Each round is saved, so a lost executor repeats one round at most.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    directed = F.when(F.col("a") > F.col("b"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(edges.where("a != b").select(directed.alias("e")).select("e.*").distinct())
    before = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = cut_lineage(large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def rows_with_keys(rows: DataFrame, names: list[str], counted: DataFrame, total: int) -> DataFrame:
    """The rows whose key is in ``counted``, which has the key columns ``names`` and ``n``, the rows that have the key.

    Keys that hold more than a 50,000th of the ``total`` rows are at most 50,000, so they are broadcast, and their rows stay where
    they are. Only rows with rarer keys are shuffled. The marked rows are saved, as both parts are taken from them.
    """
    often = max(1000, total // 50_000)
    common = F.broadcast(counted.where(F.col("n") >= often).select(*names, F.lit(True).alias("_common")))
    marked = cut_lineage(rows.join(common, names, "left"))
    rare = marked.where("_common is null").join(counted.where(F.col("n") < often).select(*names), names, "left_semi")
    return marked.where("_common").unionByName(rare).select(*rows.columns)


def deal_blocks(members: DataFrame, block_rows: int, rows: int) -> DataFrame:
    """Deal each ``cluster`` of ``members`` into blocks, and every pair of blocks into a ``_task``.

    ``members`` has ``id``, ``cluster`` and ``cluster_rows``; ``rows`` is the number of all members. Added are a row's
    own block ``_own`` and the pair ``_low``, ``_high``. Small clusters share tasks; large ones fill their own, so no
    task gets more than a few blocks, however large a cluster is.
    """
    blocks = F.expr(f"cast((cluster_rows + {block_rows - 1}) div {block_rows} as int)")
    dealt = members.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).withColumns(
        {"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")}).drop("_blocks", "_other", "cluster_rows")
    return dealt.withColumn("_task", F.pmod(F.xxhash64("cluster", "_low", "_high"), F.lit(1 + 2 * rows // block_rows)))


def compare_blocks(members: DataFrame, block_rows: int, rows: int,
                   compare: Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Compare all pairs within each cluster of ``members`` (see ``deal_blocks``).

    ``compare(table, split)`` gets the rows of two different blocks, the second starting at row ``split``, or of one
    block (``split`` 0), and returns for each row its number of links (across the split, if there is one) and the
    position of a row that stands for all it is linked with. Returns ``id``, ``root`` and ``links``, one row for each
    row and task.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("cluster", "_low", "_high", "_own", "id")])
        keys = np.stack([table.column(c).to_numpy() for c in ("cluster", "_low", "_high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), table.num_rows]
        ids, own, low = table.column("id").to_numpy(), table.column("_own").to_numpy(), keys[1]
        roots, links = ids.copy(), np.zeros(len(ids), np.int64)
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                split = int(np.searchsorted(own[start:end] > low[start], True))
                links[start:end], root = compare(table.slice(start, end - start), 0 if split == end - start else split)
                roots[start:end] = ids[start:end][root]
        return pa.table({"id": ids, "root": roots, "links": links})

    return deal_blocks(members, block_rows, rows).groupBy("_task").applyInArrow(run, "id long, root long, links long")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row reachable from it."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(roots)).min(axis=1))
        lower = np.minimum(lower, lower[lower])
        if (lower == roots).all():
            return roots
        roots = lower
