"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each random permutation of
the hash values both the smallest and the largest value of the set are kept:
two values for one evaluation, and each agrees between two sets with a
probability equal to their Jaccard similarity. The values are cut into bands;
sets that agree on a whole band become candidates, and every link is then
confirmed on the full sets.

Documents with the same set are one class, represented by the smallest id, so
thousands of copies cost one comparison.

With the default bands, a pair at the threshold of 0.8 shares no band about
once in a million times; more similar pairs are missed more rarely still.

A document without words has an empty set and is linked with nothing, and so
is a row whose id is null. Rows that share an id share its component. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .groups import candidate_edges, compare_blocks, connected_components, local_roots
from .texts import bounded, mix, random_words, shingle_sets, utf8

BANDS = 40
#: Signature values in a band: half of them smallest, half largest.
BAND_VALUES = 6
#: Documents in one block of an exact comparison.
BLOCK_DOCS = 1024


def signature(sets: list[np.ndarray], bands: int = BANDS, values: int = BAND_VALUES) -> np.ndarray:
    """One 64-bit key for each set (none may be empty) and band."""
    factors = random_words(bands * values // 2, 2) | np.uint64(1)
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for factor in factors[band * values // 2 : (band + 1) * values // 2]:
            permuted = joined * factor
            permuted ^= permuted >> np.uint64(32)
            for extreme in (np.minimum, np.maximum):
                key = mix(key * np.uint64(31) + extreme.reduceat(permuted, starts))
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit fingerprint of the set (``low``, ``high``) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = shingle_sets(utf8(batch.column("text")), words)
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys = signature([sets[i] for i in filled]) if filled else np.zeros((0, BANDS), np.uint64)
            bands: list = [None] * len(sets)
            for i, key in zip(filled, keys.view(np.int64)):
                bands[i] = key
            low = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            high = np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low.view(np.int64)),
                 pa.array(high.view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "low", "high", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "id long, n_shingles long, low long, high long, bands array<long>")


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union; exact, by a product over the shingles that recur."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    recurs = counts > 1
    place = np.cumsum(recurs) - 1
    row, column = row[recurs[column]], place[column[recurs[column]]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    edges = np.searchsorted(column, np.arange(0, int(recurs.sum()) + width, width))
    for start, end in zip(edges, edges[1:]):
        if end > start:
            part = np.zeros((len(sets), width), np.float32)
            part[row[start:end], column[start:end] % width] = 1
            shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    return 100 * shared.astype(np.float64) >= percent * union


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` for each row.

    Two documents are linked if 100 * |intersection| >= ``percent`` * |union| of their sets. Of each component the
    row with the smallest id is kept.
    """
    signed = cut_lineage(signatures(docs, words, id_col, text_col))
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "low", "high").agg(
        F.min("id").alias("class_id"), F.min_by("bands", "id").alias("bands"))
    keys = classes.select(F.col("class_id").alias("id"), F.explode("bands").alias("key"))
    clusters = connected_components(candidate_edges(keys))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_rows"))
    members = cut_lineage(clusters.join(sizes, "component").withColumnRenamed("component", "cluster"))
    rows = members.count()

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(utf8(batch.column("text")), words)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", sets)

    def compare(table: pa.Table, split: int) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        linked = link_sets(sets, percent)
        return linked.sum(axis=1) - 1, local_roots(linked)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    loaded = texts.join(members, "id").mapInArrow(load, "id long, cluster long, cluster_rows long, shingles binary")
    links = compare_blocks(loaded.where("length(shingles) > 0"), BLOCK_DOCS, rows, compare)
    found = connected_components(links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.drop("bands").join(found, F.col("class_id") == F.col("id"), "left").select(
        F.col("n_shingles").alias("_n"), F.col("low").alias("_low"), F.col("high").alias("_high"),
        F.coalesce("component", "class_id").alias("_component"))
    same = (F.col("n_shingles") == F.col("_n")) & (F.col("low") == F.col("_low")) & (F.col("high") == F.col("_high")) & F.col("id").isNotNull()
    return signed.join(named, same, "left").select(
        "id", "n_shingles", F.coalesce("_component", "id").alias("component_id"),
        F.coalesce(F.coalesce("_component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def deduplicate(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one of each group of near duplicates; of equal rows one stays.

    Rows without id stay as they are.
    """
    named = F.col(id_col)
    kept = near_duplicates(docs, words, percent, id_col, text_col).where("kept and id is not null").select(F.col("id").alias("_kept"))
    one = docs.join(kept, named == F.col("_kept"), "left_semi").dropDuplicates([id_col, text_col])
    return one.unionByName(docs.where(named.isNull()))
