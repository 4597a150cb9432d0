"""Near-duplicate embeddings by Euclidean locality-sensitive hashing, confirmed by exact cosines.

Vectors are normalised, so a cosine is a distance: cos = 1 - d^2 / 2. Every
table of the index projects them on random Gaussian directions, shifts and
quantises the projections, and takes the quantised numbers together as a
bucket. Close vectors share the bucket of a table with a known probability,
distant ones almost never; vectors that share one in any table are candidates,
and cosines in double precision decide.

The index is as fine as the number of rows asks for: unrelated vectors, up to
a cosine of 0.5, share a bucket of a table with about one other vector. The
number of tables follows from that, so that a pair at the threshold is missed
once in ten thousand times; larger groups are found through more than one pair.
Only vectors in one bucket are compared, and a link counts in the first table
that shows it.

Only rows with equal labels are compared. Vectors that are null, zero, or hold
a null, infinite or undefined component, and rows without label or id, are
linked with nothing. Equal vectors with equal labels are one class with a
weight, so a vector that very many rows share is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .groups import compare_blocks, connected_components, local_roots
from .texts import mix

#: Width of a quantisation step, in units of the normalised vectors' space.
STEP = 2.0
#: Distance of vectors that count as unrelated: a cosine of 0.5.
UNRELATED = 1.0
#: Share of pairs at the threshold that may share no bucket.
MISSED = 1e-4
BLOCK_VECTORS = 1024


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as normalised double-precision vectors."""
    vectors = np.array(column.to_pylist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def same_step(distance: float) -> float:
    """The probability that one projection of two vectors falls into the same step."""
    ratio = STEP / max(distance, 1e-6)
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))


def index_shape(rows: int, least: float) -> tuple[int, int]:
    """Tables, and projections in each, for ``rows`` vectors and links from a cosine of ``least``."""
    projections = max(8, math.ceil(math.log(max(rows, 2)) / -math.log(same_step(UNRELATED))))
    found = same_step(math.sqrt(2 - 2 * least)) ** projections
    return math.ceil(math.log(MISSED) / math.log1p(-found)), projections


def buckets(vectors: np.ndarray, tables: int, projections: int, seed: int = 0) -> np.ndarray:
    """The bucket of each vector in each table, as a 32-bit key."""
    draw = np.random.default_rng([seed, vectors.shape[1]])
    directions = draw.standard_normal((vectors.shape[1], tables * projections))
    shifts = draw.uniform(0, STEP, tables * projections)
    steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
    keys = np.zeros((len(vectors), tables), np.uint64)
    for k in range(projections):
        keys = mix(keys * np.uint64(31) + steps[:, :, k])
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``n_links`` (other rows with a cosine of at least ``least``), ``component_id`` and ``kept`` for each row."""
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                        F.col(label_col).alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = cut_lineage(named.where(usable).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))

    tables, projections = index_shape(classes.count(), least)

    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lengths = part.column("size").to_numpy()
                for length in np.unique(lengths):
                    own = part.filter(pa.array(lengths == length))
                    keys = buckets(unit_vectors(own.column("vector")), tables, projections)
                    yield pa.RecordBatch.from_arrays([own.column("id"), own.column("label_hash"), pa.array(list(keys), pa.list_(pa.int32()))],
                                                     ["id", "label_hash", "keys"])

    hashed = cut_lineage(classes.select("id", F.xxhash64("label", F.size("vector")).alias("label_hash"), "vector", F.size("vector").alias("size"))
                         .mapInArrow(hash_, "id long, label_hash long, keys array<int>"))
    keys = hashed.select("id", "label_hash", F.posexplode("keys").alias("table", "key")).select(
        "id", "table", F.xxhash64("label_hash", "table", "key").alias("cluster"))
    shared = keys.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_rows")).where("cluster_rows > 1")
    members = cut_lineage(keys.join(shared, "cluster"))

    def compare(table: pa.Table, split: int) -> tuple[np.ndarray, np.ndarray]:
        vectors, weights = unit_vectors(table.column("vector")), table.column("weight").to_numpy()
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, True)
        roots = local_roots(linked)
        if split:
            linked[:split, :split] = linked[split:, split:] = False
        else:
            np.fill_diagonal(linked, False)
        # Of a pair's shared buckets only the first counts.
        own = np.array(table.column("keys").to_pylist(), np.int32)
        a, b = np.nonzero(linked)
        for start in range(0, len(a), 65536):
            i, j = a[start : start + 65536], b[start : start + 65536]
            later = (own[i] == own[j]).argmax(axis=1) != table.column("table")[0].as_py()
            linked[i[later], j[later]] = False
        return linked @ weights, roots

    loaded = members.join(classes.select("id", "vector", "weight"), "id").join(hashed.select("id", "keys"), "id")
    links = cut_lineage(compare_blocks(loaded, BLOCK_VECTORS, members.count(), compare))
    found = connected_components(links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    results = classes.join(linked, "id", "left").join(found, "id", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), F.coalesce("component", "id").alias("_component"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("_links"))
    same = usable & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return named.join(results, same, "left").select(
        "id", F.coalesce("_links", F.lit(0)).alias("n_links"), F.coalesce("_component", "id").alias("component_id"),
        F.coalesce(F.coalesce("_component", "id") == F.col("id"), F.lit(True)).alias("kept"))
