"""Compress vectors into short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so all distances are exact and results do
not depend on the order of rows or the number of tasks. Every part position
has a codebook of its own, which starts as the parts of the first vectors and
is fitted in a few rounds: assign all parts, then move each entry to the mean
of its parts. Only sums by entry leave the tasks; a codebook has a fixed size.

Assigning goes by memoised grid cells. A part lies in a box of the grid. An
entry that is farther from the whole box than another one is at most, is
nearest to nothing inside. Each box is worked out once per task and kept, and
the parts in it are compared exactly with the remaining entries alone.

Rows whose vector is null, empty, or holds a null, infinite or undefined
component are left out, and so are vectors longer or shorter than that of the
smallest id. Vectors that do not divide evenly are filled up with zeros.
Scaled components beyond ``LARGEST`` count as that number, so that squares fit
into 64 bits. Rows without id come last; repeated rows are rows like any other.
With fewer rows than entries the codebooks have one entry for each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

LARGEST = 1 << 24
#: Boxes kept per part position in a task; a full store starts anew.
KEPT_BOXES = 50_000
BATCH_VECTORS = 4096
#: Labels up to this number are sent to every task for the error of each label.
BROADCAST_LABELS = 100_000


def integer_parts(column: pa.Array, length: int, parts: int, scale: int) -> np.ndarray:
    """Vectors of ``length`` as integers, by part: rows x parts x positions."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -length % parts))).reshape(len(whole), parts, -1)


class Codebook:
    """The entries of one part position, and the boxes met so far with the entries that can be nearest in them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Boxes about as wide as the gaps between entries: finer ones recur less, coarser ones keep more entries.
        spread = max(1, int(np.ptp(entries, axis=0).max()))
        self.width = max(1, int(spread / max(2, len(entries) ** (1 / min(3, entries.shape[1])))))
        self.kept: dict[bytes, np.ndarray] = {}

    def _learn(self, boxes: np.ndarray) -> None:
        """Keep for each box every entry that is not farther from all of it than another entry is at most."""
        low = (boxes * self.width)[:, None]
        high = low + self.width - 1
        least = np.maximum(0, np.maximum(low - self.entries, self.entries - high))
        most = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        near = (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)
        for box, row in zip(boxes, near):
            self.kept[box.tobytes()] = np.flatnonzero(row)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equal ones, and its squared distance."""
        boxes, box = np.unique(parts // self.width, axis=0, return_inverse=True)
        if len(self.kept) + len(boxes) > KEPT_BOXES:
            self.kept = {}
        fresh = np.array([b.tobytes() not in self.kept for b in boxes], bool)
        for start in range(0, int(fresh.sum()), 1024):
            self._learn(boxes[fresh][start : start + 1024])
        near = [self.kept[b.tobytes()] for b in boxes]
        counts = np.array([len(n) for n in near])
        first = np.cumsum(counts) - counts
        box = box.ravel()
        own = counts[box]
        begin = np.cumsum(own) - own
        row = np.repeat(np.arange(len(parts)), own)
        entry = np.concatenate(near)[first[box][row] + np.arange(own.sum()) - begin[row]]
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, begin)
        return best % len(self.entries), best // len(self.entries)


def _moved(vectors: DataFrame, codebooks: np.ndarray, length: int, scale: int) -> np.ndarray:
    """One round: every entry becomes the floored mean of the parts nearest to it; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        # For each part and entry the number of its parts, then the sum of each component.
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_VECTORS):
                values = integer_parts(batch.column(0).slice(start, BATCH_VECTORS), length, parts, scale)
                for part, book in enumerate(books):
                    chosen, _ = book.nearest(values[:, part])
                    np.add.at(total[part], chosen, np.pad(values[:, part], ((0, 0), (1, 0)), constant_values=1))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "value"])

    total = np.zeros(parts * entries * (1 + width), np.int64)
    for row in vectors.select("_vector").mapInArrow(sums, "slot long, value long").groupBy("slot").agg(F.sum("value").alias("value")).collect():
        total[row["slot"]] = row["value"]
    total = total.reshape(parts, entries, 1 + width)
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)


def fit(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks, parts x entries x positions, fitted to all of ``vectors`` (``_id`` and ``_vector``)."""
    first = vectors.select("_id", "_vector").orderBy(F.col("_id").asc_nulls_last(), "_vector").limit(entries).collect()
    start = pa.array([r["_vector"] for r in first], pa.list_(pa.float64()))
    codebooks = integer_parts(start, length, parts, scale).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks, length, scale)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 over all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``label``, ``code`` (two hexadecimal digits a part), ``error`` (its squared distance from the scaled vector),
    ``label_error`` (the sum over equal labels, null being one) and ``codebooks_sha256`` for each usable row."""
    named = rows.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"), F.col(label_col).alias("_label"))
    sound = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = named.where(F.coalesce(sound & (F.size("_vector") > 0), F.lit(False)))
    one = usable.orderBy(F.col("_id").asc_nulls_last(), "_vector").select(F.size("_vector")).first()
    length = one[0] if one else parts
    usable = usable.where(F.size("_vector") == length)
    codebooks = fit(usable, length, parts, entries, rounds, scale) if one else np.zeros((parts, 1, 1), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        digits = np.array([f"{k:02x}" for k in range(codebooks.shape[1])])
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_VECTORS):
                some = batch.slice(start, BATCH_VECTORS)
                values = integer_parts(some.column("_vector"), length, parts, scale)
                chosen, distance = zip(*(book.nearest(values[:, part]) for part, book in enumerate(books)))
                codes = pc.binary_join_element_wise(*[pa.array(digits[c]) for c in chosen], "")
                yield pa.RecordBatch.from_arrays([some.column("_id"), some.column("_label"), codes, pa.array(sum(distance))],
                                                 ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in named.schema}
    coded = cut_lineage(usable.mapInArrow(encode, f"id {kinds['_id']}, label {kinds['_label']}, code string, error long"))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    few = errors.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    joined = coded.join(F.broadcast(errors) if few else errors, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("id", "label", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
