"""Pack documents into training sequences of a fixed number of tokens: best-two-fit.

A sequence is first filled greedily, always with the longest piece that still
fits. Then its smallest piece goes back if two unpacked pieces together fill
the widened gap more tightly.

Pieces are dealt into groups of a fixed amount of text, and
every group is packed by one task; the number of groups follows the input. A
group leaves at most a few sequences badly filled among thousands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import bounded
from .tokens import KEPT_STEMS, SLICE_BYTES, encoder

#: Text that one packing task sees, in bytes; less if the pieces carry their token ids.
GROUP_BYTES = 32 << 20
GROUP_BYTES_WITH_IDS = 8 << 20
#: Stems kept while pieces carry their ids: the rows themselves take memory then, and encoding some stems anew takes only time.
KEPT_STEMS_WITH_IDS = 150_000
SLICE_BYTES_WITH_IDS = 2 << 20


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths lie between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(left)
    left = left.tolist()
    present = sum(1 << size for size, n in enumerate(left) if n)  # bit n: a piece of n tokens is unpacked
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(limit: int) -> int:
        return (present & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    def change(size: int, by: int) -> None:
        nonlocal present
        left[size] += by
        present = present | 1 << size if left[size] else present & ~(1 << size)

    number = 0
    while present:
        chosen, gap = [], capacity
        while (size := longest(gap)) > 0:
            change(size, -1)
            chosen.append(size)
            gap -= size
        if gap and len(chosen) > 1:
            if pair := _best_pair(longest, left, gap + chosen[-1], chosen[-1]):
                change(chosen.pop(), 1)
                for size in pair:
                    change(size, -1)
                chosen += pair
        at = 0
        for size in chosen:
            ends[size] -= 1
            piece = order[ends[size]]
            sequence[piece], offset[piece] = number, at
            at += size
        number += 1
    return sequence, offset


def _best_pair(longest, left: list[int], room: int, least: int) -> tuple[int, int] | None:
    """The two unpacked pieces with the largest sum above ``least`` and up to ``room``."""
    best, pair = least, None
    size = longest(room - 1)
    while size * 2 > best and size > 0:
        other = longest(min(size, room - size))
        if other == size and left[size] < 2:
            other = longest(size - 1)
        if other > 0 and size + other > best:
            best, pair = size + other, (size, other)
            if best == room:
                break
        size = longest(size - 1)
    return pair


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode documents, append ``end_id`` and cut those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit integers). A null or empty
    text gives the end id alone.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = (f"doc_id {named.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
            "ids_crc32 long" + ", ids binary" * with_ids)
    kept, slice_bytes = (KEPT_STEMS_WITH_IDS, SLICE_BYTES_WITH_IDS) if with_ids else (KEPT_STEMS, SLICE_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = encoder(tokenizer, kept), np.asarray([end_id], "<u4").tobytes(), 4 * capacity
        for batch in bounded(batches, "text", slice_bytes):
            rows, numbers, ids = [], [], []
            for row, text in enumerate(encode.encode(batch.column("text").to_pylist())):
                text += end
                own = [text[at : at + step] for at in range(0, len(text), step)]
                rows += [row] * len(own)
                numbers += range(len(own))
                ids += own
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                       pa.array([n * capacity for n in numbers], pa.int64()),
                       pa.array([len(x) // 4 for x in ids], pa.int64()),
                       pa.array([zlib.crc32(x) for x in ids], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return named.mapInArrow(cut, kind)


def pack(pieces: DataFrame, groups: int, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to every piece; all other columns stay.

    Lengths lie between 1 and ``capacity``. Rows are dealt evenly into ``groups``, whatever values repeat.
    """
    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        encoder.cache_clear()  # All texts are encoded by now; the word stores would only fill memory.
        sequence, offset = best_two_fit(table.column(length_col).to_numpy(), capacity)
        table = table.drop_columns(["_group"])
        return pa.Table.from_arrays([*table.columns, pa.array(sequence + (key[0].as_py() << 32)), pa.array(offset)], names)

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("_group").applyInArrow(place, f"{kind}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode, cut and pack all documents; one row per piece with its place."""
    size = docs.select(F.sum(F.octet_length(text_col) + 1)).first()[0] or 0
    pieces = token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col, with_ids)
    return pack(pieces, 1 + size // (GROUP_BYTES_WITH_IDS if with_ids else GROUP_BYTES), capacity)
