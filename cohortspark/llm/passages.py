"""Remove long passages that occur more than once, found through a run-length compressed suffix index.

A passage counts as repeated if ``least`` bytes of it also start anywhere else,
in the same document or another. The work is divided by content:

* Every stretch of ``least`` bytes picks an anchor, its smallest hashed
  substring of a third of that length. Equal stretches pick equal anchors, so
  stretches whose anchor occurs once are unique. Successive stretches with one
  anchor form a context, the text they cover together.
* Contexts that are equal throughout are repeated throughout; a count of
  hashes shows it, whatever the number of copies.
* Different contexts around one anchor may share part of their stretches. Of
  each such context one copy goes into an index. Its Burrows-Wheeler transform
  is compressed into runs, and match lengths are kept for the ends of runs
  alone. Streamed in text order they give the matching statistics of every
  position: within a run, a match loses one byte with every step.

An anchor with very many different contexts is dealt into blocks, and every
pair of blocks is indexed by a task of its own.

A null text is empty; texts shorter than ``least`` bytes lose nothing. Rows
that are repeated are copies of each other and lose all their long passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .groups import deal_blocks, rows_with_keys
from .texts import bounded, joined, mix, random_words, utf8

#: Contexts in one block of an index.
BLOCK_CONTEXTS = 2048


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position (where so many are left)."""
    hashes, span = random_words(256, 3)[data], 1
    while span < length:
        step = min(span, length - span)
        hashes = mix(hashes[: len(hashes) - step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        span += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def contexts(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last stretch, anchor hash and content hash of every context."""
    data, starts = joined(texts)
    part = least // 3
    none = np.zeros(0, np.int64)
    if len(data) < least:
        return none, none, none, none, none
    hashes = substring_hashes(data, part)
    # The position in the low bits makes the leftmost of equal minima win and tells where it is.
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    best = sliding_minimum(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), least - part + 1)
    place = (best & low).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(place)]
    own = np.flatnonzero(np.arange(len(place)) + least < starts[text + 1])
    if not len(own):
        return none, none, none, none, none
    edge = np.flatnonzero(np.diff(place[own], prepend=-1) | np.diff(text[own], prepend=-1))
    first, last = own[edge], own[np.append(edge[1:], len(own)) - 1]
    view = memoryview(data)
    content = np.fromiter((xxhash.xxh3_64_intdigest(view[a : b + least]) for a, b in zip(first, last)), np.uint64, len(first))
    begin = starts[text[first]]
    return text[first], first - begin, last - begin, hashes[place[first]].view(np.int64), content.view(np.int64)


def suffix_order(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All text positions in the order of the suffixes there, by prefix doubling over the groups that are still tied.

    ``words`` holds the next eight bytes from each position and ``left`` the bytes to the end of its text.
    """
    places = np.flatnonzero(left)
    order = places[np.argsort(words[places])]
    slots = np.arange(len(order))
    heads = np.append(True, words[order][1:] != words[order][:-1])
    rank, depth = np.zeros(len(left), np.int64), 8
    rank[order] = np.maximum.accumulate(np.where(heads, slots, 0)) + 1
    while len(tied := np.flatnonzero(~(heads & np.append(heads[1:], True)))):
        at = order[tied]
        more = left[at] > depth
        # Suffixes that end here are equal; their order is that of their texts.
        then = np.where(more, rank[np.where(more, at + depth, 0)] + len(left), at)
        keys = rank[at] * (2 * len(left) + 1) + then
        sort = np.argsort(keys)
        keys, order[tied] = keys[sort], at[sort]
        heads[tied] = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(heads[tied], tied, 0)) + 1
        depth *= 2
    return order


def common_prefixes(words: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    most, length = np.minimum(left[a], left[b]), np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        at = length[active]
        differ = words[a[active] + at] ^ words[b[active] + at]
        length[active] += sum((differ >> np.uint64(8 * k) == 0).astype(np.int64) for k in range(8))
        active = active[(differ == 0) & (length[active] < most[active])]
    return np.minimum(length, most)


def repeated_stretches(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first and last start of the stretches of ``least`` bytes that start elsewhere in ``texts`` too."""
    data, starts = joined([t.replace(b"\0", b"\xff") for t in texts])  # UTF-8 has no byte 255
    data = data.copy()
    data[starts[1:] - 1] = 0
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    left = starts[text + 1] - 1 - np.arange(len(data))
    padded = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words |= np.where(left > k, padded[k : k + len(data)], np.uint64(0)) << np.uint64(56 - 8 * k)

    order = suffix_order(words, left)
    if len(order) < 2:
        return order[:0], order[:0], order[:0]
    # The transform: the byte before each suffix. A text's first suffix ends any run.
    before = data[order - 1]
    opens = order == starts[text[order]]
    ends = np.flatnonzero((before[1:] != before[:-1]) | opens[1:] | opens[:-1])
    above, below = order[ends], order[ends + 1]
    lengths = common_prefixes(words, left, above, below)
    found = []
    for sampled, last in ((below, order[0]), (above, order[-1])):
        places, match = np.append(sampled, last), np.append(lengths, 0)
        sort = np.argsort(places)
        places, match = places[sort], match[sort]
        until = np.minimum(np.append(places[1:], len(data)), places + match - least + 1)
        long_ = until > places
        found.append((places[long_], until[long_] - 1))
    first, last = (np.concatenate(x) for x in zip(*found))
    return text[first], first - starts[text[first]], last - starts[text[first]]


def remove_repeated_passages(docs: DataFrame, least: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_bytes`` (what remains, joined) to each row."""
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    texts = keyed.select("_row", F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            text, *columns = contexts(utf8(batch.column("text")), least)
            columns[:2] = [c.astype(np.int32) for c in columns[:2]]
            yield pa.RecordBatch.from_arrays([batch.column("_row").take(pa.array(text)), *map(pa.array, columns)],
                                             ["_row", "first", "last", "anchor", "content"])

    every = cut_lineage(texts.mapInArrow(find, "_row long, first int, last int, anchor long, content long"))
    # Most text is unique; all that follows leaves it aside.
    recurring = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = cut_lineage(rows_with_keys(every, ["anchor"], recurring, every.count()))
    distinct = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("_row", "first", "last")).alias("at"))
    copied = distinct.where("copies > 1").select("anchor", "content", F.col("copies").alias("n"))
    whole = rows_with_keys(found, ["anchor", "content"], copied, found.count()).select("_row", "first", "last")
    varied = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("cluster_rows"), F.min("copies").alias("_least")).where(
        "cluster_rows > 1 and _least = 1").drop("_least")
    unsure = cut_lineage(distinct.join(varied, "anchor").select(
        "at.*", F.col("anchor").alias("cluster"), F.col("content").alias("id"), "cluster_rows", (F.col("copies") == 1).alias("alone")))

    kept = ("first", "cluster", "id", "cluster_rows", "alone")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            wanted = batch.column("_wanted")
            rows = pc.list_parent_indices(wanted)
            items, all_texts = wanted.flatten(), utf8(batch.column(text_col))
            part = {c: items.field(items.type.get_field_index(c)) for c in ("first", "last", "cluster", "id", "cluster_rows", "alone")}
            cut = [all_texts[r][a : b + least] for r, a, b in zip(*(x.to_pylist() for x in (rows, part["first"], part["last"])))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row").take(rows), *[part[c] for c in kept], pa.array(cut, pa.binary())], ["_row", *kept, "context"])

    def index(table: pa.Table) -> pa.Table:
        # Several pairs of blocks may meet in a task; a context they have in common is no repeat.
        keys = np.stack([table.column("cluster").to_numpy(), table.column("id").to_numpy()], axis=1)
        table = table.take(np.unique(keys, axis=0, return_index=True)[1])
        text, first, last = repeated_stretches(table.column("context").to_pylist(), least)
        alone = table.column("alone").to_numpy()[text]
        text, first, last = text[alone], first[alone], last[alone]
        start = table.column("first").to_numpy()[text]
        return pa.table({"_row": table.column("_row").to_numpy()[text], "first": (start + first).astype(np.int32),
                         "last": (start + last).astype(np.int32)})

    wanted = unsure.groupBy("_row").agg(F.collect_list(F.struct("first", "last", "cluster", "id", "cluster_rows", "alone")).alias("_wanted"))
    # All columns go along, as in the last join, so that both read one shuffle of the texts.
    pieces = keyed.join(wanted, "_row").mapInArrow(
        cut_out, "_row long, first int, cluster long, id long, cluster_rows long, alone boolean, context binary")
    partly = deal_blocks(pieces, BLOCK_CONTEXTS, unsure.count()).groupBy("_task").applyInArrow(index, "_row long, first int, last int")
    marks = whole.union(partly).groupBy("_row").agg(F.collect_list(F.struct("first", "last")).alias("_marks"))

    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept_bytes")]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            removed, spans, kept = [], [], []
            all_texts = utf8(batch.column(text_col))
            for text, marks in zip(all_texts, batch.column("_marks")):
                rest, end, runs = [], 0, 0
                if marks.is_valid:
                    own = marks.values
                    first, last = own.field(0).to_numpy(), own.field(1).to_numpy() + least
                    sort = np.argsort(first)
                    first, last = first[sort], np.maximum.accumulate(last[sort])
                    breaks = np.flatnonzero(first[1:] > last[:-1]) + 1
                    for a, b in zip(first[np.append(0, breaks)], last[np.append(breaks, len(last)) - 1]):
                        rest.append(text[end:a])
                        end, runs = b, runs + 1
                rest = b"".join([*rest, text[end:]])
                removed.append(len(text) - len(rest))
                spans.append(runs)
                kept.append(rest)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array([len(t) for t in all_texts], pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], [*names, "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    kind = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)
    return keyed.join(marks, "_row", "left").select(*[f"`{c}`" for c in names], "_marks").mapInArrow(
        remove, f"{kind}n_bytes long, n_removed long, n_spans long, kept_bytes binary")
