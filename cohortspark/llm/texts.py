"""Helpers for text columns inside Arrow tasks: bounded slices, byte buffers, words and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, and tab to carriage return.
SEPARATORS = b" \t\n\v\f\r"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_3 = np.uint64(0x94D049BB133111EB)


def bounded(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes in ``column``; a longer text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else [0]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One byte array holding all texts, each followed by a line break, and the start of each text (and the end)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_2
    x = (x ^ (x >> np.uint64(27))) * _MIX_3
    return x ^ (x >> np.uint64(31))


def random_words(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * _MIX)


def word_hashes(data: np.ndarray, separators: bytes = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word in ``data``; A-Z equal a-z."""
    codes = random_words(256, 1)
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    filled = (codes != 0)[data]
    starts = np.flatnonzero(filled & ~np.concatenate(([False], filled[:-1])))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _MIX))
    return starts, mix(np.add.reduceat(codes[data[starts[0]:]] * powers[place], starts - starts[0]))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``words`` successive words.

    A text with fewer words gives one hash of its whole word sequence; one without words, none.
    """
    data, starts = joined(texts)
    at, hashes = word_hashes(data)
    first = np.searchsorted(at, starts)
    chained = hashes[: max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        chained = mix(chained * _MIX + hashes[k : k + len(chained)])
    found = []
    for begin, end in zip(first, first[1:]):
        if end - begin >= words:
            found.append(np.unique(chained[begin : end - words + 1]))
        elif end > begin:
            whole = hashes[begin : begin + 1]
            for k in range(begin + 1, end):
                whole = mix(whole * _MIX + hashes[k : k + 1])
            found.append(mix(whole + np.uint64(end - begin)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
