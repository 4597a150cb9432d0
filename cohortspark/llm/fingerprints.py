"""Threshold-scaled sketches: fingerprints that estimate how much of one document another contains.

A sketch keeps every shingle hash below a fixed fraction of the hash range,
``1 / SCALE`` of them all. What is kept depends on the hash alone, so the
share of a small sketch found in a large one estimates containment without
bias, however unequal the documents are, and ``merged`` sketches of two sets
of shingles are the sketch of their union.

A text whose hashes all lie above the limit keeps its smallest one, so that
short texts have a fingerprint too; ``merged`` drops it once there is one
below. A longer text need not have kept that hash, so the fraction is large:
of texts with 8 shingles, one in 256 has none below the limit. Of texts with a
single shingle, only half are found in a text that contains them.

A text with fewer words than a shingle has one hash, of all its words. A text
without words, or null, has an empty sketch; two empty sketches are alike, an
empty and another one are not. Hashes have 32 bits: of 300 pairs of
unlike documents with 5,000 words, one shares a hash by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SCALE = 2
LIMIT = (1 << 32) // SCALE


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _kept(hashes: Column) -> Column:
    """The distinct hashes below the limit, ascending, or else the smallest one."""
    return _let(F.filter(hashes, lambda h: h < LIMIT), lambda low: F.when(
        F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array_compact(F.array(F.array_min(hashes)))))


def sketch(text: Column | str, words: int = SHINGLE_WORDS) -> Column:
    """The kept hashes, distinct and ascending."""
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        # A place past the last word is null and adds nothing to the hash.
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]), 32))

    return _let(F.transform(split, lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) > 0, _let(shingles(hashes), _kept)).otherwise(F.array().cast("array<long>")))


def fingerprint(sketch_: Column | str) -> Column:
    """A sketch as text: its hashes, four bytes each, in base 64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch_, lambda h: F.lpad(F.hex(h), 8, "0")), "")))


def merged(a: Column | str, b: Column | str) -> Column:
    """The sketch of all shingles of two documents together."""
    return _let(F.array_union(a, b), _kept)


def containment(a: Column | str, b: Column | str) -> Column:
    """The estimated share of the smaller document's shingles that the other one has, from 0 to 1."""
    small = F.least(F.size(a), F.size(b))
    return F.when(small > 0, F.size(F.array_intersect(a, b)) / small).otherwise((F.size(a) == F.size(b)).cast("double"))
