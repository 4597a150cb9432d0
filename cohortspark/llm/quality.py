"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. Its features are shares of kinds of
characters and of repeated words, for the line itself and for its neighbours;
the chain adds how likely good and bad lines follow each other. Forward and
backward passes give the probability that a line is good given the whole text,
and a document's score is their mean weighted by the lines' lengths.

Labels exist for documents only, so those of lines are learned. At first each
line has the label of its document. Then fitting alternates with labelling
anew: a line that by itself clearly reads like the other kind changes sides,
such as a common sentence in a page of junk, but each document keeps a line of
its own label. For the chain to see good and bad lines side by side, every bad
document is also put into the middle of a good one. Weights are fitted on a
sample of at most ``sample`` labelled documents with at most ``lines`` lines in
all, chosen by a hash of their ids.
Scoring reads every text whole and
nothing but the text.

A text that is null, empty or blank scores 0. Without labels, every other text
scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import small_table
from .texts import bounded, joined, utf8, word_hashes

#: Kinds of characters; letters and marks outside ASCII count for none of them.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\v\f\r", b".,;:'\"-?()", b"!", b"#$%&*+/<=>@[\\]^_`{|}~")
#: Per line: bias, share of each kind and its root, shares of repeated words, length.
OWN = 1 + 2 * len(KINDS) + 2 + 1
#: Times that the lines are labelled, and steps of fitting after each.
ROUNDS, STEPS = 4, 100
#: Log-odds that a document's label gives each of its lines.
TRUST = 2.0
SAMPLE = 6000
#: About 30 MB of features, collected to the driver for training.
LINES = 500_000


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's own features and length, and the first line of each text (and the end)."""
    data, starts = joined(texts)
    lines = np.append(0, np.flatnonzero(data == 10) + 1)
    firsts, lines, lengths = np.searchsorted(lines, starts), lines[:-1], np.diff(lines) - 1
    kind = np.full(256, len(KINDS), np.uint8)
    for number, members in enumerate(KINDS):
        kind[list(members)] = number
    kinds, whole = kind[data], np.maximum(lengths, 1)
    shares = np.stack([np.add.reduceat(kinds == k, lines, dtype=np.int64) / whole for k in range(len(KINDS))], axis=1)
    at, hashes = word_hashes(data)
    line = np.searchsorted(lines, at, "right") - 1
    words = np.maximum(np.bincount(line, minlength=len(lines)), 1)
    repeats = [np.bincount(line[k:][(hashes[k:] == hashes[:-k]) & (line[k:] == line[:-k])], minlength=len(lines)) / words for k in (1, 2)]
    own = np.column_stack([np.ones(len(lines)), shares, np.sqrt(shares), *repeats, np.log1p(lengths) / 10])
    return own, lengths, firsts


def with_neighbours(own: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The features of every line, then those of the line before and the line after it; zeros at the ends of a text."""
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[firsts[:-1]] = 0
    after[firsts[1:] - 1] = 0
    return np.hstack([own, before, after])


def marginals(scores: np.ndarray, moves: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each move between neighbouring lines of a text.

    ``scores``: how much better "good" fits than "bad"; ``moves[i, j]``: the weight of label j after label i. All
    texts take their steps together.
    """
    size = np.diff(firsts)
    order = np.argsort(-size, kind="stable")
    start, size = firsts[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(1, int(size.max(initial=0))), "left")
    fits = np.column_stack([np.zeros(len(scores)), scores])
    ahead, behind = fits.copy(), np.zeros_like(fits)
    for step, count in enumerate(active, 1):
        at = start[:count] + step
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + moves[0], ahead[at - 1, 1:] + moves[1])
    for step, count in reversed(list(enumerate(active, 1))):
        at = start[:count] + step
        then = fits[at] + behind[at]
        behind[at - 1] = np.logaddexp(then[:, :1] + moves[:, 0], then[:, 1:] + moves[:, 1])
    total = np.logaddexp(*(ahead + behind).T)
    good = np.exp(ahead[:, 1] + behind[:, 1] - total)
    later = np.ones(len(scores), bool)
    later[firsts[:-1]] = False
    later = np.flatnonzero(later)
    pairs = np.exp(ahead[later - 1][:, :, None] + moves + (fits + behind)[later][:, None, :] - total[later][:, None, None])
    return good, pairs


def insertions(firsts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines of all texts, then of good texts that each have a bad one in their middle, and where each text starts."""
    lines, sizes = [np.arange(firsts[-1])], [*np.diff(firsts)]
    for good, bad in zip(np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)):
        start, end = firsts[good], firsts[good + 1]
        middle = (start + end + 1) // 2
        lines.append(np.r_[start:middle, firsts[bad] : firsts[bad + 1], middle:end])
        sizes.append(len(lines[-1]))
    return np.concatenate(lines), np.cumsum([0, *sizes])


def climb(features: np.ndarray, firsts: np.ndarray, good: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Improve line weights and moves, together in ``values``, for lines labelled ``good`` (1 or 0).

    Gradient ascent (Adam) on the likelihood, in which every text counts alike.
    """
    size = np.diff(firsts)
    share = np.repeat(1 / size, size) / len(size)
    later = np.setdiff1d(np.arange(len(good)), firsts[:-1])
    seen = np.zeros((len(later), 2, 2))
    seen[np.arange(len(later)), good[later - 1], good[later]] = 1
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        found, pairs = marginals(features @ weights, moves, firsts)
        slope = np.append(features.T @ (share * (good - found)), np.tensordot(share[later], seen - pairs, 1)) - 1e-5 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values


def fit(own: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and moves from the lines' own features and the labels of their texts."""
    values = np.zeros(3 * OWN + 4)
    if len(labels):
        lines, starts = insertions(firsts, labels)
        features = with_neighbours(own[lines], starts)
        given = np.repeat(labels, np.diff(firsts))
        good, side = given, 2 * given - 1
        for _ in range(ROUNDS):
            values = climb(features, starts, good[lines], values)
            evidence = own @ values[:OWN]
            clearest = np.repeat(np.maximum.reduceat(side * evidence, firsts[:-1]), np.diff(firsts))
            good = np.where(side * evidence >= clearest, given, (evidence + TRUST * side > 0).astype(int))
    return values[:-4], values[-4:].reshape(2, 2)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", lines: int = LINES) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on up to ``sample`` of the documents that ``labels`` marks good (1) or bad (0).

    ``lines``: most lines of the sample in all; a document that would exceed it is left out whole.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            features, _, firsts = line_features(utf8(batch.column("text")))
            own = [features[a:b].astype(np.float32).tobytes() for a, b in zip(firsts, firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(own, pa.binary())], ["id", "label", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    breaks = F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")), F.lit(0))
    sizes = texts.join(F.broadcast(chosen), "id").groupBy(chosen["id"], "label").agg(F.sum(breaks + 1).alias("lines"))
    kept, left = [], lines
    for id_, label, size in sizes.orderBy(F.xxhash64("id"), "id", "label").collect():
        if size <= left:
            kept.append((id_, label))
            left -= size
    sampled = small_table(docs.sparkSession, {"id": [i for i, _ in kept], "label": [x for _, x in kept]}, chosen.schema)
    rows = texts.join(F.broadcast(sampled), "id").select(
        F.xxhash64("id").alias("id"), "label", "text").mapInArrow(describe, "id long, label int, features binary").collect()
    rows.sort()
    found = [np.frombuffer(r["features"], np.float32).reshape(-1, OWN) for r in rows]
    features = np.concatenate([np.zeros((0, OWN)), *found])
    return fit(features, np.cumsum([0, *map(len, found)]), np.array([r["label"] for r in rows]))


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row."""
    weights, moves = model
    names = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            texts = utf8(batch.column(text_col))
            own, lengths, firsts = line_features(texts)
            good, _ = marginals(with_neighbours(own, firsts) @ weights, moves, firsts)
            sums = np.add.reduceat(np.column_stack([good * lengths, lengths]), firsts[:-1])
            blank = np.array([not t.strip() for t in texts])
            scores = np.where(blank, 0.0, np.clip(sums[:, 0] / np.maximum(sums[:, 1], 1), 0, 1))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array(scores)], [*names, "score"])

    kind = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)
    return docs.select(*[f"`{c}`" for c in names]).mapInArrow(score, f"{kind}score double")
