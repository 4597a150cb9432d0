"""Vector codes and hard negatives against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code int"


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with ties, repeated rows, and rows that take no part."""
    draw = np.random.default_rng(7)
    centres = draw.standard_normal((6, 20))
    rows = [(i, (centres[i % 6] + draw.standard_normal(20) * 0.4).astype(np.float32).tolist(), int(draw.integers(3))) for i in range(900)]
    rows += [(900 + i, rows[5][1], i % 3) for i in range(60)] + [rows[10], rows[10]]
    rows += [(2000, None, 1), (2001, [], 1), (2002, [float("nan")] * 20, 1), (2003, [float("inf")] + [0.0] * 19, 1),
             (2004, [None] + [0.0] * 19, 1), (2005, [1.0] * 7, 1), (2006, rows[3][1], None), (2007, [0.0] * 20, 2)]
    return [(*r, "x", 1) for r in rows]


def test_boxes_keep_the_nearest_entry():
    draw = np.random.default_rng(3)
    for spread, width in ((5, 4), (300, 4), (300, 1), (4000, 9)):
        entries = draw.integers(-spread, spread, (40, width))
        parts = np.vstack([draw.integers(-2 * spread, 2 * spread, (3000, width)), entries])
        chosen, distance = vector_codes.Codebook(entries).nearest(parts)
        exact = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (chosen == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_codes_equal_plain_rounds(spark, vectors):
    found = vector_codes.compress(spark.createDataFrame(vectors, SCHEMA), parts=6, entries=16).collect()
    own = sorted((r for r in vectors if r[1] and len(r[1]) == 20 and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: (r[0], r[1]))
    # 20 components make 6 parts of 4, the last of them zeros.
    whole = np.pad(np.floor(np.array([r[1] for r in own], float) * 256).astype(int), ((0, 0), (0, 4))).reshape(len(own), 6, 4)
    books = whole[:16].transpose(1, 0, 2).copy()
    for _ in range(2):
        chosen = ((whole[:, :, None] - books) ** 2).sum(axis=3).argmin(axis=2)
        for part, entry in np.ndindex(6, 16):
            mine = whole[chosen[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    distance = ((whole[:, :, None] - books) ** 2).sum(axis=3)
    errors = distance.min(axis=2).sum(axis=1)
    labels = np.array([-1 if r[2] is None else r[2] for r in own])
    want = [(r[0], "".join(f"{c:02x}" for c in code), e, errors[labels == label].sum())
            for r, code, e, label in zip(own, distance.argmin(axis=2), errors, labels)]
    assert sorted((r.id, r.code, r.error, r.label_error) for r in found) == sorted(want)
    assert {r.codebooks_sha256 for r in found} == {vector_codes.codebook_digest(books)}


def test_codes_of_few_and_no_rows(spark, vectors):
    few = vector_codes.compress(spark.createDataFrame(vectors[:3], SCHEMA), parts=5).collect()
    assert [r.error for r in few] == [0, 0, 0]
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_negatives(rows, positives=5, negatives=5, least=80):
    """All hard negatives by comparing everything with everything."""
    own = [(r[0], np.floor(np.array(r[1], float) * 256), r[2]) for r in rows
           if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    found = []
    for anchor, vector, label in {r[0]: r for r in own if r[0] % 50 == 0}.values():
        scored = sorted((-int(vector @ v), i, other == label) for i, v, other in own if i != anchor and len(v) == len(vector))
        for positive, key, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and least * -positive <= 100 * -s[0] <= 100 * -positive]
            found += [(anchor, key, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("chunk", [64, 1024])
def test_hard_negatives_equal_plain_search(spark, vectors, monkeypatch, chunk):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk)
    # Repeated rows would make windows ambiguous; they are tried below.
    rows = list({r[0]: r for r in vectors}.values())
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    want = plain_negatives(rows)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_windows_fill_in_any_order_and_with_thresholds():
    """High thresholds leave dimensions out of the index and rows unscored, but lose nothing."""
    import pyarrow as pa

    draw = np.random.default_rng(5)
    scale = np.array([100.0] * 4 + [3.0] * 60)
    rows, anchors = np.floor(draw.standard_normal((3000, 64)) * scale), np.floor(draw.standard_normal((20, 64)) * scale)
    exact = anchors @ rows.T
    high = np.sort(exact, axis=1)[:, [-10]]
    state = hard_negatives.Windows(np.arange(20), pa.array(["a"] * 20), anchors, np.ceil(0.8 * high), high, False, 5)
    for start in range(0, 3000, 500):
        state.add(np.arange(100 + start, 600 + start), pa.array(["b"] * 500), rows[start : start + 500])
    for number, scores in enumerate(exact):
        fits = sorted((-s, i + 100) for i, s in enumerate(scores) if 0.8 * high[number, 0] <= s <= high[number, 0])[:5]
        got = [(-s, i) for s, i in zip(state.best[number, 0], state.found[number, 0]) if s > -np.inf]
        assert got == fits


def test_hard_negatives_of_several_blocks_and_shares(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "SHARE_ROWS", 300)
    rows = list({r[0]: r for r in vectors}.values())
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_shares_follow_rows_and_anchors():
    """Copies of anchors stay a small part of a share, and no share grows with the table."""
    assert hard_negatives.share_count(0, 0) == hard_negatives.share_count(1000, 500) == 1
    assert hard_negatives.share_count(50_000, 500) == 6
    assert hard_negatives.share_count(50_000, 1) == 32
    assert hard_negatives.share_count(10**9, 4096) * hard_negatives.SHARE_ROWS >= 10**9


@pytest.mark.parametrize("same", [True, False])
def test_a_chunk_is_scored_once_for_a_block_of_anchors(monkeypatch, same):
    """Also while windows are far from full, and when many rows tie or share one label."""
    import pyarrow as pa

    draw = np.random.default_rng(11)
    rows, anchors = np.floor(draw.standard_normal((900, 40)) * 50), np.floor(draw.standard_normal((30, 40)) * 50)
    rows[300:420] = rows[7]
    own, labels = np.arange(30) % 3, np.where(np.arange(900) % 5 == 0, np.arange(900) % 4, 1)
    scored, reaching = [], hard_negatives.Windows._reaching
    monkeypatch.setattr(hard_negatives.Windows, "_reaching", lambda self, some, *rest: scored.append(len(some)) or reaching(self, some, *rest))
    monkeypatch.setattr(hard_negatives, "MERGED_PAIRS", 50)
    limits = np.full((30, 1), np.inf)
    state = hard_negatives.Windows(np.arange(30), pa.array(own), anchors, -limits, limits, same, 6)
    for start in range(0, 900, 300):
        state.add(np.arange(start, start + 300), pa.array(labels[start : start + 300]), rows[start : start + 300])
    assert scored == [30] * 3
    for number, scores in enumerate(anchors @ rows.T):
        fits = sorted((-s, i) for i, s in enumerate(scores) if i != number and (labels[i] == own[number]) == same)[:6]
        assert [(-s, i) for s, i in zip(state.best[number, 0], state.found[number, 0])] == fits


def test_hard_negatives_of_odd_tables(spark, vectors):
    every = F.lit(True)
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), every).count() == 0
    assert hard_negatives.mine(spark.createDataFrame(vectors[:50], SCHEMA), F.lit(False)).count() == 0
    repeated = [(0, [1.0, 0.0], 1, "x", 1)] * 2 + [(1, [1.0, 0.0], 1, "x", 1), (2, [0.9, 0.0], 2, "x", 1), (2, [0.9, 0.0], 2, "x", 1)]
    found = hard_negatives.mine(spark.createDataFrame(repeated, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
