"""Corpus operators on small made-up rows: brute force, exact round trips and odd input."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortspark.llm import (
    embeddings, fingerprints, groups, jobs, licenses, minhash, mixing, order, packing, passages, quality, sharding, token_files, tokens,
)

SCHEMA = "doc_id long, text string, source string, copies string, shard string"
WORDS = "river stone lantern meadow copper violet harbor walnut saddle thimble orchard pepper kettle marble".split()


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def table(spark, rows):
    """Rows of id, text and source, with two more columns that have the names of outputs."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, blank and very long texts, ties, a repeated row and a row without id."""
    long_ = prose(1, 30_000)
    return table(spark, [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, long_, "b"), (5, long_, None), (6, "One.", "b"),
                         (6, "One.", "b"), (None, prose(2, 90), "a"), (7, prose(2, 90), "a"), (8, "Éa's \x00 x,y!! 12", "c")])


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def ids_of(texts, end):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_token_files_round_trip(spark, odd, empty, scratch_dir):
    folder = os.path.join(scratch_dir, "token-files")
    token_files.write_token_files(odd, folder, jobs.tokenizer_file(), end_id=1)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    rows = sorted(odd.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want = ids_of([r.text for r in rows], 1)
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    assert [r.ids for r in found] == want
    assert [r.start for r in found] == [sum(map(len, want[:i])) for i in range(len(want))]
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]
    token_files.write_token_files(empty, folder + "-empty", jobs.tokenizer_file(), end_id=1)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_ids_of_random_text_are_those_of_the_tokenizer():
    draw = random.Random(11)
    letters = "abİIıéßǅΣς가あ中'’.,;:!?%&*$#()-_ \n\t\x00\u0307\u0301\u200d0129ZÅﬁ"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 14))) for _ in range(20_000)] + ["AKİ.", "AKİ.,", "İ!"]
    own = tokens.Encoder(jobs.tokenizer_file()).encode(texts)
    plain = Tokenizer.from_file(jobs.tokenizer_file()).encode_batch(texts, add_special_tokens=False)
    assert [t for t, a, b in zip(texts, own, plain) if np.frombuffer(a, "<u4").tolist() != b.ids] == []


def test_new_words_reach_the_tokenizer_together():
    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = tokens.Encoder(jobs.tokenizer_file())
    encoder.tokenizer = counted = Counted(encoder.tokenizer)
    letters = "abcdefghij"
    texts = [" ".join(a + b + c + mark for b in letters for c in letters for mark in (".", "!?")) for a in letters]
    assert [np.frombuffer(x, "<u4").tolist() + [0] for x in encoder.encode(texts)] == ids_of(texts, 0)
    assert counted.texts <= 10  # for 1,000 stems
    encoder.encode(texts[::-1])
    assert counted.texts <= 10


def test_control_characters_in_words_keep_their_ids():
    texts = ["a\x1f \x1f b.", "\x1f\x1f, c", "\x1f", "d \x1f! e", None, ""]
    found = tokens.Encoder(jobs.tokenizer_file()).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() + [0] for x in found] == ids_of(texts, 0)


def test_best_two_fit_replaces_the_smallest_piece():
    # 6 + 3 leaves a gap of 1; in place of the 3, 2 + 2 fill the sequence.
    sequence, offset = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset[[0, 2, 3]]) == [0, 6, 8]


def test_packing_is_gapless_and_tight():
    lengths = np.random.default_rng(1).integers(1, 101, 5000)
    sequence, offset = packing.best_two_fit(lengths, 100)
    for number in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == number)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist() and lengths[own].sum() <= 100
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100


def test_packed_ids_are_those_of_the_documents(odd, empty):
    pieces = packing.pack_documents(odd, jobs.tokenizer_file(), end_id=0, capacity=64).collect()
    assert Counter(sum((np.frombuffer(p.ids, "<u4").tolist() for p in pieces), [])) == Counter(
        sum(ids_of([r.text for r in odd.select("text").collect()], 0), []))
    assert all(len(p.ids) == 4 * p.length and p.start == 64 * p.piece for p in pieces)
    assert packing.pack_documents(empty, jobs.tokenizer_file(), end_id=0).count() == 0


def test_shards_match_the_mixture(spark, odd, empty):
    docs = table(spark, [(i, "", "hot" if i % 3 else f"s{i % 7}") for i in range(3001)])
    found = sharding.interleaved_shards(docs, shards=8).toPandas()
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["count"] == sizes["nunique"]).all() and (sizes["max"] + 1 == sizes["count"]).all()
    spread = found.groupby(["source", "shard"]).size().unstack(fill_value=0)
    uneven = spread.max(axis=1) - spread.min(axis=1)
    assert uneven.drop("hot").max() <= 1 and uneven["hot"] <= 7  # the large source takes up what the seven others round
    assert sharding.interleaved_shards(odd, shards=4).groupBy("shard").count().count() == 4
    assert sharding.interleaved_shards(empty, shards=4).count() == 0


def test_flow_reroutes_overlapping_sources():
    # The shared pattern could serve either source; only b has no other documents.
    taken = mixing.route({"ab": 10, "a": 10}, {"ab": ["a", "b"], "a": ["a"]}, {"a": 10, "b": 10}, repeats=3)
    assert taken == {"ab": 10, "a": 10}
    # A source without name is one like any other, also where flow is rerouted.
    for first, second in ((None, "b"), ("a", None)):
        assert mixing.route({"x": 10, "y": 10}, {"x": [first, second], "y": [first]}, {first: 10, second: 10}, repeats=3) == {"x": 10, "y": 10}
    # Repetition starts only where single use can't fill the quota.
    assert mixing.route({"a": 5, "b": 9}, {"a": ["a"], "b": ["b"]}, {"a": 12, "b": 9}, repeats=3) == {"a": 12, "b": 9}


def test_capped_shares():
    assert mixing.capped_shares([10, 10, 80], [3, 1, 1], 100, 3) == [30.0, 30.0, 40.0]
    assert mixing.capped_shares([0, 10], [1, 1], 10, 3) == [0.0, 10.0]
    assert mixing.capped_shares([], [], 0, 3) == []


def test_mixture_comes_near_its_targets(spark, odd, empty):
    docs = table(spark, [(i, "w " * (1 + i % 50), f"s{i % 3}") for i in range(3000)])
    quotas = {"s0": 10_000, "s1": 60_000, "s2": 25_500}
    size = jobs.word_count("text")
    mixed = mixing.mix(docs, size, F.array("source"), quotas)
    assert mixed.columns == ["doc_id", "text", "source", "shard", "copies"]
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(size * F.col("copies"))).collect()}
    assert all(abs(taken[s] - q) <= 5 for s, q in quotas.items())
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    unnamed = mixing.mix(odd, size, F.array("source"), {"a": 10, None: 30_000})
    assert {r.doc_id: r.copies for r in unnamed.collect() if r.copies} == {5: 1} and unnamed.count() == odd.count()
    assert mixing.mix(empty, size, F.array("source"), {"a": 10}).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_mixture_passes_over_documents_that_do_not_fit(spark, seed):
    # Documents of 300 to 500 words, and some that are larger than all that is wanted.
    sizes = [300 + i * 37 % 201 for i in range(400)] + [200_000] * 40
    docs = table(spark, [(i, "", "a") for i in range(len(sizes))]).withColumn("size", F.element_at(F.lit(sizes), (F.col("doc_id") + 1).cast("int")))
    mixed = mixing.mix(docs, F.col("size"), F.array("source"), {"a": 80_000}, seed=seed)
    rows = sorted(mixed.select(F.xxhash64(F.lit(seed), "doc_id"), "size", "copies").collect(), key=lambda r: r[0] % 2**64 >> 1)
    left, taken = 80_000, []
    for _, size, _ in rows:
        taken.append(size <= left)
        left -= size * taken[-1]
    extra = [r.size for r, t in zip(rows, taken) if r.copies > t]
    assert all(r.copies >= t for r, t in zip(rows, taken)) and len(extra) <= 1
    assert abs(80_000 - sum(r.size * r.copies for r in rows)) <= min(left, 250)


def components(count, pairs):
    root = list(range(count))
    for a, b in pairs * count:
        root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components(spark):
    path = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7)]
    found = groups.connected_components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in range(61)}, 100: 90, 95: 90, 90: 90}
    assert groups.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [1024, 5])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_DOCS", block)
    base, texts = prose(3, 120).split(), []
    for i in range(40):
        words = list(base) if i % 2 else prose(100 + i, 60).split()
        for k in range(i // 8):
            words[(37 * i + 11 * k) % len(words)] = f"new{i}-{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in (t.split() for t in texts)]
    pairs = [(i, j) for i in range(40) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    found = minhash.near_duplicates(table(spark, [(i, t, None) for i, t in enumerate(texts)]), words=3, percent=85).orderBy("id").collect()
    assert [r.component_id for r in found] == components(40, pairs)
    assert [r.n_shingles for r in found] == list(map(len, sets))


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {(r.id, r.component_id, r.kept) for r in minhash.near_duplicates(odd).collect()}
    assert found == {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (6, 6, True), (None, None, True),
                     (7, 7, True), (8, 8, True)}
    assert minhash.near_duplicates(empty).count() == 0
    assert sorted(r.doc_id or 0 for r in minhash.deduplicate(odd).collect()) == [0, 1, 2, 3, 4, 6, 7, 8]


@pytest.mark.parametrize("block", [1024, 7])
def test_embedding_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 16))
    vectors = [(centres[i % 6] + 0.09 * (i % 4) * draw.standard_normal(16)).astype(np.float32).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(60, None, 1), (61, [0.0] * 16, 1), (62, [float("nan")] * 16, 1), (63, vectors[0], None), (64, [None] * 16, 0), (65, [], 0)]
    found = embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).orderBy("id").collect()
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    pairs = [(i, j) for i in range(60) for j in range(i) if linked[i, j] and i % 2 == j % 2]
    links = Counter(x for pair in pairs for x in pair)
    assert [(r.n_links, r.component_id) for r in found] == [(links[i], c) for i, c in enumerate(components(66, pairs))]


def test_vectors_with_much_in_common_are_not_all_compared(spark, monkeypatch):
    """10,000 vectors with a mean cosine of 0.5, and 200 planted pairs above 0.98."""
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((10_000, 64)) + draw.standard_normal(64)
    vectors[200:400] = vectors[:200] + 0.1 * draw.standard_normal((200, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert abs((unit[:2000] @ unit[:2000].T).mean() - 0.5) < 0.1 and ((unit[:200] * unit[200:400]).sum(axis=1) > 0.98).all()
    clusters = []

    def counted(members, *rest):
        clusters.append(members.groupBy("cluster").count().selectExpr("sum(count * (count - 1) / 2)").first()[0])
        return groups.compare_blocks(members, *rest)

    monkeypatch.setattr(embeddings, "compare_blocks", counted)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(rows).collect()}
    assert clusters[0] < 0.02 * 10_000**2 / 2
    assert sum(found[i] == found[i + 200] == (1, i) for i in range(200)) >= 198 and sum(n for n, _ in found.values()) <= 400


@pytest.mark.parametrize("least", [9, 12, 30])
def test_run_length_index_equals_brute_force(least):
    draw = random.Random(least)
    for _ in range(40):
        base = bytes(draw.choice(b"ab") for _ in range(80))
        texts = [bytes(draw.choice(b"ab\x00") for _ in range(draw.randrange(30))) + base[draw.randrange(40) : draw.randrange(40, 80)] for _ in range(6)]
        count = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
        want = {(n, i) for n, t in enumerate(texts) for i in range(len(t) - least + 1) if count[t[i : i + least]] > 1}
        assert {(n, i) for n, a, b in zip(*passages.repeated_stretches(texts, least)) for i in range(a, b + 1)} == want


@pytest.mark.parametrize("block", [2048, 3])
def test_repeated_passages_equal_brute_force(spark, odd, empty, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK_CONTEXTS", block)
    shared, least = prose(9, 40), 120
    texts = [prose(i, 20 + i) + shared[i : 300 - i] + prose(50 + i, 15) for i in range(12)] + ["äö" * 200, shared, shared, None, ""]
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + least] for t in raw for i in range(len(t) - least + 1))
    found = passages.remove_repeated_passages(table(spark, [(i, t, None) for i, t in enumerate(texts)]), least).orderBy("doc_id").collect()
    for text, row in zip(raw, found):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - least + 1):
            if count[text[i : i + least]] > 1:
                gone[i : i + least] = True
        assert hashlib.sha256(row.kept_bytes).digest() == hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).digest()
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
    assert {r.doc_id for r in passages.remove_repeated_passages(odd).where("n_removed > 0").collect()} == {4, 5, 7, None}
    assert passages.remove_repeated_passages(empty).count() == 0


def test_rows_with_common_and_rare_keys(spark):
    rows = spark.range(5000).selectExpr("id", "case when id % 2 = 0 then 7 when id < 100 then id end as k")
    counted = rows.groupBy("k").agg(F.count("*").alias("n")).where("k = 7 or k % 3 = 0")
    found = groups.rows_with_keys(rows, ["k"], counted, 5000)
    assert found.columns == ["id", "k"]
    assert sorted(r.id for r in found.collect()) == sorted(i for i in range(5000) if i % 2 == 0 or i < 100 and i % 3 == 0 or i == 7)


def test_marginals_equal_enumeration():
    scores, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.2, -0.4], [0.1, 0.9]])
    weight = {}
    for code in range(8):
        labels = [code >> k & 1 for k in range(3)]
        weight[tuple(labels)] = np.exp(sum(s * y for s, y in zip(scores, labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
    good, _ = quality.marginals(scores, moves, np.array([0, 3, 4]))
    want = [sum(w for y, w in weight.items() if y[k]) / sum(weight.values()) for k in range(3)] + [1 / (1 + np.exp(-0.3))]
    assert np.allclose(good, want)


def test_quality_of_held_out_documents(spark, odd, empty):
    rows = []
    for i in range(300):
        text = "\n".join(prose(10 * i + k, 12).capitalize() + "." for k in range(1 + i % 5))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), None))
    docs = table(spark, rows)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.train(docs, labels.where("doc_id < 200"))
    scored = quality.score_documents(docs.where("doc_id >= 200"), model)
    assert scored.where((F.col("score") >= 0.3) != (F.col("doc_id") % 3 != 0)).count() == 0
    blank = {r.doc_id: r.score for r in quality.score_documents(odd, model).collect()}
    assert blank[1] == blank[2] == blank[3] == 0
    untrained = quality.train(docs, labels.where("false"))
    assert np.allclose([r.score for r in quality.score_documents(docs, untrained).collect()], 0.5)
    assert quality.score_documents(empty, model).count() == 0


def test_lines_of_one_text_are_told_apart():
    # Made up for the test: bad texts are shouted, and half of them end in an ordinary sentence.
    texts, labels = [], []
    for i in range(300):
        lines = [prose(10 * i + k, 12).capitalize() + "." for k in range(2 + i % 5)]
        bad = i % 3 == 0
        texts.append("\n".join([*(x.upper().replace(" ", "!! ") if bad else x for x in lines), *[lines[0]] * (i % 2)]).encode())
        labels.append(int(not bad))
    own, _, firsts = quality.line_features(texts)
    weights, moves = quality.fit(own, firsts, np.array(labels))
    good, junk = prose(9001, 12).capitalize() + ".", prose(9002, 12).upper().replace(" ", "!! ")
    own, _, firsts = quality.line_features(["\n".join(x).encode() for x in ([good, good, junk, junk, good], [junk, junk, good], [good], [junk])])
    found, _ = quality.marginals(quality.with_neighbours(own, firsts) @ weights, moves, firsts)
    assert ((found > 0.8) == [1, 1, 0, 0, 1, 0, 0, 1, 1, 0]).all() and ((found < 0.2) == (found <= 0.8)).all()


def test_quality_sample_is_bounded_by_lines(spark, monkeypatch):
    docs = table(spark, [(i, "\n".join(["Some words."] * (5000 if i % 4 == 0 else 10)), None) for i in range(40)])
    seen = []
    monkeypatch.setattr(quality, "fit", lambda features, firsts, labels: seen.append((len(features), len(labels))))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    quality.train(docs, labels, lines=400)
    quality.train(docs, labels)
    assert seen == [(300, 30), (50_300, 40)]


def test_licenses(spark, odd, empty):
    header = licenses.TEMPLATES["GPL-3.0 header"]
    wrapped = "\n# ".join(header[i : i + 60] for i in range(0, len(header), 60))
    docs = table(spark, [(1, prose(1, 50) + "\nReleased under the MIT license\n" + prose(2, 9), None), (2, f"intro\n{wrapped}\nend", None),
                         (3, "Released under the terms of nobody", None), (4, "Licensed under CC BY-NC 4.0.\n\nReleased under the MIT License.", None)])
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {1: ["MIT"], 2: ["GPL-3.0 header"], 3: [], 4: ["CC-BY-NC-4.0", "MIT"]}
    assert licenses.find_licenses(odd).where("size(licenses) > 0").count() == 0
    assert licenses.find_licenses(empty).count() == 0


def test_licenses_inside_lines(spark):
    header = licenses.TEMPLATES["Apache-2.0 header"]
    docs = table(spark, [(1, "Copyright 2020 Jane Doe. Released under the MIT License.", None),
                         (2, f"{prose(1, 400)} {header.replace('writing', 'print')} {prose(2, 400)}\n{prose(3, 9)}", None),
                         (3, "Code: released under the MIT License. Texts: licensed under CC BY-SA 4.0. " * 2, None)])
    found = {r.doc_id: [(x.license, x.first_line, x.last_line) for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {1: [("MIT", 0, 0)], 2: [("Apache-2.0 header", 0, 0)], 3: [("MIT", 0, 0), ("CC-BY-SA-4.0", 0, 0)] * 2}


def test_licenses_of_each_version(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    creative = "This work is licensed under a Creative Commons {} License."
    texts = {gnu.format("General Public", 2): "GPL-2.0 header", gnu.format("General Public", 3): "GPL-3.0 header",
             gnu.format("Lesser General Public", 2.1): "LGPL-2.1 header", gnu.format("Affero General Public", 3): "AGPL-3.0 header",
             creative.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "CC-BY-NC-SA-4.0 notice",
             creative.format("Attribution 3.0 Unported"): "CC-BY-3.0 notice", creative.format("Attribution"): "CC-BY notice",
             "Licensed under the Apache License, Version 9.": "Apache", "Licensed under CC BY-NC.": "CC-BY-NC",
             **{text: name for name, text in licenses.TEMPLATES.items()}}
    docs = table(spark, [(i, f"{prose(i, 20)} {t} {prose(i, 9)}", None) for i, t in enumerate(texts)])
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert found == {i: [name] for i, name in enumerate(texts.values())}
    other = table(spark, [(1, "Licensed under the terms of the club. Released under the bridge. This work is licensed under the law.", None)])
    assert licenses.find_licenses(other).first().licenses == []


def test_sketches(spark, odd, empty):
    whole = prose(4, 6000)
    part = " ".join(whole.split()[1000:1900])
    a, b = (fingerprints.sketch(F.lit(t)) for t in (whole, part + " " + prose(5, 100)))
    near, size, union = spark.range(1).select(
        fingerprints.containment(a, b), F.size(a), fingerprints.merged(a, b) == fingerprints.sketch(F.lit(whole))).first()
    assert 0.8 < near < 1 and abs(size - 6000 / fingerprints.SCALE) < 120 and not union
    found = odd.select("doc_id", fingerprints.fingerprint(fingerprints.sketch("text")).alias("f")).collect()
    prints = {r.doc_id: r.f for r in found}
    assert prints[1] == prints[2] == prints[3] == "" and prints[4] == prints[5] and prints[6] and prints[7] == prints[None]
    assert empty.select(fingerprints.sketch("text")).count() == 0


def test_merged_sketches_are_those_of_all_shingles(spark):
    # Lists of words stand for documents, so that no shingle spans two of them.
    for n, m in ((1, 1), (1, 5), (2, 3), (3, 300)):
        a, b = prose(n, 4 + n).split(), prose(90 + m, 4 + m).split()
        shingles = {" ".join(w[i : i + 5]) for w in (a, b) for i in range(len(w) - 4)}
        both, *each = spark.range(1).select(
            fingerprints.merged(*(fingerprints.sketch(F.lit(" ".join(w))) for w in (a, b))),
            *[fingerprints.sketch(F.lit(s))[0] for s in sorted(shingles)]).first()
        low = sorted(h for h in set(each) if h < fingerprints.LIMIT)
        assert both == (low or [min(each)])


def test_each_row_is_followed_by_the_next(spark, odd, empty):
    taken = {"ahead": lambda text, n_chars: F.concat(F.left(text, F.lit(50)), F.lit("|"), n_chars)}
    found = order.with_following(odd, taken).collect()
    rows = sorted(((r.doc_id is None, r.doc_id or 0, r.text or "") for r in odd.collect()))
    want = [(None if missing else i, text, f"{after[2][:50]}|{len(text)}") for (missing, i, text), after in zip(rows, rows[1:] + rows[:1])]
    assert sorted(((r.id, r.text, r.ahead) for r in found), key=str) == sorted(want, key=str)
    assert order.with_following(empty, taken).count() == 0


def test_sketches_of_short_texts(spark):
    words = prose(6, 3000).split()
    parts = spark.createDataFrame([(" ".join(words[i : i + 12]),) for i in range(0, 3000, 25)], "text string")
    whole = spark.range(1).select(fingerprints.sketch(F.lit(" ".join(words))).alias("whole"))
    found = [r[0] for r in parts.crossJoin(whole).select(fingerprints.containment(fingerprints.sketch("text"), "whole")).collect()]
    assert len(found) == 120 and sum(x == 1 for x in found) >= 116
