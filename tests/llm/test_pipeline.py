"""The stages from raw documents to training sequences on small made-up rows, and the corpus jobs against plain Python."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from cohortspark.llm import jobs, mixing
from cohortspark.llm.tokens import Encoder
from cohortspark.session import BATCH_BYTES, bound_batches

from ..conftest import sf_dir
from .test_corpus import ids_of, prose

#: The names of the last columns are those of columns that the stages make themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, copies string, copy string, n_removed int, id int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), f"s{i}", "c", "d", 5, 6) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    long_ = prose(1, 20_000)
    return documents(spark, [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, long_, "b"), (5, long_, None), (6, "One.", "b"),
                             (6, "One.", "b"), (None, prose(2, 90), "a"), (None, prose(2, 90), "a"), (7, prose(2, 90), "a")])


@pytest.fixture(scope="module")
def labelled(spark, scratch_dir):
    """A folder with labels for documents 1,000 to 1,299; every third, which is shouted, is bad."""
    folder = os.path.join(scratch_dir, "labelled")
    texts = [(i, prose(i, 40).capitalize() + ".") for i in range(1000, 1300)]
    docs = documents(spark, [(i, t if i % 3 else t.upper().replace(" ", "!! "), "a") for i, t in texts])
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality")).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_bad_documents_go(spark, labelled):
    docs = jobs.read(spark, labelled, "documents")
    kept = pipeline.good_documents(spark, docs, labelled)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.where("doc_id % 3 != 0").collect()))


def test_one_of_each_group_stays(spark, odd):
    kept = pipeline.distinct_documents(spark, odd, "").collect()
    assert Counter(r.doc_id for r in kept) == Counter([1, 2, 3, 4, 6, None, None, 7])
    assert all(r.score == f"s{r.doc_id}" for r in kept)


def test_shared_passages_go(spark):
    shared = prose(50, 60)
    docs = documents(spark, [(1, f"{prose(51, 30)} {shared} {prose(52, 30)}", "a"), (2, f"é {shared} é", None), (3, prose(53, 200), "a"),
                             (4, None, "a"), (5, shared, "b"), (6, "\ufffd", "a")])
    found = {r.doc_id: r for r in pipeline.fresh_passages(spark, docs, "").collect()}
    assert set(found) == {1, 2, 3, 4, 6}  # Of the fifth nothing is left.
    assert found[1].text == f"{prose(51, 30)}{prose(52, 30)}" or shared[10:-10] not in found[1].text
    assert found[1].text.startswith(prose(51, 30)) and found[1].text.endswith(prose(52, 30))
    assert shared[10:-10] not in found[2].text and found[3].text == prose(53, 200) and found[4].text is None and found[6].text == "\ufffd"
    assert all(r.n_chars == len(r.text) for r in found.values() if r.text) and all(r.n_removed == 5 for r in found.values())


def test_small_sources_are_repeated(spark, odd):
    docs = documents(spark, [(i, prose(i, 50), "large" if i % 20 else None) for i in range(1000)])
    copies = Counter(r.doc_id for r in pipeline.mixed_sources(spark, docs, "").select("doc_id").collect())
    assert set(copies) == set(range(1000)) and max(copies.values()) <= 3
    assert all(copies[i] == 1 for i in range(1000) if i % 20)
    # 2,500 words against 47,500: the small source gets (47,500 / 2,500) ** 0.1 of its size, 67 documents for 50.
    assert abs(sum(copies[i] for i in range(0, 1000, 20)) - 50 * 19**0.1) <= 1
    assert {r.doc_id for r in pipeline.mixed_sources(spark, odd, "").collect()} == {4, 5, 6, 7, None}


def test_small_tables_start_no_python(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "if(id % 10 = 0, 'small', 'large') as source")
    mixed = mixing.mix(docs, F.lit(5), F.array("source"), {"small": 70, "large": 450})
    assert mixed.agg(F.sum("copies")).first()[0] == 104
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_python_tasks_get_few_bytes_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    session = spark.newSession()
    texts = session.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 2000).alias("text"))
    pipeline.training_sequences(session, texts, "")
    found = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 6000 and max(found) * 2000 <= BATCH_BYTES
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000000")
    bound_batches(own)
    assert own.conf.get("spark.sql.execution.arrow.maxBytesPerBatch").startswith("1000000")


def test_a_small_store_of_stems_gives_the_same_ids():
    encode = Encoder(jobs.tokenizer_file(), kept_stems=60)
    texts = [prose(i, 40) for i in range(50)]
    assert [np.frombuffer(encode.encode([t])[0], "<u4").tolist() for t in texts] == [ids[:-1] for ids in ids_of(texts, 0)]
    assert len(encode.stems) <= 60


def test_stages_keep_an_empty_table_empty(spark, odd, labelled):
    for _, stage in pipeline.STAGES:
        left = stage(spark, odd.where("false"), labelled)
        assert left.count() == 0 and (stage is pipeline.training_sequences or left.columns == odd.columns)


def test_all_stages(spark, labelled):
    packed = pipeline.run(spark, labelled).collect()
    texts = {r.doc_id: r.text for r in jobs.read(spark, labelled, "documents").collect() if r.doc_id % 3}
    assert {r.doc_id for r in packed} == set(texts)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == ids_of([texts[r.doc_id]], 0)[0] for r in packed)


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in jobs.read(spark, sf_dir("sf0.001"), "documents").collect()}


def test_token_file_job(spark, texts):
    start, want = 0, []
    for doc_id, ids in zip(sorted(texts), ids_of([texts[i] for i in sorted(texts)], 1)):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = jobs.token_file_index(spark, sf_dir("sf0.001")).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == want


def test_packing_job(spark, texts):
    found = jobs.packed_documents(spark, sf_dir("sf0.001")).collect()
    want = [(i, at // 2048, at, len(ids[at : at + 2048]), zlib.crc32(np.array(ids[at : at + 2048], "<u4").tobytes()))
            for i, ids in zip(texts, ids_of(texts.values(), 0)) for at in range(0, len(ids), 2048)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    least = -(-sum(r.length for r in found) // 2048)
    assert least <= len(sequences) <= 1.05 * least + 1


def test_sharding_job(spark, texts):
    found = jobs.sharded_documents(spark, sf_dir("sf0.001")).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mixture_job(spark, texts):
    found = jobs.mixed_documents(spark, sf_dir("sf0.001")).collect()
    assert {r.doc_id: r.size for r in found} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in found)
    taken, target, sizes = Counter(), {}, Counter()
    for r in found:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        target[r.source] = r.target
    assert all(r.source_size == sizes[r.source] for r in found)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    largest = max(r.size for r in found)
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in target)


def test_repeated_passages_job(spark, texts):
    data, seen = {i: t.encode() for i, t in texts.items()}, Counter()
    for text in data.values():
        seen.update(hash(text[at : at + 400]) for at in range(len(text) - 399))
    want = []
    for doc_id, text in data.items():
        gone = np.zeros(len(text) + 1, int)
        for at in range(len(text) - 399):
            if seen[hash(text[at : at + 400])] > 1:
                gone[at] += 1
                gone[at + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        rest = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
    found = jobs.documents_without_repeats(spark, sf_dir("sf0.001")).drop("text").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_quality_job(spark, texts):
    found = {r.doc_id: r for r in jobs.scored_documents(spark, sf_dir("sf0.001")).collect()}
    labels = {r.doc_id: r.quality for r in jobs.read(spark, sf_dir("sf0.001"), "labels").collect()}
    assert set(found) == set(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for i, r in found.items())
    held = [i for i, r in found.items() if r.held_out and labels.get(i) in (0, 1)]
    assert np.mean([found[i].predicted == labels[i] for i in held]) >= 0.95
