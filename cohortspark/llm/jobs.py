"""Corpus jobs ``(spark, folder) -> DataFrame`` over the tables ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir
from . import embeddings, licenses, minhash, mixing, packing, passages, quality, sharding, token_files, vector_codes, web_text

#: One word: neither a space nor tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and index what the files hold: per document its start, length and checksum."""
    out = work_dir(spark, "token_files", fresh=True)
    token_files.write_token_files(read(spark, folder, "documents"), out, tokenizer_file(), end_id=1)
    return token_files.read_token_files(spark, out, with_ids=False)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents, ended by id 0, into sequences of up to 2,048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_file(), end_id=0, with_ids=False)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleaved_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_targets(sized: DataFrame, most: int = 3) -> dict[str | None, tuple[int, float]]:
    """Size and target of each source: weights 1, 2, 3 repeat in code-point order, null last; together as large as the corpus."""
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.capped_shares([sizes[s] for s in names], [1 + i % 3 for i in range(len(names))], sum(sizes.values()), most)
    return {s: (sizes[s], t) for s, t in zip(names, targets)}


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Take documents, whole and up to three times, so that each source gives its target number of words."""
    sized = cut_lineage(read(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size")))
    targets = source_targets(sized)
    mixed = mixing.mix(sized, F.col("size"), F.array("source"), {s: t for s, (_, t) in targets.items()})
    rows = spark.createDataFrame([(s, *x) for s, x in targets.items()], "name string, source_size long, target double")
    return mixed.join(F.broadcast(rows), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of 3-word shingles overlap by at least 85 percent."""
    found = minhash.near_duplicates(read(spark, folder, "documents"), words=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.98."""
    return embeddings.near_duplicate_vectors(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages of 400 bytes or more that occur elsewhere too."""
    cut = passages.remove_repeated_passages(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its lines; a fifth of the documents, by a checksum of their id, is never learned from."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    return quality.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    found = licenses.find_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = web_text.extract_text(read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as 16 codes of 64 entries each, with the errors this leaves, by row and by label."""
    return vector_codes.compress(read(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id").select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
