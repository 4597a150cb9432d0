"""From raw documents to packed training sequences, as stages that each read what the one before has written.

A stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``. ``run`` writes every stage's result
as Parquet below the session's shared checkpoint folder, so a failure costs
one stage, and no stage repeats the work of an earlier one.

Every stage takes any rows. Documents whose text is null, empty or blank score
0, so the first stage rejects them; later stages keep them up to the mixture,
which takes only documents with words, and packing gives them their end id.
Of rows that repeat an id and a text one stays. Rows without id are never
taken for copies. Further columns stay as they are, whatever their names. An
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import jobs, minhash, mixing, packing, passages, quality
from cohortspark.session import bound_batches, work_dir

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3
#: Bytes from which a repeated passage is removed: fifty words of ordinary length take more.
LEAST_PASSAGE = 200
#: A source of n words weighs n to this power, which lifts small sources.
SMOOTHING = 0.9
#: The columns that stages read or write.
OWN_COLUMNS = ("doc_id", "text", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage return the columns it is given; while it works, no other column can clash with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        bound_batches(spark)
        names = [c if c in OWN_COLUMNS else f"_column{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)

    return run_stage


@keeps_columns
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines read like those labelled good."""
    model = quality.train(docs, jobs.read(spark, sf_dir, "labels"))
    return quality.score_documents(docs, model).where(F.col("score") >= LEAST_QUALITY)


@keeps_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.deduplicate(docs)


@keeps_columns
def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages they share; those of which nothing is left go."""
    cut = passages.remove_repeated_passages(docs, least=LEAST_PASSAGE)
    # A cut may fall inside a character; what remains of it goes too.
    rest = F.when(F.col("n_removed") > 0, F.translate(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "�", "")).otherwise(F.col("text"))
    left = cut.withColumn("text", rest).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


@keeps_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Small sources repeated towards smoothed weights; every document with words stays at least once."""
    size = jobs.word_count("text")
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum(size).alias("size")).collect() if r["size"]}
    unit = max((n / n**SMOOTHING for n in sizes.values()), default=0)
    quotas = {s: max(n, min(3 * n, unit * n**SMOOTHING)) for s, n in sizes.items()}
    mixed = mixing.mix(docs, size, F.array("source"), quotas)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2,048."""
    bound_batches(spark)
    return packing.pack_documents(docs, jobs.tokenizer_file(), end_id=0)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", fresh_passages),
    ("source mixture", mixed_sources),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
