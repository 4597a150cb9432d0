"""Write a corpus as flat files of token ids and read it back through memory maps.

Documents are dealt out by ranges of their id, so that file after file holds
them in ascending order. A file ``<name>.ids`` is nothing but unsigned
integers; ``<name>.offsets`` holds 64-bit offsets, one for each document and a
last one for the end, and ``<name>.docs`` the 64-bit document ids. Offsets
count from the start of their own file: a file's base, the ids in all files
before it, is the prefix sum over the small ``manifest`` table, so no file
waits for another.

A task writes files under a name of its own. The manifest is committed by
Spark's writer and lists one finished attempt for each partition, so files of
lost or repeated attempts are never read.

Null texts count as empty; a document always has its end id. A null document
id is kept as the smallest 64-bit number and sorts first. An empty table gives
an empty manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import bounded
from .tokens import SLICE_BYTES, encoder

NULL_ID = np.iinfo(np.int64).min
MANIFEST = "part int, name string, width int, n_docs long, n_tokens long"
#: Documents that one task reads back at a time.
READ_DOCS = 4096


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids below ``folder`` in ascending id order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.asarray([end_id], "<u4").tobytes()
        files, root = pafs.FileSystem.from_uri(folder)
        name, out, lengths, ids = uuid.uuid4().hex, None, [], []
        for batch in bounded(batches, "text", SLICE_BYTES):
            if out is None:
                out = files.open_output_stream(f"{root}/{name}.ids")
            texts = [x + end for x in encode.encode(batch.column("text").to_pylist())]
            out.write(np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes())
            lengths.append(np.asarray([len(x) // 4 for x in texts], np.int64))
            ids.append(batch.column("id").fill_null(NULL_ID).to_numpy().astype("<i8"))
        if out is None:
            return
        out.close()
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype("<i8")
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(ids))):
            with files.open_output_stream(f"{root}/{name}.{kind}") as side:
                side.write(values.tobytes())
        row = {"part": TaskContext.get().partitionId(), "name": name, "width": width,
               "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()),
            ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    files, root = pafs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file with its ``base``: the number of ids in all files before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _open(files: pafs.FileSystem, path: str) -> pa.NativeFile:
    """Memory-mapped where the folder is mounted; else read by ranges."""
    return pa.memory_map(path) if isinstance(files, pafs.LocalFileSystem) else files.open_input_file(path)


def _values(file: pa.NativeFile, start: int, end: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    file.seek(start * size)
    return np.frombuffer(file.read_buffer((end - start) * size), kind)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents as the files hold them: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of its ids as 32-bit integers) and, if asked for, ``ids`` themselves."""
    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, docs = (_open(files, f"{root}/{entry['name']}.{x}") for x in ("ids", "offsets", "docs"))
            for first in range(0, entry["n_docs"], READ_DOCS):
                last = min(first + READ_DOCS, entry["n_docs"])
                bounds = _values(offsets, first, last + 1, "<i8")
                own = [_values(tokens, a, b, f"<u{entry['width']}") for a, b in zip(bounds, bounds[1:])]
                doc_id = _values(docs, first, last, "<i8")
                columns = [pa.array(doc_id, mask=doc_id == NULL_ID), pa.array(bounds[:-1] + entry["base"]),
                           pa.array(np.diff(bounds)),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return manifest(spark, folder).repartition("name").mapInArrow(read, kind)
