"""Seeded orders over whole tables: exact positions and running sums without a single-task sort.

A row's draw is a hash of a seed and its key, so reruns agree. Draws are even,
which allows the order to be cut into cells of about ``CELL_ROWS`` rows; a
window covers one cell, and the sums of all earlier cells are added.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

CELL_ROWS = 8192


def draw_cell(draw: Column, rows: int) -> Column:
    """The cell of a 64-bit draw in a table of ``rows`` rows; cells follow the order of ``draw_key``."""
    cells = 1 + rows // CELL_ROWS
    return F.shiftright(F.shiftrightunsigned(draw, 33) * F.lit(cells), 31)


def draw_key(draw: Column) -> Column:
    """Sorts draws as unsigned numbers."""
    return F.shiftrightunsigned(draw, 1)


def running(df: DataFrame, group: str, cell: str, order: list[Column | str], **sums: Column) -> DataFrame:
    """Add, for each named sum, ``<name>`` over all earlier rows of the group and ``<name>_total`` over all its rows.

    Null is a group like any other. ``order`` breaks ties within a cell.
    """
    cells = df.groupBy(F.col(group).alias("_base_group"), F.col(cell).alias("_base_cell")).agg(
        *[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    earlier = Window.partitionBy("_base_group").orderBy("_base_cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = cells.select("_base_group", "_base_cell", *[c for name in sums for c in (
        F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_base"),
        F.sum(f"_{name}").over(Window.partitionBy("_base_group")).alias(f"{name}_total"))])
    within = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.withColumns({name: F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in sums.items()}).join(
        bases, F.col(group).eqNullSafe(F.col("_base_group")) & (F.col(cell) == F.col("_base_cell")))
    return joined.withColumns({name: F.col(name) + F.col(f"_{name}_base") for name in sums}).drop(
        "_base_group", "_base_cell", *[f"_{name}_base" for name in sums])


def with_outputs(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """``columns`` followed by ``added``; an input column that has the name of an output gives way to it."""
    return df.select(*[F.col(f"`{c}`") for c in columns if c not in added], *added)


def with_following(docs: DataFrame, taken: dict[str, Callable[[Column, Column], Column]], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``n_chars`` of each row, with values of the row that follows in ascending order of id.

    Each function of ``taken`` gets the following row's text and the own row's ``n_chars``. The first row follows the last.
    Rows without id come last, rows with one id in an order of their texts, and equal rows follow each other. A null text
    is empty. One row comes out for each that goes in. Only ids and hashes are put in order; the texts are
    shuffled once for both of their parts.
    """
    key = ["_missing", "_id", "_hash"]
    named = docs.select(F.col(id_col).isNull().alias("_missing"), F.coalesce(id_col, F.lit(0).cast(docs.schema[id_col].dataType)).alias("_id"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    rows = named.withColumn("_hash", F.xxhash64("text"))
    placed = cut_lineage(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"), F.max(F.char_length("text")).alias("n_chars"))
                         .repartitionByRange(*key).withColumn("_part", F.spark_partition_id()))
    own = F.struct(*key)
    first = placed.groupBy("_part").agg(F.min(own).alias("first")).withColumn("all", F.lit(0))
    parts = first.select("_part", F.coalesce(F.lead("first").over(Window.partitionBy("all").orderBy("_part")),
                                             F.min("first").over(Window.partitionBy("all"))).alias("_first_after"))
    following = F.lead(own).over(Window.partitionBy("_part").orderBy(*key))
    order = placed.withColumn("_next", following).join(F.broadcast(parts), "_part").select(
        *key, "_copies", "n_chars", F.coalesce("_next", "_first_after").alias("_next"))

    numbered = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*key)))
    ahead = order.select(*[F.col(k).alias(f"{k}_of") for k in key], *[F.col(f"_next.{k}").alias(k) for k in key], "_copies", "n_chars")
    # A test of _copy alone would move below the shuffle of the texts, and the two joins would need one each.
    values = numbered.join(ahead, key).where(F.col("_copy") <= F.sign("_copies")).select(
        *[F.col(f"{k}_of").alias(k) for k in key], "_copies", "n_chars",
        *[take(F.col("text"), F.col("n_chars")).alias(name) for name, take in taken.items()])
    # Of equal rows all but the last are followed by another one.
    last = F.col("_copy") == F.col("_copies")
    return numbered.join(values, key).select(
        F.when(~F.col("_missing"), F.col("_id")).alias("id"), "text", "n_chars",
        *[F.when(last, F.col(name)).otherwise(take(F.col("text"), F.col("n_chars"))).alias(name) for name, take in taken.items()])
