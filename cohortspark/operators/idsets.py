"""Membership in large sets of integer ids, by exact bitmaps that are small enough to broadcast.

Rows are often kept because their id is one of millions, such as all concepts
of a vocabulary. Broadcasting the ids themselves would take hundreds of
megabytes, and joining by shuffle would put a common id's rows into one task.
A bitmap needs one bit for each id of the range it covers: 4 KB for 32,768
ids. Ten million concepts fit into a few megabytes, and rows are tested where
they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bitmaps that are broadcast: 64 MB, enough for half a billion successive ids.
MAX_BITMAPS = 16_384


def id_bitmaps(ids: DataFrame, id_col: str) -> DataFrame:
    """``(__bucket, __words)``: the ids that occur, as 512 words of 64 bits for each range of ids."""
    bitmaps = ids.where(F.col(id_col).isNotNull()).groupBy(F.bitmap_bucket_number(id_col).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("__bitmap"))
    word = "cast(conv(hex(substring(__bitmap, 8 * i + 1, 8)), 16, -10) as bigint)"
    return bitmaps.select("__bucket", F.expr(f"transform(sequence(0, 511), i -> {word})").alias("__words"))


def rows_with_ids(df: DataFrame, key: str, ids: DataFrame, id_col: str, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``ids[id_col]``; a null key never does.

    Ids that are spread too thinly for ``max_bitmaps`` bitmaps are joined by shuffle instead, where adaptive
    execution splits the rows of a common id.
    """
    bitmaps = id_bitmaps(ids, id_col)
    if bitmaps.select("__bucket").limit(max_bitmaps + 1).count() > max_bitmaps:
        known = ids.select(F.col(id_col).alias("__id"))
        return df.join(known, F.col(key) == F.col("__id"), "left_semi")
    place = F.bitmap_bit_position(key)
    # Words hold their first byte in the highest bits.
    bit = (56 - F.expr(f"bitmap_bit_position(`{key}`) % 64 div 8 * 8") + place % 8).cast("int")
    found = F.getbit(F.get("__words", F.shiftright(place, 6).cast("int")), bit) == 1
    return df.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(key) == F.col("__bucket")) & found, "left_semi")
