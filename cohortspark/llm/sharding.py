"""Deal documents into shards that each match the mixture of sources.

Rows are ranked within their source in a seeded order. A row's fractional
rank, (rank + 1/2) / rows of its source, spreads every source evenly over
0 to 1, so the order by fractional rank interleaves the sources in proportion
everywhere. Cutting that order into equal runs gives shards whose row counts
differ by one at most, and in which each source has its share.

Null is a source like any other. Repeated rows are ranked one after another.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .order import CELL_ROWS, draw_cell, draw_key, running, with_outputs


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0,
                       id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the place in the shard without gaps from 0."""
    rows = docs.count()
    one = F.lit(1)
    drawn = docs.withColumns({"_draw": F.xxhash64(F.lit(seed), F.col(id_col)), "_source": F.col(source_col)}).withColumn(
        "_draw_cell", draw_cell(F.col("_draw"), rows))
    ranked = running(drawn, "_source", "_draw_cell", [draw_key(F.col("_draw")), F.col(id_col)], _rank=one)
    spread = ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_rank_total")).withColumns({
        "_part_cell": F.floor(F.col("_part") * (1 + rows // CELL_ROWS)), "_all": F.lit(0)})
    placed = running(spread, "_all", "_part_cell", ["_part", "_source", "_rank"], _place=one)
    dealt = placed.withColumn("shard", F.expr(f"cast((_place * {shards}) div {max(rows, 1)} as int)")).withColumn(
        "slot", F.col("_place") - F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}"))
    return with_outputs(dealt, docs.columns, "shard", "slot")
