"""Matching controls to cases: each case gets a few people of its group who were observed on its day, and nobody is used twice.

The match is made in rounds. All free controls propose to one open case that
they fit, picked by a hash, and a case takes as many proposals as it has room
for. Full cases and used controls leave, and so do controls that fit no open
case, as the open ones only get fewer. It ends when nobody can propose, so no
free control fits a case that has room. Cases of a group stand in the order of
their days, where those that a control fits are neighbours. It finds them by
their positions, and is never paired with all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _fitting_positions(cases: DataFrame, controls: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Cases with their ``position`` by day within a group, and controls with the positions ``low`` to ``high`` that they fit."""
    # On one day, a control's first day comes before the cases, and its last day after them.
    marks = cases.select(*by, F.col("day"), F.lit(1).alias("kind"), F.col("case_id").alias("id")).unionByName(
        controls.select(*by, F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(0).alias("kind")),
                                               F.struct(F.col("last_day").alias("day"), F.lit(2).alias("kind")))).alias("mark"),
                        F.col("control_id").alias("id")).select(*by, "mark.*", "id"))
    in_order = Window.partitionBy(*by).orderBy("day", "kind", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = cut_lineage(marks.withColumn("before", F.count_if(F.col("kind") == 1).over(in_order)))
    placed = counted.where("kind = 1").select(*by, F.col("id").alias("case_id"), F.col("before").alias("position"))
    ranges = counted.where("kind != 1").groupBy(*by, F.col("id").alias("control_id")).agg(
        (F.min("before") + 1).alias("low"), F.max("before").alias("high"))
    return placed, ranges.where("low <= high")


def match_controls(cases: DataFrame, controls: DataFrame, by: Sequence[str], per_case: int = 4) -> DataFrame:
    """``case_id, control_id`` of up to ``per_case`` controls for each case.

    ``cases`` has ``case_id``, ``day`` and the columns ``by``; ``controls`` has ``control_id``, ``first_day``, ``last_day`` and the
    same columns, each id once. A control fits a case of equal ``by`` whose day lies within its own. Rows with a null in any of
    these match nothing. Choices depend on the ids alone, so reruns agree.
    """
    cases = cut_lineage(cases.select("case_id", "day", *by).dropna().withColumn("room", F.lit(per_case)))
    controls = cut_lineage(controls.select("control_id", "first_day", "last_day", *by).dropna().where("first_day <= last_day"))
    matched: list[DataFrame] = []
    while True:
        placed, ranges = _fitting_positions(cases, controls, by)
        draw = F.pmod(F.xxhash64("control_id", F.lit(len(matched))), F.col("high") - F.col("low") + 1)
        proposals = ranges.withColumn("position", F.col("low") + draw).join(placed, [*by, "position"]).join(cases.select("case_id", "room"), "case_id")
        turn = F.row_number().over(Window.partitionBy("case_id").orderBy(F.xxhash64("control_id"), "control_id"))
        taken = cut_lineage(proposals.withColumn("turn", turn).where(F.col("turn") <= per_case).where("turn <= room").select("case_id", "control_id"))
        matched.append(taken)
        if taken.isEmpty():
            return reduce(DataFrame.unionByName, matched)
        used = taken.groupBy("case_id").agg(F.count(F.lit(1)).alias("used"))
        cases = cut_lineage(cases.join(used, "case_id", "left").withColumn("room", F.col("room") - F.coalesce("used", F.lit(0)))
                            .where("room > 0").drop("used"))
        controls = cut_lineage(controls.join(ranges, "control_id", "left_semi").join(taken, "control_id", "left_anti"))
