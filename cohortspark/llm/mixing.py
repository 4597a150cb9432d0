"""Mix overlapping sources to target amounts by min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong
to. Each pattern offers its tokens once at no cost, and again at a higher cost
for every further repetition; flow runs from patterns to the quotas of their
sources. Costs lie on the patterns' arcs alone and rise with each repetition,
so serving the repetitions in turn, each with all the flow it can add, is
optimal: augmenting paths reroute what went before but never take it back.

The flow tells how many tokens to take from each pattern. Whole documents are
then selected in a seeded order: all of them as often as the amount allows,
some once more. A document larger than what is still wanted is passed over, and
the selection goes on after it with those that fit. Once none does, the last gap
is closed by the document that comes nearest to it.

The driver holds one number per pattern and source: mixtures name their
sources by hand. Documents whose source has no quota, or without size, are never taken.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, small_table
from .order import draw_cell, draw_key, running, with_outputs


def capped_shares(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most`` times its size, and the excess is shared again by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def route(capacity: Mapping[str, int], members: Mapping[str, list], quotas: Mapping, repeats: int) -> dict[str, int]:
    """Tokens to take from each pattern: a flow that fills the quotas with the least repetition."""
    sent = {(p, s): 0 for p in capacity for s in members[p] if s in quotas}
    patterns_of = {s: [p for p, t in sent if t == s] for s in quotas}
    open_quota = dict(quotas)
    for _ in range(repeats):
        supply = dict(capacity)
        for start in capacity:
            while supply[start]:
                # Breadth-first from the pattern to a source with room, through flow that can be rerouted.
                came, queue, goal = {start: None}, deque([start]), None
                while queue and goal is None:
                    pattern = queue.popleft()
                    for source in (s for s in members[pattern] if s in quotas and ("source", s) not in came):
                        came["source", source] = pattern
                        if open_quota[source]:
                            goal = "source", source
                            break
                        for other in patterns_of[source]:
                            if other not in came and sent[other, source]:
                                came[other] = "source", source
                                queue.append(other)
                if goal is None:
                    break
                path, step = [], goal
                while step:
                    pattern = came[step]
                    path.append((pattern, step[1], came[pattern]))
                    step = came[pattern]
                amount = min([supply[start], open_quota[goal[1]], *(sent[p, back[1]] for p, _, back in path if back)])
                for pattern, source, back in path:
                    sent[pattern, source] += amount
                    if back:
                        sent[pattern, back[1]] -= amount
                supply[start] -= amount
                open_quota[goal[1]] -= amount
    taken = dict.fromkeys(capacity, 0)
    for (pattern, _), amount in sent.items():
        taken[pattern] += amount
    return taken


def fill(placed: DataFrame, wanted: Mapping[str, int]) -> tuple[dict[str, list[tuple[int, int]]], dict[str, int]]:
    """Select documents of each pattern, in the order of ``_before``, that add up to the amount wanted.

    Returns the steps of each pattern and what is left of its amount. From the place ``_before`` of a step on, up to
    the next one, documents no larger than the step's gap are taken. Each step starts at a document that did not fit.
    """
    steps, gaps = {p: [(0, n)] for p, n in wanted.items()}, dict(wanted)
    open_ = {p for p, n in wanted.items() if n}
    while open_:
        start, gap = zip(*[steps[p][-1] for p in open_])
        now = small_table(placed.sparkSession, {"_pattern": list(open_), "_from": start, "_gap": gap}, "_pattern string, _from long, _gap long")
        fitting = placed.join(F.broadcast(now), "_pattern").where("_before >= _from and _size <= _gap")
        summed = running(fitting, "_pattern", "_cell", ["_before"], _sum=F.col("_size"))
        ends = summed.groupBy("_pattern").agg(
            F.min(F.when(F.col("_sum") + F.col("_size") > F.col("_gap"), F.struct("_before", "_sum"))).alias("stop"),
            F.sum("_size").alias("all")).collect()
        open_ = set()
        for pattern, stop, all_ in ends:
            gaps[pattern] -= stop["_sum"] if stop else all_
            if stop:
                steps[pattern].append((stop["_before"], gaps[pattern]))
                if gaps[pattern]:
                    open_.add(pattern)
    return steps, gaps


def mix(docs: DataFrame, size: Column, sources: Column, quotas: Mapping, repeats: int = 3, seed: int = 0,
        id_col: str = "doc_id") -> DataFrame:
    """Add ``copies``, how often the mixture takes each document, from 0 to ``repeats``.

    ``size``: a document's tokens (null: 0). ``sources``: an array of the sources that hold it. ``quotas``: tokens
    wanted from each source; None stands for a null source.
    """
    spark, rows = docs.sparkSession, docs.count()
    drawn = docs.withColumns({"_size": F.coalesce(size.cast("long"), F.lit(0)), "_draw": F.xxhash64(F.lit(seed), F.col(id_col)),
                              "_members": F.sort_array(F.array_distinct(F.coalesce(sources, F.array())))})
    drawn = drawn.withColumns({"_pattern": F.to_json("_members"), "_cell": draw_cell(F.col("_draw"), rows)})
    found = drawn.groupBy("_pattern", "_members").agg(F.sum("_size").alias("size")).collect()
    capacity = {r["_pattern"]: r["size"] for r in found}
    wanted = {source: round(quota) for source, quota in quotas.items()}
    taken = route(capacity, {r["_pattern"]: r["_members"] for r in found}, wanted, repeats)
    amounts = {p: divmod(taken[p], n) if n else (0, 0) for p, n in capacity.items()}

    placed = running(drawn, "_pattern", "_cell", [draw_key(F.col("_draw")), F.col(id_col), F.col("_size")], _before=F.col("_size"))
    sizes = cut_lineage(placed.where("_size > 0").select("_pattern", "_cell", "_before", "_size"))
    steps, gaps = fill(sizes, {p: extra for p, (_, extra) in amounts.items()})
    plan = small_table(
        spark, {"_pattern": list(amounts), "_all": [all_ for all_, _ in amounts.values()],
                "_steps": [[{"start": start, "gap": gap} for start, gap in steps[p]] for p in amounts], "_gap": [gaps[p] for p in amounts]},
        "_pattern string, _all long, _steps array<struct<start: long, gap: long>>, _gap long")
    fits = (F.col("_size") > 0) & (F.col("_size") <= F.array_min(F.transform(
        F.filter("_steps", lambda x: x["start"] <= F.col("_before")), lambda x: x["gap"])))
    miss = F.abs(F.col("_size") - F.col("_gap"))
    closing = {r["_pattern"]: r["before"] for r in sizes.join(F.broadcast(plan), "_pattern").where(~fits & (miss < F.col("_gap")))
               .groupBy("_pattern").agg(F.min_by("_before", F.struct(miss, F.col("_before"))).alias("before")).collect()}
    last = small_table(spark, {"_pattern": list(capacity), "_closing": [closing.get(p) for p in capacity]}, "_pattern string, _closing long")
    chosen = fits | (F.col("_before") == F.col("_closing"))
    mixed = placed.join(F.broadcast(plan), "_pattern").join(F.broadcast(last), "_pattern").withColumn(
        "copies", (F.when(F.col("_size") > 0, F.col("_all") + F.when(chosen, 1).otherwise(0)).otherwise(0)).cast("int"))
    return with_outputs(mixed, docs.columns, "copies")
