"""Mine hard negatives: for an anchor and each of its nearest rows of the same label, the rows of other labels that score almost as high.

Scores are inner products of vectors whose components are scaled to integers,
so they are exact. Anchors are a stated set of rows; each is compared with all
rows. Blocks of anchors meet shares of the rows in tasks of their own, and a
task streams its rows past its anchors in chunks:

* Every window (an anchor's positives, or the negatives of one positive) asks
  for the best few scores within its limits. Chunks are scored down to the last
  score that a window holds, or to its lower limit while it is not full.
* The inverted index of a chunk leaves out the first dimensions of its rows as
  long as the norms there cannot lift a score to any threshold by themselves.
* Scores accumulate over the index, the heaviest dimensions first. A row goes as
  soon as its partial scores and the remaining norms stay below all thresholds.
  What is left is scored in full.
* A chunk is scored once. If many of its pairs reach their thresholds, these
  start near the upper limit and are lowered over the scores at hand, until the
  windows are full or the lower limit is reached.

Tasks return the best of each window, and these are merged.

Rows without id or label, and those whose vector is null, empty or holds a
null, infinite or undefined component, take no part. Vectors of different
lengths are not compared. Rows with the id of an anchor are the anchor itself.
Higher scores come first, and smaller ids among equal ones. Scaled components
beyond ``LARGEST`` count as that number, which keeps sums exact. An anchor
without any other row of its label has no rows in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

LARGEST = 1 << 20
BLOCK_ANCHORS = 4096
#: Tasks that share the rows of a small table, for each block of anchors.
SHARES = 32
#: Rows that a share of a small table holds for each anchor, at least.
ROWS_PER_ANCHOR = 16
#: Rows that a share holds at most, about; larger tables have more shares.
SHARE_ROWS = 32768
CHUNK_ROWS = 1024
#: Pairs merged into their windows at once.
MERGED_PAIRS = 65536
#: Dimensions accumulated between two rounds of pruning.
STEP_DIMENSIONS = 32
#: Thresholds, as parts of the way from a window's upper to its lower limit.
DEPTHS = (0.25, 0.375, 0.5, 1.0)


def prefix_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of the first 0, 1, 2, ... components of each row."""
    return np.sqrt(np.pad(np.cumsum(vectors**2, axis=1), ((0, 0), (1, 0))))


class Windows:
    """A block of anchors with the windows they are to fill, and the best scores found so far."""

    def __init__(self, ids: np.ndarray, labels: pa.Array, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, size: int):
        # Light dimensions come first, so that the index can leave out many of them.
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        self.ids, self.vectors = ids, vectors[:, self.order]
        self.norms = prefix_norms(self.vectors)
        self.known = pc.unique(labels)
        self.labels = pc.index_in(labels, self.known).to_numpy()
        self.low, self.high, self.same, self.size = low, high, same, size
        self.best = np.full((*low.shape, size), -np.inf)
        self.found = np.full((*low.shape, size), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: pa.Array, vectors: np.ndarray) -> None:
        """Let a chunk of rows into the windows."""
        labels = pc.fill_null(pc.index_in(labels, self.known), -1).to_numpy(zero_copy_only=False)
        if self.same:
            known = labels >= 0
            ids, labels, vectors = ids[known], labels[known], vectors[known]
            if not len(ids):
                return
        rows = vectors[:, self.order]
        norms = prefix_norms(rows)
        reach = np.ceil(self.norms[:, -1] * norms[:, -1].max())[:, None] + 1
        high = np.minimum(self.high, reach)
        low = np.maximum(self.low, -reach)
        active = (low <= high).any(axis=1)
        if self.same:
            active &= np.isin(self.labels, labels)
        active = np.flatnonzero(active)
        for start in range(0, len(active), BLOCK_ANCHORS):
            some = active[start : start + BLOCK_ANCHORS]
            least = self._wanted(some, low, high, 1.0)
            live, above = self._reaching(some, least, rows, norms)
            # Few pairs are merged at once; of many, the highest come first and raise the thresholds for the others.
            many = np.count_nonzero(above >= 0) > self.best[some].size
            for depth in DEPTHS if many else DEPTHS[-1:]:
                wanted = self._wanted(some, low, high, depth)
                pairs = np.flatnonzero(above >= (wanted - least)[:, None])
                for begin in range(0, len(pairs), MERGED_PAIRS):
                    a, r = np.divmod(pairs[begin : begin + MERGED_PAIRS], len(live))
                    score = above[a, r] + least[a]
                    above[a, r] = -np.inf
                    anchor, row = some[a], live[r]
                    fits = ((self.labels[anchor] == labels[row]) == self.same) & (self.ids[anchor] != ids[row])
                    self._fill(anchor[fits], ids[row[fits]], score[fits])

    def _wanted(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, depth: float) -> np.ndarray:
        """The least score that a window of each anchor asks for at this depth."""
        low, high = low[anchors], high[anchors]
        # Unfilled windows hold minus infinity; an anchor's least demanding window decides.
        floor = np.maximum(low, self.best[anchors, :, -1])
        return np.where(low <= high, np.maximum(floor, np.floor(high - depth * (high - low))), np.inf).min(axis=1)

    def _reaching(self, anchors: np.ndarray, wanted: np.ndarray, rows: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that may score what an anchor wants, and by how much each anchor's scores with them exceed that."""
        vectors, own = self.vectors[anchors], self.norms[anchors]
        most = own.max(axis=0) * (1 + 1e-12)
        live = np.flatnonzero(most[-1] * norms[:, -1] + 1e-3 >= wanted.min())
        # The first dimensions stay out of the index while no pair can reach its threshold through them alone.
        first = 0
        if len(live) and (wanted > 0).all():
            first = int((norms[live].max(axis=0) * (own / wanted[:, None]).max(axis=0) < 1).sum()) - 1
        above = np.repeat(-wanted[:, None], len(live), axis=1)
        steps = sorted({*range(rows.shape[1], first, -STEP_DIMENSIONS), first, 0}, reverse=True)
        for end, start in zip(steps, steps[1:]):
            above += vectors[:, start:end] @ rows[live, start:end].T
            if start:
                # What a row may still gain: its dimensions before here.
                some = above.max(axis=0) + most[start] * norms[live, start] + 1e-3 >= 0
                if not some.all():
                    live, above = live[some], above[:, some]
        return live, above

    def _fill(self, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merge scores into the windows that they fit."""
        best, found = self.best.reshape(-1, self.size), self.found.reshape(-1, self.size)
        fits = (score[:, None] >= np.maximum(self.low, self.best[:, :, -1])[anchor]) & (score[:, None] <= self.high[anchor])
        pair, window = np.nonzero(fits)
        owner = anchor[pair] * self.low.shape[1] + window
        touched = np.unique(owner)
        owner = np.concatenate([np.repeat(touched, self.size), owner])
        values = np.concatenate([best[touched].ravel(), score[pair]])
        names = np.concatenate([found[touched].ravel(), ids[pair]])
        order = np.lexsort((names, -values, owner))
        owner, values, names = owner[order], values[order], names[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        top = place < self.size
        best[owner[top], place[top]] = values[top]
        found[owner[top], place[top]] = names[top]


def share_count(rows: int, anchors: int) -> int:
    """Into how many shares to deal the rows that a block of anchors meets.

    Every share gets a copy of the anchors and returns the best rows of all their windows, so shares with few rows cost more
    for the anchors than for the rows.
    """
    return max(1, -(-rows // SHARE_ROWS), min(SHARES, rows // (ROWS_PER_ANCHOR * max(1, anchors))))


def best_in_windows(rows: DataFrame, total: int, anchors: DataFrame, same: bool, size: int, least: int, most: int, scale: int) -> DataFrame:
    """``anchor_id``, ``window``, ``id`` and ``score`` of the best ``size`` rows in each window of ``anchors``.

    ``rows``, about ``total`` of them, has ``id``, ``label`` and ``vector``; ``anchors`` also has ``windows``, a list of ``key`` and ``score``. A window
    takes scores from ``least`` to ``most`` percent of its own; one without a score takes all.
    """
    asking = anchors.count()
    blocks = max(1, -(-asking // BLOCK_ANCHORS))
    shares = share_count(total, -(-asking // blocks))
    windows = anchors.schema["windows"].dataType.simpleString()
    own = {"_length": F.size("vector"), "_block": F.pmod(F.xxhash64("id"), F.lit(blocks)),
           "_share": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shares))}
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shares, blocks)]
    # Anchors go to all shares, rows to all blocks.
    sides = anchors.withColumns(own).withColumn("_share", every[0]).withColumn("_side", F.lit(0)).unionByName(
        rows.withColumns(own).withColumn("_block", every[1]).withColumns({"_side": F.lit(1), "windows": F.lit(None).cast(windows)}))

    def opened(parts: list[pa.RecordBatch]) -> tuple[Windows, list[list[int]]]:
        table = pa.Table.from_batches(parts).combine_chunks()
        asked = table.column("windows").to_pylist()
        wide = max(map(len, asked))
        low, high = np.full((len(asked), wide), np.inf), np.full((len(asked), wide), -np.inf)
        for number, own in enumerate(asked):
            for k, window in enumerate(own):
                score = window["score"]
                low[number, k], high[number, k] = (-np.inf, np.inf) if score is None else (-(-least * score // 100), most * score // 100)
        return Windows(table.column("id").to_numpy(), table.column("label").combine_chunks(), integers(table.column("vector").combine_chunks()),
                       low, high, same, size), [[w["key"] for w in own] for own in asked]

    def integers(column: pa.Array) -> np.ndarray:
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
        return np.clip(np.floor(values * scale), -LARGEST, LARGEST)

    def closed(state: Windows, keys: list[list[int]]) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(state.best > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(state.ids[anchor]), pa.array([keys[a][w] for a, w in zip(anchor, window)], pa.int64()),
             pa.array(state.found[anchor, window, place]), pa.array(state.best[anchor, window, place].astype(np.int64))],
            ["anchor_id", "window", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's anchors come first, then its rows."""
        task, waiting, state, keys = None, [], None, []
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy() for c in ("_length", "_block", "_share", "_side")])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if task != tuple(marks[:3, start]):
                    if state:
                        yield closed(state, keys)
                    task, waiting, state = tuple(marks[:3, start]), [], None
                part = batch.slice(start, end - start)
                if marks[3, start] == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    (state, keys), waiting = opened(waiting), []
                for at in range(0, part.num_rows if state else 0, CHUNK_ROWS):
                    some = part.slice(at, CHUNK_ROWS)
                    state.add(some.column("id").to_numpy(), some.column("label"), integers(some.column("vector")))
        if state:
            yield closed(state, keys)

    task = (F.col("_block") * shares + F.col("_share")).cast("int")
    dealt = sides.repartitionById(blocks * shares, task).sortWithinPartitions("_length", "_block", "_share", "_side", "id")
    found = dealt.mapInArrow(run, "anchor_id long, window long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows of which ``anchor`` is true. A negative's score is from ``least`` to ``most`` percent of the positive's.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0)
    usable = rows.where(F.coalesce(sound, F.lit(False)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")]
    # One row for each anchor, should its id be repeated.
    anchors = cut_lineage(usable.where(anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"))
    usable = usable.select(*columns)
    no_limits = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(None).cast("long").alias("score")))
    total = rows.count()
    near = cut_lineage(best_in_windows(usable, total, anchors.withColumn("windows", no_limits), True, positives, 0, 0, scale))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("id").alias("key"), "score")).alias("windows"))
    found = best_in_windows(usable, total, cut_lineage(anchors.join(windows, "id")), False, negatives, least, most, scale)
    scores = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.select("anchor_id", F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
