"""Hard negatives: rows of another label that an anchor finds almost as near as rows of its own.

For each anchor the nearest rows of its label are its positives, and for each
positive the negatives are the nearest rows of other labels whose score lies in a
window below the positive's. Nearness is the inner product of vectors scaled to
integers, so results are exact and repeatable.

Both searches ask the same question: the best rows within a score window. The
vectors lie range-partitioned by their first coordinate, and every task packs its
stretch into R-trees by sorting and slicing on the widest coordinates. A box of the
tree bounds each coordinate, hence the inner product with an anchor from below and
above. A queue opens the most promising box first; boxes outside every window, or
strictly below the worst row kept, are never opened.

Anchors are asked in blocks of bounded size. A first look at a small share of the
rows raises the lower ends of the windows, so each task sends only rows that can
still be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import is_finite_vector, matrix, one_row_each

SCALE = 256
LARGEST = 1 << 28  # scaled components beyond this could not be multiplied as whole numbers
LEAF, FAN = 64, 16  # rows of a leaf box, boxes of an inner one
SLICED = 3  # coordinates by which rows are packed
BLOCK_ANCHORS, BLOCK_BYTES = 1 << 14, 64 << 20  # asked at a time, at most
FIRST_LOOK = 32  # one row in so many is looked at first
TILE_ROWS = 200_000
_ALL = 1 << 62


class BoxTree:
    """Rows packed into boxes of boxes: lows[0] and highs[0] bound the leaves, later ones the levels above."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:SLICED]
        order = np.concatenate(_slices(vectors, np.arange(len(ids)), widest.tolist()))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        self.lows, self.highs = [np.minimum.reduceat(self.vectors, starts)], [np.maximum.reduceat(self.vectors, starts)]
        while len(self.lows[-1]) > FAN:
            starts = np.arange(0, len(self.lows[-1]), FAN)
            self.lows.append(np.minimum.reduceat(self.lows[-1], starts))
            self.highs.append(np.maximum.reduceat(self.highs[-1], starts))

    def boxes(self, level: int, part: slice, anchor: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(minus the highest possible score, level, number, lowest possible score) of some boxes."""
        up, down = anchor
        low, high = self.lows[level][part], self.highs[level][part]
        most, least = high @ up + low @ down, low @ up + high @ down
        return zip((-most).tolist(), [level] * len(low), range(part.start, part.start + len(low)), least.tolist())

    def search(self, asked: Question) -> None:
        """Adds this tree's rows to the best ones of each window."""
        anchor = np.maximum(asked.vector, 0), np.minimum(asked.vector, 0)
        queue = list(self.boxes(len(self.lows) - 1, slice(0, len(self.lows[-1])), anchor))
        heapify(queue)
        while queue:
            most, level, number, least = heappop(queue)
            if -most < asked.lowest():
                return
            if not asked.wants(least, -most):
                continue
            if level:
                part = slice(number * FAN, min((number + 1) * FAN, len(self.lows[level - 1])))
                for box in self.boxes(level - 1, part, anchor):
                    heappush(queue, box)
                continue
            part = slice(number * LEAF, (number + 1) * LEAF)
            asked.offer(self.vectors[part] @ asked.vector, self.ids[part], self.labels[part])


def _slices(vectors: np.ndarray, rows: np.ndarray, coordinates: list[int]) -> list[np.ndarray]:
    """Rows sorted by the first coordinate and cut into slabs of whole leaves, each slab likewise by the others."""
    if not coordinates:
        return [rows]
    rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
    leaves = -(-len(rows) // LEAF)
    slab = -(-leaves // round(leaves ** (1 / len(coordinates)) + 0.5)) * LEAF
    return [part for at in range(0, len(rows), slab) for part in _slices(vectors, rows[at:at + slab], coordinates[1:])]


class Question:
    """An anchor's score windows and the best rows found in each: (minus score, id), best first."""

    def __init__(self, name: int, label: int, vector: np.ndarray, windows: list[dict], same: bool, keep: int):
        self.name, self.label, self.vector, self.same, self.keep = name, label, vector, same, keep
        self.windows = [w["window"] for w in windows]
        self.low, self.high = [w["low"] for w in windows], [w["high"] for w in windows]
        self.best: list[list[tuple[int, int]]] = [[] for _ in windows]

    def lowest(self) -> int:
        return min(self.low)

    def wants(self, least: int, most: int) -> bool:
        return any(most >= low and least <= high for low, high in zip(self.low, self.high))

    def offer(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        fits = (scores >= self.lowest()) & ((labels == self.label) == self.same) & (ids != self.name)
        if not fits.any():
            return
        found = sorted(zip((-scores[fits]).astype(np.int64).tolist(), ids[fits].tolist()))
        for i, best in enumerate(self.best):
            inside = [f for f in found if self.low[i] <= -f[0] <= self.high[i]]
            if inside:
                best[:] = sorted(best + inside[:self.keep])[:self.keep]
                if len(best) == self.keep:
                    self.low[i] = -best[-1][0]  # equal scores may still win by their id


def best_in_windows(tiles: DataFrame, anchors: DataFrame, same: bool, keep: int, width: int) -> DataFrame:
    """vec_id, window, rank, found_id and score: the best `keep` rows of each anchor's windows.

    `anchors` has vec_id, label, vector and windows, an array of (window, low, high).
    Only rows with the anchor's label count, or with `same` off only the others.
    """
    look = tiles.where(F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_LOOK)) == 0)
    anchors = anchors.checkpoint()
    blocks = max(1, -(-anchors.count() // max(1, min(BLOCK_ANCHORS, BLOCK_BYTES // (4 * width + 200)))))
    parts = []
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        worst = _ranked(_found(look, block, same, keep, width), keep).where(F.col("rank") == keep)
        floors = worst.groupBy("vec_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("_floors"))
        raised = F.transform("windows", lambda w: w.withField("low", F.greatest(w["low"], F.try_element_at("_floors", w["window"]))))
        block = block.join(floors, "vec_id", "left").withColumn("windows", raised).drop("_floors")
        parts.append(_ranked(_found(tiles, block, same, keep, width), keep).checkpoint())
    return reduce(DataFrame.unionByName, parts)


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    best_first = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= keep)


def _found(tiles: DataFrame, block: DataFrame, same: bool, keep: int, width: int) -> DataFrame:
    """Each task's best rows for a block of anchors."""
    asked = tiles.sparkSession.sparkContext.broadcast(block.select("vec_id", "label", "vector", "windows").toArrow())
    # Doubles hold these sums exactly unless components are very large.
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    exact = (tiles.agg(largest).first()[0] or 0) ** 2 * width < 1 << 53
    kind = np.float64 if exact else np.int64

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = asked.value.combine_chunks()
        if not table.num_rows:
            return
        vectors = matrix(table["vector"].combine_chunks(), width, kind)
        questions = [
            Question(r["vec_id"], r["label"], v, r["windows"], same, keep)
            for r, v in zip(table.select(["vec_id", "label", "windows"]).to_pylist(), vectors) if r["windows"]
        ]
        for batch in batches:
            if batch.num_rows:
                tree = BoxTree(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), width, kind))
                for question in questions:
                    tree.search(question)
        rows = [(q.name, w, i, -s) for q in questions for w, best in zip(q.windows, q.best) for s, i in best]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
            ["vec_id", "window", "found_id", "score"],
        )

    return tiles.mapInArrow(searched, "vec_id long, window int, found_id long, score long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` needs vec_id, label and embedding; further columns are ignored. Each
    anchor's positives are its best-scoring other rows of the same label, and each
    positive gets the best rows of other labels that score from `least_percent` of its
    score up to all of it; equal scores go by the smaller vec_id.

    Rows without a label or a vector, with a missing or non-finite component, or with
    one beyond a million take no part, nor do rows without a vec_id. Of rows that share
    a vec_id one takes part. Vectors shorter than others count as ending in zeros.
    """
    spark = vectors.sparkSession
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(F.col("label").isNotNull() & is_finite_vector(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")
    ).where(F.forall("vector", lambda x: F.abs(x) < LARGEST)).withColumn("vector", F.col("vector").cast("array<int>"))
    rows = one_row_each(usable, "vec_id").checkpoint()
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    parts = max(spark.sparkContext.defaultParallelism, count // TILE_ROWS)
    tiles = rows.withColumn("_first", F.get("vector", F.lit(0))).repartitionByRange(parts, "_first", "vec_id").drop("_first").checkpoint()

    window = lambda number, low, high: F.struct(
        F.lit(number).cast("int").alias("window"), F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high")
    )
    anchors = tiles.where(is_anchor).withColumn("windows", F.array(window(0, -_ALL, _ALL)))
    near = best_in_windows(tiles, anchors, True, positives, width or 1).select(
        "vec_id", F.col("rank").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Below zero no score is lower than its own share.
    least = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = near.where("positive_score >= 0").groupBy("vec_id").agg(
        F.collect_list(F.struct("window", least.alias("low"), F.col("positive_score").alias("high"))).alias("windows")
    )
    asked = tiles.join(windows, "vec_id")
    return best_in_windows(tiles, asked, False, negatives, width or 1).join(near, ["vec_id", "window"]).select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
