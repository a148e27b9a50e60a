"""Quality rules with an isolation forest over the rules' statistics.

Fixed rules reject texts that are too short or mostly repeat themselves. The
rest is judged by an isolation forest: random splits isolate a text with unusual
statistics after few steps, so short average path lengths mark anomalies. The
forest is grown from sound labelled documents, and the score above which a text
counts as anomalous is calibrated on labelled documents of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .statistics import COUNTS, feature_matrix, with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a random binary search tree of n values isolates one of them."""
    n = np.asarray(n, dtype=float)
    harmonic = np.log(np.maximum(n - 1, 1)) + np.euler_gamma
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as flat arrays with one row per tree; a leaf's children are itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    path: np.ndarray
    depth: int
    typical: float

    @classmethod
    def grow(
        cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7
    ) -> IsolationForest:
        """Trees over random samples of `rows`, cut anywhere between `low` and `high`.

        The bounds are those of all documents, not only of `rows`, so that
        values no sound text has fall into sides left empty, near the root.
        """
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        limit = int(np.ceil(np.log2(max(sample, 2)))) + 2
        grown = []
        for _ in range(trees):
            nodes: list[list[float]] = []
            todo = [(rng.choice(len(rows), sample, replace=False), low, high, 0, -1, 0)]
            while todo:
                members, low_here, high_here, depth, parent, side = todo.pop()
                here = len(nodes)
                if parent >= 0:
                    nodes[parent][2 + side] = here
                usable = np.flatnonzero(high_here > low_here)
                if depth == limit or len(members) < 2 or not len(usable):
                    nodes.append([0, np.inf, here, here, depth + float(_expected_path(len(members)))])
                    continue
                f = rng.choice(usable)
                cut = rng.uniform(low_here[f], high_here[f])
                below = rows[members, f] <= cut
                lower, upper = high_here.copy(), low_here.copy()
                lower[f] = upper[f] = cut
                nodes.append([f, cut, here, here, 0.0])
                todo += [
                    (members[below], low_here, lower, depth + 1, here, 0),
                    (members[~below], upper, high_here, depth + 1, here, 1),
                ]
            grown.append(np.array(nodes))
        width = max(map(len, grown))
        table = np.stack([np.pad(t, ((0, width - len(t)), (0, 0))) for t in grown])
        whole = lambda i: table[:, :, i].astype(np.int32)
        return cls(whole(0), table[:, :, 1], whole(2), whole(3), table[:, :, 4], limit,
                   float(_expected_path(sample)) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, 0 to 1; short mean paths give high scores."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, left, right, path in zip(self.feature, self.cut, self.left, self.right, self.path):
            at = np.zeros(len(rows), dtype=np.int32)
            for _ in range(self.depth):
                at = np.where(rows[every, feature[at]] <= cut[at], left[at], right[at])
            total += path[at]
        return 2.0 ** (-total / len(self.path) / self.typical)


def calibrate(scores: np.ndarray, sound: np.ndarray, max_lost: float, cost: float = 5.0) -> float:
    """The cut-off above which a text counts as anomalous.

    Of all cut-offs that lose at most `max_lost` of the sound rows, the one with
    the best share of unsound rows caught less `cost` times the share of sound
    rows lost.
    """
    order = np.argsort(-scores, kind="stable")
    lost = np.concatenate([[0], np.cumsum(sound[order])]) / max(sound.sum(), 1)
    caught = np.concatenate([[0], np.cumsum(~sound[order])]) / max((~sound).sum(), 1)
    edges = np.concatenate([[np.inf], scores[order], [-np.inf]])
    allowed = (lost <= max_lost) & (edges[:-1] > edges[1:])  # rows with one score stay together
    best = int(np.argmax(np.where(allowed, caught - cost * lost, -np.inf)))
    if best == 0:
        return np.inf
    return float((edges[best] + max(edges[best + 1], 0.0)) / 2)


def judge_quality(
    documents: DataFrame, labels: DataFrame, fit_rows: int = 20_000, max_lost: float = 0.005, seed: int = 7
) -> DataFrame:
    """Rule figures and verdict of every document.

    `documents` needs doc_id and text, `labels` doc_id and quality (1 sound, 0
    not); further columns are ignored. At most `fit_rows` labelled documents,
    taken by a seeded hash of doc_id, grow and calibrate the forest. Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, anomaly (0 to 1) and kept; one row per input row, repeated ids
    included. A missing or empty text has zero words and fails. Without sound
    labelled rows only the fixed rules decide and anomaly is null.
    """
    figures = with_statistics(documents).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    ).checkpoint()
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    sample = (
        figures.where(~F.col("base_failed")).join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(fit_rows)
        .select("features", "_quality").toArrow()
    )
    columns = [*figures.columns[:-2], "base_failed"]
    sound = sample["_quality"].to_numpy() == 1
    if not sound.any():
        return figures.select(*columns, F.lit(None).cast("double").alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    rows = feature_matrix(sample["features"].combine_chunks())
    forest = IsolationForest.grow(rows[sound], rows.min(axis=0), rows.max(axis=0), seed=seed)
    cut = calibrate(forest.score(rows), sound, max_lost)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anomaly = forest.score(feature_matrix(batch.column("features")))
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(anomaly), pa.array(~failed & (anomaly <= cut))],
                [*columns, "anomaly", "kept"],
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in figures.schema if f.name in columns)
    return figures.select(*columns, "features").mapInArrow(scored, f"{kinds}, anomaly double, kept boolean")


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures and verdict of every stored document."""
    return judge_quality(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
