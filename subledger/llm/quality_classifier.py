"""A quality classifier: histogram gradient-boosted trees over document statistics.

Features are binned once into at most 64 quantile bins; every split of a tree is
found from per-bin sums of gradients. Trees are complete binary trees stored as
flat arrays, so a batch of documents walks each level with one numpy step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .statistics import feature_matrix, text_statistics, with_statistics

FIT_ROWS = 40_000  # labelled documents that the trees learn from, at most


@dataclass
class BoostedTrees:
    """`feature` and `cut` hold the inner nodes of each tree level by level, `leaf` its leaves."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, target: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
        bins: int = 64, ridge: float = 1.0,
    ) -> BoostedTrees:
        n, width = rows.shape
        edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
        binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)])
        rate_of_ones = np.clip(target.mean(), 1e-3, 1 - 1e-3)
        start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
        margin = np.full(n, start)
        features = np.zeros((trees, 2**depth - 1), dtype=np.int32)
        cuts = np.full((trees, 2**depth - 1), np.inf)
        leaves = np.zeros((trees, 2**depth))
        for t in range(trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, curvature = target - p, p * (1 - p)
            node = np.zeros(n, dtype=np.int64)
            for level in range(depth):
                count = 2**level
                best = np.full(count, 1e-6)
                chosen, at = np.zeros(count, dtype=np.int32), np.full(count, bins)
                for f in range(width):
                    slot = node * bins + binned[f]
                    g = np.bincount(slot, gradient, count * bins).reshape(count, bins).cumsum(axis=1)
                    h = np.bincount(slot, curvature, count * bins).reshape(count, bins).cumsum(axis=1)
                    value = lambda a, b: a * a / (b + ridge)
                    gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                    gain[:, len(edges[f]):] = 0
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(count), top] > best
                    best[better] = gain[np.arange(count), top][better]
                    chosen[better], at[better] = f, top[better]
                first = count - 1
                features[t, first:first + count] = chosen
                cuts[t, first:first + count] = [edges[f][b] if b < bins else np.inf for f, b in zip(chosen, at)]
                node = 2 * node + (binned[chosen[node], np.arange(n)] > at[node])
            g = np.bincount(node, gradient, 2**depth)
            leaves[t] = rate * g / (np.bincount(node, curvature, 2**depth) + ridge)
            margin += leaves[t][node]
        return cls(features, cuts, leaves, start)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin, every = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.cut.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < inner:  # all rows are on the same level
                at = 2 * at + 1 + (rows[every, feature[at]] > cut[at])
            margin += leaf[at - inner]
        return 1 / (1 + np.exp(-margin))


def is_held_out(key: str = "doc_id") -> Column:
    """True for the third of the ids whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def _known_labels(labels: DataFrame) -> DataFrame:
    """doc_id and _quality of the labels that may be learned from."""
    return (
        labels.where(F.col("quality").isNotNull() & ~is_held_out())
        .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    )


def _sampled(known: DataFrame, fit_rows: int, seed: int) -> DataFrame:
    return known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(fit_rows)


def fit_quality_model(figures: DataFrame, labels: DataFrame, fit_rows: int, seed: int) -> BoostedTrees:
    """Trees learned from at most `fit_rows` labelled documents outside the held-out third.

    The documents are taken by a seeded hash of doc_id. Without labels the model
    gives 0.5 to every text.
    """
    sample = _sampled(figures.join(_known_labels(labels), "doc_id"), fit_rows, seed).select("features", "_quality").toArrow()
    target = sample["_quality"].to_numpy().astype(float)
    if not len(target):
        return BoostedTrees(np.zeros((0, 1), dtype=np.int32), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return BoostedTrees.fit(feature_matrix(sample["features"].combine_chunks()), target)


def score_quality(
    documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, seed: int = 7
) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 up).

    `documents` needs doc_id and text, `labels` doc_id and quality; further
    columns are ignored. The model sees nothing but statistics of the text.
    Repeated documents each get their row; a missing text scores like an empty
    one. Labels of one class only give about that class's rate as every score, and
    no labels at all give 0.5.
    """
    figures = with_statistics(documents).select("doc_id", "features").checkpoint()
    model = fit_quality_model(figures, labels, fit_rows, seed)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.probability(feature_matrix(batch.column("features")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = figures.schema["doc_id"].dataType.simpleString()
    return figures.withColumn("held_out", is_held_out()).mapInArrow(
        scored, f"doc_id {kind}, held_out boolean, score double, predicted int"
    )


def sound_documents(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, seed: int = 7) -> DataFrame:
    """The rows of `documents` that the model takes for sound, all columns as they are.

    Each text is judged where it lies, so no text is moved; a missing text is judged
    like an empty one. Only the documents that the trees learn from are read twice.
    """
    # At most fit_rows ids, so the list can go to every task.
    chosen = F.broadcast(_sampled(_known_labels(labels).join(documents, "doc_id", "left_semi"), fit_rows, seed).select("doc_id"))
    figures = with_statistics(documents.join(chosen, "doc_id", "left_semi")).groupBy("doc_id").agg(F.min("features").alias("features"))
    model = fit_quality_model(figures, labels, fit_rows, seed)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(x.as_py())[1] for x in batch.column("text")]).reshape(len(batch), -1)
            yield batch.filter(pa.array(model.probability(rows) >= 0.5))

    return documents.mapInArrow(kept, documents.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document."""
    return score_quality(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")
    )
