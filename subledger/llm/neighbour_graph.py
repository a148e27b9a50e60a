"""Approximate nearest neighbours by cosine, from a graph that neighbours improve.

Near vectors have near neighbours. A first graph comes from comparing vectors that
fall on the same side of many random planes. Then, round after round, a join brings
together what a vector's neighbours and the vectors that name it know of each
other, and whoever learns of a nearer one keeps it. Only meetings with news since
the last round are held, and rounds end when little changes.

A query starts at its own vector and walks greedily: it asks the nearest vectors it
has not asked yet for their neighbours, keeps the nearest of all it has heard of,
and stops when those bring nothing new. The last few are scored exactly.

Equal vectors are one point of the graph, so copies neither crowd each other's
neighbour lists nor make a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ids import with_positions
from .vectors import is_finite_vector, matrix, one_row_each

NEIGHBOURS = 48
NAMED_BY = 24  # vectors naming another that join its meeting
TREES, PLANES = 3, 30  # first graphs, random planes of each
GROUP, STRIP = 4096, 1024  # vectors compared with each other for a first graph, and at a time
SETTLED = 0.03  # share of changed edges at which rounds end
MOST_ROUNDS = 12
POOL = 96  # nearest vectors that a query keeps while it walks
_EDGE = "id long, other long, near float"


def _points(rows: DataFrame, width: int) -> DataFrame:
    """id, point (the direction, a byte a component) and, for each first graph, the vector's side of its random planes."""
    planes = np.random.default_rng(11).standard_normal((TREES * PLANES, width)).astype(np.float32)
    bits = 1 << np.arange(PLANES, dtype=np.int64)

    def pointed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1), width, np.float64)
            v /= np.abs(v).max(axis=1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            sides = (v @ planes.T > 0).reshape(-1, TREES, PLANES) @ bits
            step = np.abs(v).max(axis=1, keepdims=True).astype(np.float32) / 127
            whole = np.concatenate([step.view(np.int8), np.rint(v / step).astype(np.int8)], axis=1)
            points = pa.array([p.tobytes() for p in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), points, *map(pa.array, np.ascontiguousarray(sides.T))], names)

    names = ["id", "point", *(f"side{t}" for t in range(TREES))]
    return rows.select("id", "embedding").mapInArrow(pointed, f"id long, point binary, {', '.join(f'{n} long' for n in names[2:])}")


def _stacked(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Points as a matrix; each starts with the size of its steps."""
    values = np.frombuffer(b"".join(points.to_pylist()), dtype=np.int8).reshape(len(points), -1)
    return values[:, 4:] * np.ascontiguousarray(values[:, :4]).view(np.float32)


def _edges(ids: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others), pa.array(near, pa.float32())], ["id", "other", "near"])


def _first_edges(points: DataFrame) -> DataFrame:
    """Each point's nearest among about GROUP points on the same sides, for every first graph."""
    total = points.count()
    groups = -(-total // GROUP)
    sides = F.posexplode(F.array(*(f"side{t}" for t in range(TREES)))).alias("tree", "side")
    lying = with_positions(points.select("id", "point", sides), "tree", "side", "id")
    dealt = lying.withColumn("group", F.expr(f"(position % {max(total, 1)}) * {groups} div {max(total, 1)}"))

    def compared(group: pa.Table) -> pa.Table:
        ids, v = group["id"].to_numpy(), _stacked(group["point"])
        count, out = min(NEIGHBOURS, len(ids) - 1), []
        for row in range(0, len(ids) if count else 0, STRIP):
            near = v[row:row + STRIP] @ v.T
            near[np.arange(len(near)), np.arange(row, row + len(near))] = -np.inf
            best = np.argpartition(-near, count - 1, axis=1)[:, :count]
            out.append(_edges(np.repeat(ids[row:row + STRIP], count), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel()))
        return pa.Table.from_batches(out, _edges(ids[:0], ids[:0], ids[:0]).schema)

    return dealt.groupBy("tree", "group").applyInArrow(compared, _EDGE)


def _nearest_edges(edges: DataFrame) -> DataFrame:
    """The NEIGHBOURS nearest others of each id; `fresh` stays true for edges that were not known before."""
    once = edges.groupBy("id", "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    nearest = Window.partitionBy("id").orderBy(F.desc("near"), "other")
    return once.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= NEIGHBOURS).drop("_rank")


def _met(points: DataFrame, graph: DataFrame) -> DataFrame:
    """Edges learnt in one round: at each point its neighbours, those that name it and itself meet."""
    naming = Window.partitionBy("other").orderBy(F.desc("near"), "id")
    named = graph.withColumn("_rank", F.row_number().over(naming)).where(F.col("_rank") <= NAMED_BY)
    guests = graph.select(F.col("id").alias("host"), F.col("other").alias("id"), "fresh").unionByName(
        named.select(F.col("other").alias("host"), "id", "fresh")
    )
    guests = guests.groupBy("host", "id").agg(F.max("fresh").alias("fresh"))
    news = guests.where("fresh").select("host").distinct()
    guests = guests.join(news, "host", "left_semi").unionByName(news.select("host", F.col("host").alias("id"), F.lit(False).alias("fresh")))
    worst = graph.groupBy("id").agg(F.min("near").alias("least"), F.count(F.lit(1)).alias("_n"))
    least = F.when(F.col("_n") == NEIGHBOURS, F.col("least")).otherwise(F.lit(-2.0)).cast("float")
    known = points.select("id", "point").join(worst, "id", "left").select("id", "point", least.alias("least"))
    meetings = guests.join(known, "id").groupBy("host").agg(F.collect_list(F.struct("id", "point", "least", "fresh")).alias("guests"))

    def talked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            ids, points, least, fresh = lists.flatten().flatten()
            ids, v = ids.to_numpy(), _stacked(points)
            least, fresh = least.to_numpy(zero_copy_only=False), fresh.to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            out = []
            for a, b in zip([0, *ends[:-1]], ends):
                near = v[a:b] @ v[a:b].T
                better = (near > least[a:b, None]) & (fresh[a:b, None] | fresh[None, a:b])
                np.fill_diagonal(better, False)
                one, other = np.nonzero(better)
                out.append((ids[a:b][one], ids[a:b][other], near[one, other]))
            if out:
                yield _edges(*map(np.concatenate, zip(*out)))

    return meetings.select("guests").mapInArrow(talked, _EDGE)


def build_graph(points: DataFrame) -> DataFrame:
    """id, other and near: for each point its approximately nearest others."""
    graph = _nearest_edges(_first_edges(points).withColumn("fresh", F.lit(True))).checkpoint()
    for _ in range(MOST_ROUNDS):
        learnt = _met(points, graph).withColumn("fresh", F.lit(True))
        graph = _nearest_edges(graph.withColumn("fresh", F.lit(False)).unionByName(learnt)).checkpoint()
        total, changed = graph.agg(F.count(F.lit(1)), F.count_if("fresh")).first()
        if changed <= SETTLED * total:
            break
    return graph.select("id", "other", "near")


def _walk(points: DataFrame, graph: DataFrame, starts: DataFrame) -> DataFrame:
    """start and id: the POOL nearest points that a greedy walk from each start finds."""
    points = points.select("id", "point")
    own = starts.select(F.col("id").alias("start")).join(points.withColumnRenamed("id", "start"), "start").checkpoint()
    pool = own.select("start", F.col("start").alias("id"), F.lit(2.0).cast("float").alias("near"), F.lit(False).alias("asked"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.einsum("ij,ij->i", _stacked(batch.column(2)), _stacked(batch.column(3))) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(near, pa.float32())], ["start", "id", "near"])

    nearest = Window.partitionBy("start").orderBy(F.desc("near"), "id")
    while True:
        heard = pool.where("not asked").join(graph.select("id", "other"), "id").select("start", F.col("other").alias("id")).distinct()
        new = heard.join(pool, ["start", "id"], "left_anti").join(points, "id").join(own.withColumnRenamed("point", "_own"), "start")
        near = new.select("start", "id", "point", "_own").mapInArrow(measured, "start long, id long, near float")
        pool = (
            pool.withColumn("asked", F.lit(True)).unionByName(near.withColumn("asked", F.lit(False)))
            .withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= POOL).drop("_rank").checkpoint()
        )
        if pool.where("not asked").isEmpty():
            return pool.select("start", "id")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the `count` nearest found for each query, itself left out.

    `vectors` needs vec_id and embedding; further columns are ignored. Queries are
    rows of the table. Scores are cosines of the stored vectors in double precision;
    equal scores go by the smaller vec_id. `count` is at most NEIGHBOURS.

    Missing and zero vectors, and those with missing or non-finite components, take no
    part, nor do rows without a vec_id. Of rows that share a vec_id one takes part.
    Vectors shorter than others count as ending in zeros.
    """
    usable = is_finite_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = one_row_each(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "vec_id").checkpoint()
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("id")).checkpoint()
    points = _points(classes, width).checkpoint()
    graph = build_graph(points)
    # A copy beyond the first `count` others can't be among the nearest, as equal scores go by vec_id.
    copies = Window.partitionBy("id").orderBy("vec_id")
    named = rows.join(classes, "embedding").select("id", "vec_id")
    members = named.withColumn("_rank", F.row_number().over(copies)).where(F.col("_rank") <= count + 1).drop("_rank")
    queries = named.where(is_query).withColumnRenamed("vec_id", "query_id").checkpoint()
    found = _walk(points, graph, queries.select("id").distinct())

    exact = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    a, b = F.col("_own"), F.col("embedding")
    scored = (
        found.join(classes.withColumnRenamed("embedding", "_own").withColumnRenamed("id", "start"), "start").join(classes, "id")
        .select("start", "id", (exact(a, b) / F.sqrt(exact(a, a)) / F.sqrt(exact(b, b))).alias("score"))
    )
    answers = (
        scored.join(members, "id").drop("id").join(queries.withColumnRenamed("id", "start"), "start").where("vec_id != query_id")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored vector, among all."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
