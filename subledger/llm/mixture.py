"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is cut into blocks of equal word counts. Each block is a seat that goes
to the source with the highest quotient target / (2 * blocks + 1), which gives
whole numbers of blocks per source and, because the method never takes a seat
back as the total grows, per shard too. A source's documents form one stream in
a seeded order, and its blocks are read off that stream from the start, beginning
again at its end, so the chosen documents are a seeded sample and every
source's words match its quota exactly.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)  # by source name in code point order, repeating
MAX_PASSES = 3  # how often a source may be read in full
BLOCK_WORDS = 64
SHARDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: list[int], weights: list[float], limit: float = MAX_PASSES) -> list[float]:
    """Words due to each source: the total by weight, at most `limit` times a source's size, the rest reshared."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > limit * sizes[i]}
        for i in full or open_:
            targets[i] = float(limit * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def apportion(targets: list[float], seats: int) -> list[int]:
    """Sainte-Laguë seats per target.

    Rounding all targets by a divisor that gives out no seat too many finds most seats
    at once; the last few per target are dealt one by one.
    """
    total = sum(targets)
    if total <= 0 or seats <= 0:
        return [0] * len(targets)
    spare = seats - sum(t > 0 for t in targets) / 2  # rounding adds half a seat per target at most
    won = [max(0, int(t / total * spare + 0.5) - 1) if spare > 0 else 0 for t in targets]
    queue = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, won)) if t > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        i = queue[0][1]
        won[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * won[i] + 1), i))
    return won


def plan_mix(
    sources: list[tuple[str | None, int]], weights: tuple[float, ...], block_words: int, shards: int
) -> list[tuple[str | None, int, float, int, list[int]]]:
    """(source, size, target, words to take, blocks held by each shard and those before it) per source."""
    ordered = sorted(sources, key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [n for _, n in ordered]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    blocks = -(-sum(sizes) // block_words)
    quotas = [apportion(targets, blocks * (k + 1) // shards) for k in range(shards)]
    return [
        (name, size, target, min(quotas[-1][i] * block_words, MAX_PASSES * size), [q[i] for q in quotas])
        for i, ((name, size), target) in enumerate(zip(ordered, targets))
    ]


def _with_stream_start(sized: DataFrame, *order: str | Column) -> DataFrame:
    """Adds `_start`, the words before each row in the given order over all rows, and keeps the rows checkpointed."""
    placed = (
        sized.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
        .withColumn("_part", F.shiftright("_place", 33))
    )
    parts = placed.groupBy("_part").agg(F.sum("size").alias("_words"))
    # One row per partition.
    before = parts.select("_part", (F.sum("_words").over(Window.orderBy("_part")) - F.col("_words")).alias("_before"))
    within = F.sum("size").over(Window.partitionBy("_part").orderBy("_place")) - F.col("size")
    return placed.withColumn("_within", within).join(F.broadcast(before), "_part").withColumn(
        "_start", F.col("_before") + F.col("_within")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
    shards: int = SHARDS, seed: int = 7,
) -> DataFrame:
    """How much of every document the mix takes, one row per input row.

    `documents` needs doc_id, text and source; further columns are ignored. The
    mix has as many words as all documents together. Returns doc_id, size
    (words; 0 for a missing text), source_size, target (words due to the
    source), taken (words the mix takes, repeats counted), copies (passes that
    begin with this document's first word) and shard (the shard its first word
    goes to, null if none). A missing source is a source of its own, last in
    order. One row per source passes through the driver.
    """
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")).checkpoint()
    totals = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    plan = plan_mix(totals, weights, block_words, shards)
    rows, begins = [], 0
    for number, (name, size, target, words, held) in enumerate(plan):
        rows.append((name, number, size, target, words, held, begins))
        begins += size
    table = sized.sparkSession.createDataFrame(
        rows, "_source string, _number int, source_size long, target double, _words long, _held array<long>, _begins long"
    )
    drawn = sized.join(table, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_draw", F.xxhash64("doc_id", F.lit(seed))
    )
    streamed = _with_stream_start(drawn, "_number", "_draw", "doc_id", "size")
    start = F.col("_start") - F.col("_begins")
    whole = F.coalesce(F.expr("_words div nullif(source_size, 0)"), F.lit(0))
    rest = F.col("_words") - whole * F.col("source_size")
    block = F.expr(f"(_start - _begins) div {block_words}")
    copies = whole + (start < rest).cast("bigint")
    return streamed.select(
        "doc_id", "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(rest - start, F.col("size")))).cast("bigint").alias("taken"),
        copies.alias("copies"),
        F.when(copies > 0, F.size(F.filter("_held", lambda blocks: blocks <= block))).alias("shard"),
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as `mix_sources` begins it, with the columns of `documents`.

    Rows that share a doc_id are repeated together, as often as the first of them.
    """
    copies = mix_sources(documents, **options).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (
        documents.join(copies.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .where(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*documents.columns)
    )


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
