"""A Merkle manifest of a set of documents, and proofs of single documents against it.

Every document is a leaf, the digest of its fields. The leaves of a source lie in
the order of their ids; sixteen neighbours (a run) become one digest, sixteen of
those the next, until one is left, and the sources' last digests are joined in
the same way to a single root. Each run is a stored row that names the run above
it and its place there.

A recursive query climbs from every leaf to the root. It starts from the digest
of the text as it was received, takes the siblings of the manifest at every level
and folds them in, so a received text that differs anywhere ends in another root.
The sixteen leaves of a run share all siblings above it and climb in one row.

Source trees and the tree over them are built alike, whatever the number and the
sizes of the sources. A run near the root is met by very many rows, so it is stored
in as many copies as keep each one's share small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ids import with_positions

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SHARE = 256  # rows of a level that meet one copy of a run, about
OVER_SOURCES = -1  # number of the tree over the sources' own trees
_PLACE_BITS = 33  # monotonically_increasing_id holds the partition above this bit
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_digest(text: Column) -> Column:
    """Digest of the current row's fields with `text` for its text: each as byte count, ':' and value, or '-' if missing."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    marked = [
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values
    ]
    return F.sha2(F.concat(*marked), 256)


def _placed_leaves(leaves: DataFrame) -> DataFrame:
    """Adds tree (the source's rank), place (the leaf's in its source) and width (leaves of the source).

    Leaves are range-partitioned in the order of the tree. What lies before a
    partition's stretch of a source is added up from one row per stretch, so a
    source of any size stays spread over its partitions.
    """
    # Missing sources come first, the others in the order of their bytes.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    order = ["_source", "doc_id", "leaf"]
    lying = (
        leaves.withColumn("_source", key).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", _PLACE_BITS)).checkpoint()
    )
    stretches = lying.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    source = Window.partitionBy("_source")
    before = F.sum("_n").over(source.orderBy("_part")) - F.col("_n")
    ranks = with_positions(stretches.select("_source").distinct(), "_source", name="tree")
    starts = stretches.select(
        "_source", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(source).alias("width")
    ).join(ranks, "_source")
    return lying.join(starts, ["_source", "_part"]).select(
        "tree", (F.col("_at") + F.col("_shift")).alias("place"), "width", "doc_id", "leaf", "received"
    )


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _packed(leaves: DataFrame) -> DataFrame:
    """One row per run of leaves: tree, pack (its place), width (packs of the tree), members, digests and digest.

    A source's only leaf is passed on as it is.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", F.coalesce("received", "leaf").alias("received"))))
    packs = leaves.groupBy("tree", F.expr(f"place div {FAN}").alias("pack"), "width").agg(members.alias("members"))
    return packs.withColumn("digests", F.array_join("members.leaf", "")).select(
        "tree", "pack", F.ceil(F.col("width") / FAN).alias("width"), "members", "digests",
        F.when(F.col("width") > 1, F.sha2("digests", 256)).otherwise(F.col("digests")).alias("digest"),
    ).checkpoint()


def _runs_above(nodes: DataFrame, widest: int, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Builds trees level by level over nodes (tree, place, width, digest), the largest of `widest` nodes.

    Returns one DataFrame of runs per level, from `level` on, and (tree, digest) of what remains at the top.
    """
    tops, levels = nodes.where("width = 1").select("tree", "digest"), []
    while widest > 1:
        nodes_of_run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = (
            nodes.where("width > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("run"), "width")
            .agg(nodes_of_run.alias("_nodes"))
            .select(
                "tree", F.lit(level).alias("level"), "run", F.ceil(F.col("width") / FAN).alias("width"),
                F.unhex(F.array_join("_nodes.digest", "")).alias("digests"),
            ).checkpoint()
        )
        levels.append(runs)
        nodes = runs.select("tree", F.col("run").alias("place"), "width", F.sha2(_hex(F.col("digests")), 256).alias("digest"))
        tops = tops.unionByName(nodes.where("width = 1").select("tree", "digest"))
        widest, level = -(-widest // FAN), level + 1
    return levels, tops


def _linked(nodes: DataFrame, place: str, sources: int, over: int, copies: list[int]) -> DataFrame:
    """Adds where a node lies in the run above it: up_tree, up_level, up_run, up_place and up_copies, null at the root.

    `nodes` has tree, level, width and the column named by `place`; `over` is the first level over the sources.
    """
    inside, below = F.col("width") > 1, (F.col("tree") != OVER_SOURCES) & F.lit(sources > 1)
    pick = lambda own, joint: F.when(inside, own).when(below, joint)
    return nodes.withColumns({
        "up_tree": pick(F.col("tree"), F.lit(OVER_SOURCES).cast("long")),
        "up_level": pick(F.col("level") + 1, F.lit(over)),
        "up_run": pick(F.expr(f"{place} div {FAN}"), F.expr(f"tree div {FAN}")),
        "up_place": pick(F.col(place) % FAN, F.col("tree") % FAN).cast("int"),
    }).withColumn("up_copies", F.get(F.array(*map(F.lit, copies)), F.col("up_level")))


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Lifts Spark's limit on the rows of a recursive query; this one ends after as many steps as the tree has levels."""
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROW_LIMIT, limit)


# `packs` start the climb; `runs` are the stored levels. Each step puts a leaf's digest in its place among the siblings.
CLIMB = """
WITH RECURSIVE climb (tree, pack, up_tree, up_level, up_run, up_place, up_copies, folded, siblings, subroot) AS (
  SELECT tree, pack, up_tree, up_level, up_run, up_place, up_copies, folded, CAST('' AS BINARY), CAST(NULL AS STRING)
  FROM {packs}
  UNION ALL
  SELECT c.tree, c.pack, r.up_tree, r.up_level, r.up_run, r.up_place, r.up_copies,
    transform(c.folded, own -> sha2(concat(
      lower(hex(substring(r.digests, 1, 32 * c.up_place))), own, lower(hex(substring(r.digests, 32 * c.up_place + 33)))), 256)),
    concat(c.siblings, substring(r.digests, 1, 32 * c.up_place), substring(r.digests, 32 * c.up_place + 33)),
    CASE WHEN r.tree < 0 AND c.subroot IS NULL THEN lower(hex(substring(r.digests, 32 * c.up_place + 1, 32))) ELSE c.subroot END
  FROM climb c JOIN {runs} r
    ON r.tree = c.up_tree AND r.level = c.up_level AND r.run = c.up_run AND r.share = pmod(hash(c.tree, c.pack), c.up_copies)
)
SELECT tree, pack, folded, siblings, subroot FROM climb WHERE up_run IS NULL
"""


@dataclass
class Manifest:
    """The stored tree: packs of leaves, the runs above them by level, and the root."""

    packs: DataFrame
    runs: DataFrame
    root: str | None


def build_manifest(leaves: DataFrame) -> Manifest:
    """The tree over leaves (doc_id, source, leaf, received)."""
    packs = _packed(_placed_leaves(leaves))
    count, widest, sources = packs.agg(F.count(F.lit(1)), F.max("width"), F.count_distinct("tree")).first()
    nodes = packs.select("tree", F.col("pack").alias("place"), "width", "digest")
    own, subroots = _runs_above(nodes, widest or 0, 1)
    tops = subroots.select(
        F.lit(OVER_SOURCES).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources).cast("long").alias("width"), "digest"
    )
    joint, roots = _runs_above(tops, sources, len(own) + 1)
    # A run of level n is met by 16 ** n packs; one over the sources perhaps by all, but those runs are few or small.
    copies = [max(1, FAN**level // SHARE) for level in range(len(own) + 1)]
    copies += [max(1, min(count // SHARE, count * FAN**level // sources)) for level in range(len(joint))]
    empty = leaves.sparkSession.createDataFrame([], "tree long, level int, run long, width long, digests binary")
    runs = reduce(DataFrame.unionByName, own + joint, empty)
    top = roots.first()
    return Manifest(
        _linked(packs.withColumn("level", F.lit(0)), "pack", sources, len(own) + 1, copies),
        _linked(runs, "run", sources, len(own) + 1, copies)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.get(F.array(*map(F.lit, copies)), F.col("level")) - 1))),
        top and top["digest"],
    )


def prove_documents(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """Proofs of all documents, one row per input row.

    `documents` needs doc_id, source, lang, n_chars and text; further columns are
    ignored. `received` gives each text as it came back from elsewhere (the stored
    text by default). Returns doc_id, leaf, subroot (of its source), root,
    proof_sha256 (of all siblings on the way up), folded_root (climbed to from what
    was received) and verified (whether that is the root).

    Missing values have a digest of their own. Rows that share a doc_id are leaves of
    their own, in the order of their digests. An empty table gives no rows.
    """
    spark, text = documents.sparkSession, F.col("text")
    back = text if received is None else received
    manifest = build_manifest(documents.select(
        "doc_id", "source", leaf_digest(text).alias("leaf"), F.when(~back.eqNullSafe(text), leaf_digest(back)).alias("received")
    ).checkpoint())
    left = lambda i: F.substring("digests", F.lit(1), 64 * i)
    right = lambda i: F.substring("digests", 64 * i + 65, F.lit(64 * FAN))
    alone = F.col("digest") == F.col("digests")
    # The first step, among the leaves of the same run; a source's only leaf takes none.
    folded = F.transform("members", lambda m, i: F.when(alone, m["received"]).otherwise(
        F.sha2(F.concat(left(i), m["received"], right(i)), 256)
    ))
    with _any_number_of_rows(spark):
        climbed = spark.sql(CLIMB, packs=manifest.packs.withColumn("folded", folded), runs=manifest.runs).checkpoint()
    siblings = lambda i: F.concat(left(i), right(i), _hex(F.col("siblings")))
    proofs = F.transform("members", lambda m, i: F.struct(
        m["doc_id"].alias("doc_id"), m["leaf"].alias("leaf"), F.sha2(siblings(i), 256).alias("proof_sha256"),
        F.get("folded", i).alias("folded_root"),
    ))
    root = F.lit(manifest.root).cast("string")
    return (
        manifest.packs.select("tree", "pack", "members", "digests").join(climbed, ["tree", "pack"])
        .select(F.explode(proofs).alias("_proof"), F.coalesce("subroot", root).alias("subroot"))
        .select(
            "_proof.doc_id", "_proof.leaf", "subroot", root.alias("root"), "_proof.proof_sha256", "_proof.folded_root",
            (F.col("_proof.folded_root") == root).alias("verified"),
        )
    )
