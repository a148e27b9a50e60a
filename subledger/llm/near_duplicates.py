"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap by 80 % of
their union. The join never compares all pairs:

1. Shingles are put in one order for all documents: by hash, but common ones
   last. Similar documents then share a shingle among the first few of each.
2. How many are compared adapts to each document. One whose first shingles turn
   up elsewhere would meet many candidates, so its prefix grows by more
   shingles, and a partner must share as many more of them.
3. Documents that still meet form families, and only within a family are whole
   shingle sets compared, in blocks, so no list of pairs is ever written. A large
   family is first compared with one of its own documents; only what that
   leaves apart is compared with all the rest.

Exact copies share one set; one document stands for them, wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contacts import connected_labels

SHINGLE = 5
PERCENT = 80
MIN_EXTRA, MAX_EXTRA = 3, 8  # shingles by which a prefix is lengthened
COMMON = 32  # documents that may share a shingle before it counts as common
BATCH_ROWS = 1000  # documents that a Python worker gets at a time
BLOCK = 512  # documents of a family compared at a time
_KEY_BITS = 40  # leading hash bits that stand for a shingle when it is counted
FILTER_WORDS = 1 << 21  # 64-bit words of a filter that every task knows, 16 MB
_SLICE_BYTES = 1 << 17  # text hashed at a time; tables kept for it are 16 times as large
_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 64, SHINGLE, dtype=np.uint64) | np.uint64(1)
_LETTERS = np.random.default_rng(6).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2**64."""
    return np.concatenate([[np.uint64(1)], np.full(size - 1, base, dtype=np.uint64)]).cumprod(dtype=np.uint64)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, read off running sums over the bytes."""
    size = 1 << int(len(data) | _SLICE_BYTES).bit_length()
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    mixed = (sums[ends] - sums[starts]) * _powers(inverse, size)[starts] + (ends - starts).astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def shingles(texts: list[str | None]) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles, A-Z lower-cased; a short text's words are one shingle."""
    out: list[np.ndarray] = []
    encoded = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) < _SLICE_BYTES):
            size += len(encoded[last]) + 1
            last += 1
        out += _slice_shingles(encoded[first:last])
        first = last
    return out


def _slice_shingles(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))  # words start and end in turn
    starts, ends = edges[::2], edges[1::2]
    hashes = _word_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))  # first word of each text
    windows = max(0, len(hashes) - SHINGLE + 1)
    mixed = _mixed(hashes, SHINGLE, windows)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(mixed[a:b - SHINGLE + 1]))
        else:
            sets.append(_mixed(hashes[a:b], b - a, int(b > a)))
    return sets


def _mixed(hashes: np.ndarray, size: int, windows: int) -> np.ndarray:
    """One hash for each run of `size` words."""
    mixed = np.full(windows, size, dtype=np.uint64)
    for i in range(size if windows else 0):
        mixed = (mixed ^ hashes[i:i + windows]) * _FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _set_id(grams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def prefix_length(n: int) -> int:
    """Shingles of a set of n that include one of every similar set."""
    return n - (PERCENT * n + 99) // 100 + 1


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and set_id (equal for equal sets, null for empty ones)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingles(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            ], ["doc_id", "n_shingles", "set_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_shingles long, set_id long")


def _slot(name: str) -> Column:
    """The bit of a bit map that stands for an id."""
    return F.xxhash64(name).bitwiseAND(F.lit(FILTER_WORDS * 64 - 1))


def _distinct_sets(batch: pa.RecordBatch, seen: set[int], firsts: np.ndarray | None) -> Iterator[tuple[int, np.ndarray]]:
    """(set_id, shingles) of each set not seen before in this task, from the rows that `firsts` marks if it is given."""
    if firsts is not None:
        batch = batch.filter(pa.array(_marked(firsts, batch.column(1).to_numpy())))
    for grams in shingles(batch.column(0).to_pylist()):
        if len(grams) and (name := _set_id(grams)) not in seen:
            seen.add(name)
            yield name, grams


def _bit_map(slots: DataFrame) -> np.ndarray:
    """FILTER_WORDS words with a bit for each `slot`, of one size for any number of them."""
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER_WORDS, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 6] >> (slots & 63)) & 1 == 1


@contextmanager
def _known_to_tasks(spark: SparkSession, bits: np.ndarray) -> Iterator[Broadcast]:
    """A bit map for all tasks, of which every executor holds a copy on disk until the block ends.

    What asks for it has to be computed, not only planned, by then.
    """
    shared = spark.sparkContext.broadcast(bits)
    try:
        yield shared
    finally:
        shared.destroy()


def _texts_of(documents: DataFrame, firsts: Broadcast | None) -> DataFrame:
    """The texts, and the slots of their doc_ids where `firsts` is to be asked for them."""
    return documents.select("text", *([] if firsts is None else [_slot("doc_id").alias("_slot")]))


def common_shingles(documents: DataFrame, total: int, firsts: Broadcast | None = None) -> np.ndarray:
    """A bit map of the shingles in more than COMMON documents, counted over all of them.

    Each task sends its sorted keys as differences, byte plane by byte plane,
    which compresses to a few bytes a shingle. The limit is the same for any number
    of documents, as the sets of a shingle below it are paired. A rare shingle may
    share the bit of a common one; all documents then take it for common. `firsts`
    is a bit map of the documents that stand for their exact copies; without it,
    copies read by different tasks count as several documents.
    """
    buckets = max(1, total >> 20)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            grams = [g >> np.uint64(64 - _KEY_BITS) for _, g in _distinct_sets(batch, seen, firsts and firsts.value)]
            if not grams:
                continue
            keys, counts = np.unique(np.concatenate(grams), return_counts=True)
            cuts = np.flatnonzero(np.diff((keys * np.uint64(buckets)) >> np.uint64(_KEY_BITS))) + 1
            parts = list(zip(np.split(keys, cuts), np.split(counts, cuts)))
            yield pa.RecordBatch.from_arrays([
                pa.array([int(k[0]) * buckets >> _KEY_BITS for k, _ in parts], pa.int32()),
                pa.array([_planes(np.diff(k, prepend=np.uint64(0))) for k, _ in parts], pa.binary()),
                pa.array([_planes(c.astype(np.uint64)) for _, c in parts], pa.binary()),
            ], ["bucket", "keys", "counts"])

    def above(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unplanes(x.as_py()).cumsum(dtype=np.uint64) for x in table["keys"]])
        counts = np.concatenate([_unplanes(x.as_py()) for x in table["counts"]])
        values, place = np.unique(keys, return_inverse=True)
        return pa.table({"key": values[np.bincount(place, counts) > COMMON].astype(np.int64)})

    found = _texts_of(documents, firsts).mapInArrow(counted, "bucket int, keys binary, counts binary")
    keys = found.groupBy("bucket").applyInArrow(above, "key long")
    return _bit_map(keys.select(F.col("key").bitwiseAND(F.lit(FILTER_WORDS * 64 - 1)).alias("slot")))


def _planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _prefixes(documents: DataFrame, common: Broadcast, firsts: Broadcast) -> DataFrame:
    """One row per prefix shingle of each distinct set: gram, set_id, n, need (matches asked for) and is_common."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        frequent = common.value
        for batch in batches:
            names, ordered, flags = [], [], []
            for name, grams in _distinct_sets(batch, seen, firsts.value):
                keys = (grams >> np.uint64(64 - _KEY_BITS)).astype(np.int64)
                is_common = _marked(frequent, keys & (FILTER_WORDS * 64 - 1))
                order = np.argsort(is_common, kind="stable")[:prefix_length(len(grams)) + MAX_EXTRA]
                names.append((name, len(grams)))
                ordered.append(grams[order])
                flags.append(is_common[order])
            if not names:
                continue
            # Candidate cost, estimated from how often the first shingles occur in this batch.
            values, place = np.unique(np.concatenate(ordered), return_inverse=True)
            others = np.bincount(place)[place] - 1
            starts = np.cumsum([0, *map(len, ordered)])
            keep, needs = [], []
            for (_, n), grams, start in zip(names, ordered, starts):
                least = prefix_length(n)
                extra = min(MIN_EXTRA + int(others[start:start + least].sum()), MAX_EXTRA, len(grams) - least)
                keep.append(least + extra)
                needs.append(1 + extra)
            column = lambda values, kind: pa.array(np.repeat(np.array(values, dtype=kind), keep))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([g[:k] for g, k in zip(ordered, keep)]).astype(np.int64)),
                column([name for name, _ in names], np.int64), column([n for _, n in names], np.int32), column(needs, np.int32),
                pa.array(np.concatenate([f[:k] for f, k in zip(flags, keep)])),
            ], ["gram", "set_id", "n", "need", "is_common"])

    return _texts_of(documents, firsts).mapInArrow(rows, "gram long, set_id long, n int, need int, is_common boolean")


def _pairs_of_runs(gram: np.ndarray, name: np.ndarray, n: np.ndarray, need: np.ndarray) -> np.ndarray:
    """(smaller set_id, larger set_id, need) for all sets in each run of equal shingles whose sizes allow a link.

    A set that several tasks have sent counts once, or its pairs would seem to share more shingles than they do.
    """
    new = np.r_[True, (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])]
    gram, name, n, need = gram[new], name[new], n[new], np.minimum.reduceat(need, np.flatnonzero(new))
    starts = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    sizes = np.diff(np.r_[starts, len(gram)])
    out = []
    for size in np.unique(sizes[sizes > 1]):
        i, j = np.triu_indices(size, 1)
        base = starts[sizes == size][:, None]
        a, b = (base + i).ravel(), (base + j).ravel()
        fits = 100 * np.minimum(n[a], n[b]) >= PERCENT * np.maximum(n[a], n[b])
        a, b = a[fits], b[fits]
        out.append(np.stack([np.minimum(name[a], name[b]), np.maximum(name[a], name[b]), np.minimum(need[a], need[b])], axis=1))
    return np.concatenate(out) if out else np.empty((0, 3), dtype=np.int64)


def _matches(prefixes: DataFrame) -> DataFrame:
    """one, other: sets that may be similar.

    The few sets of a rare shingle are paired, and pairs that share enough of them
    stay. Sets that need a common shingle in their prefix consist mostly of such;
    each is tied to the shingle instead, and its rows are spread over all tasks.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            is_common = batch.column("is_common").to_numpy(zero_copy_only=False)
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(4)])
            if is_common.any():
                tied = rows[:, is_common]
                yield result(tied[1], tied[0], np.zeros_like(tied[0]), np.ones_like(tied[0]))
                rows = rows[:, ~is_common]
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            # The last run may go on in the next batch.
            end = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            rest = rows[:, end:]
            if end:
                yield counted(rows[:, :end])
        if rest is not None and rest.shape[1]:
            yield counted(rest)

    def counted(rows: np.ndarray) -> pa.RecordBatch:
        return result(*_pairs_of_runs(*rows).T, None)

    def result(one: np.ndarray, other: np.ndarray, need: np.ndarray, shared: np.ndarray | None) -> pa.RecordBatch:
        shared = np.ones(len(one), dtype=np.int64) if shared is None else shared
        columns = (pa.array(np.ascontiguousarray(c)) for c in (one, other, need, shared))
        return pa.RecordBatch.from_arrays(list(columns), ["one", "other", "need", "shared"])

    # Sorted by is_common first, so that runs of rare shingles are not interrupted.
    sets = (
        prefixes.repartition("gram", F.when(F.col("is_common"), F.col("set_id")))
        .sortWithinPartitions("is_common", "gram", "set_id")
    )
    return (
        sets.mapInArrow(pairs, "one long, other long, need long, shared long")
        .groupBy("one", "other").agg(F.sum("shared").alias("shared"), F.min("need").alias("need"))
        .where("shared >= need").select("one", "other")
    )


def linked_sets(names: list[int], sets: list[np.ndarray], split: int) -> list[int]:
    """For each set the smallest name it is linked to directly or through others.

    With `split` over 0 only sets before that place are compared with those from it on.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams = np.unique(np.concatenate(sets), return_inverse=True)[1]
    columns = grams.max() + 1
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 1024  # shingles looked at together; wider strips take more memory and little less time
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    for first in range(0, columns, width):
        part = slice(*np.searchsorted(grams, [first, first + width]))
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[part], grams[part] - first] = 1
        holds = holds[:, holds.sum(axis=0) > 1]  # shingles of one set alone add nothing
        shared += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = 100 * shared.astype(np.float64) >= PERCENT * union.astype(np.float64)
    if split:
        linked[:split, :split] = linked[split:, split:] = False
    np.fill_diagonal(linked, True)
    label = np.argsort(np.argsort(names))
    while True:
        lowest = np.where(linked, label[None, :], len(names)).min(axis=1)
        if (lowest == label).all():
            return [sorted(names)[i] for i in label]
        label = lowest


def _compared(documents: DataFrame, members: DataFrame) -> DataFrame:
    """id and key of linked sets, checkpointed.

    `members` has doc_id, set_id, family and _sides, the groups (family, low, high)
    that a set is dealt to. Where a group has two sides, only sets of different
    sides are compared.
    """

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("second")
        sets = shingles(table["text"].to_pylist())
        # Rows that share a doc_id may hold another text than the wanted one.
        right = [i for i, (s, name) in enumerate(zip(sets, table["set_id"].to_pylist())) if len(s) and _set_id(s) == name]
        table, sets = table.take(right), [sets[i] for i in right]
        names, seconds = table["set_id"].to_pylist(), int(np.count_nonzero(table["second"].to_numpy()))
        keys = linked_sets(names, sets, len(names) - seconds if seconds else 0) if names else []
        return pa.table({"id": pa.array(names, pa.int64()), "key": pa.array(keys, pa.int64())})

    with _known_to_tasks(documents.sparkSession, _bit_map(members.select(_slot("doc_id").alias("slot")))) as wanted:
        sides = _whole_texts(documents, members, wanted).select("family", "set_id", "text", F.inline("_sides"))
        return sides.groupBy("family", "low", "high").applyInArrow(compared, "id long, key long").checkpoint()


def _side(low: Column, high: Column, second: bool) -> Column:
    return F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"), F.lit(second).alias("second"))


def _each(count: Column) -> Column:
    return F.sequence(F.lit(0), count.cast("int") - 1)


def _family_labels(documents: DataFrame, families: DataFrame) -> DataFrame:
    """id and label of all sets in families of two or more, the label equal for sets that links connect.

    `families` has doc_id, set_id and family. Blocks of about BLOCK sets are compared
    within, and all blocks of a large family get its guide, the set with the smallest
    name. That connects most copies of a text at the cost of one look at each. What
    no links within its block tie to the guide is then compared with all of the
    family, so no link is missed.
    """
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("_sets"), F.min("set_id").alias("_guide")).where("_sets > 1")
    members = families.join(sizes, "family").withColumn("_blocks", F.ceil(F.col("_sets") / BLOCK)).checkpoint()
    place = lambda blocks: F.pmod(F.xxhash64("set_id"), blocks)
    own = place(F.col("_blocks"))
    everywhere = F.transform(_each(F.col("_blocks")), lambda b: _side(b, b, False))
    sides = F.when(F.col("set_id") == F.col("_guide"), everywhere).otherwise(F.array(_side(own, own, False)))
    links = _compared(documents, members.select("doc_id", "set_id", "family", sides.alias("_sides")))

    # A set tied to the guide has it as its key, as no name is smaller.
    tied = members.where("_blocks > 1").join(links.distinct(), F.col("id") == F.col("set_id"))
    is_open = F.col("key") != F.col("_guide")
    open_sets = tied.where(is_open).groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_parts")).checkpoint()
    if not open_sets.isEmpty():
        part = place(F.col("_parts"))
        first = F.transform(_each(F.col("_blocks")), lambda b: _side(part, b, False))
        second = F.transform(_each(F.col("_parts")), lambda p: _side(p, own, True))
        rest = tied.join(open_sets, "family").select(
            "doc_id", "set_id", "family", F.when(is_open, F.concat(first, second)).otherwise(second).alias("_sides")
        )
        links = links.unionByName(_compared(documents, rest))
    return connected_labels(links)


@contextmanager
def _short_batches(spark: SparkSession) -> Iterator[None]:
    """Texts run through Python in short batches, as each is held in memory; the session's own size then returns."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, one row per input row.

    `documents` needs doc_id and text; further columns are ignored. component_id is
    the smallest doc_id that a document reaches by links, itself included. A
    document without words or text has no shingles and links with nothing, not even
    with another row of its own doc_id.
    """
    documents = documents.select("doc_id", "text")
    with _short_batches(documents.sparkSession):
        sets = shingle_sets(documents).checkpoint()
        total = sets.agg(F.sum("n_shingles")).first()[0] or 0
        first = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        spark = documents.sparkSession
        with _known_to_tasks(spark, _bit_map(first.select(_slot("doc_id").alias("slot")))) as firsts:
            with _known_to_tasks(spark, common_shingles(documents, total, firsts)) as common:
                ties = _ties(_matches(_prefixes(documents, common, firsts))).checkpoint()
        families = connected_labels(ties).join(first, F.col("id") == F.col("set_id")).select(
            "doc_id", "set_id", F.col("label").alias("family")
        )
        labels = _family_labels(documents, families)
    named = first.join(labels, F.col("id") == F.col("set_id"), "left").select(
        "set_id", "doc_id", F.coalesce("label", "set_id").alias("_class")
    )
    components = named.groupBy("_class").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(components, "_class").select("set_id", "component_id")
    return sets.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _ties(matches: DataFrame) -> DataFrame:
    """Pairs as memberships: both sets of a pair belong to a key named after the second."""
    return matches.select(F.explode(F.array("one", "other")).alias("id"), F.col("other").alias("key")).distinct()


def _whole_texts(documents: DataFrame, wanted: DataFrame, slots: Broadcast) -> DataFrame:
    """The wanted rows, each with the texts of the documents that have its doc_id.

    `slots`, a bit map of their hashed ids, drops most other texts where they are
    read; the join then decides.
    """

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted_here = _marked(slots.value, batch.column("_slot").to_numpy())
            yield batch.filter(pa.array(wanted_here)).select(["doc_id", "text"])

    texts = documents.withColumn("_slot", _slot("doc_id")).mapInArrow(likely, documents.schema)
    return texts.join(wanted, "doc_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """`documents` with one document of each component left, the one with the smallest doc_id; all columns stay.

    Repeated rows of that document become one; documents without words all stay.
    """
    # Missing ids are equal inside a struct. With one key for both steps, whole texts are shuffled once.
    key = F.struct("doc_id").alias("_key")
    kept = link_near_duplicates(documents).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(key)
    return (
        documents.select("*", key, F.xxhash64("text").alias("_text")).join(kept, "_key", "left_semi")
        .dropDuplicates(["_key", "_text"]).select(*documents.columns)
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every stored document."""
    return link_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
