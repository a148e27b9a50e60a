"""Conversations from messages that quote each other.

Mail and forum replies carry the text they answer behind '>' marks. The marks
give each passage's nesting level; a passage quoted once was written in the
message replied to. Passages are compared by a digest of their normalised words,
so line breaks and spacing may differ. Many messages may hold the same words:
what a reply quotes from further back tells them apart, and among those that are
still alike the last one sent before the reply counts. Links from replies to
originals are then followed up to the message that opened the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
_INTRODUCTION = re.compile(r"^(?:On|Am|Le|El)\b.{0,300}(?:wrote|schrieb|écrit|escribió)\s*:\s*$", re.I)


def passages(text: str | None) -> list[tuple[int, str]]:
    """(quote level, passage) in order; a passage is a run of filled lines on one level, 0 being the writer's own."""
    out: list[tuple[int, list[str]]] = []
    fresh = True
    for line in (text or "").splitlines():
        marks = _MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        content = line[marks.end():] if marks else line
        if not content.strip():
            fresh = True
            continue
        if fresh or out[-1][0] != level:
            out.append((level, []))
            fresh = False
        out[-1][1].append(content.rstrip())
    joined = [(level, "\n".join(lines)) for level, lines in out]
    introduces = lambda i: i + 1 < len(joined) and joined[i + 1][0] > joined[i][0] and _INTRODUCTION.match(joined[i][1])
    return [p for i, p in enumerate(joined) if not introduces(i)]


def passage_digest(passage: str) -> int:
    """64-bit digest of a passage's lower-case words."""
    return int.from_bytes(hashlib.blake2b(" ".join(passage.lower().split()).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _key(*parts: object) -> int:
    return passage_digest(repr(parts))


def _in_context(row: list[tuple[int, int, int]], level: int) -> Iterator[tuple[int, int]]:
    """(key, length) of each passage on a level together with the closest one before and after it that it answers."""
    for ordered in (row, row[::-1]):
        answered = None
        for at, digest, length in ordered:
            if at == level + 1:
                answered = digest
            elif at == level and answered is not None:
                yield _key("answer", digest, answered), length


def _by_depth(row: list[tuple[int, int, int]], first: int) -> list[int]:
    """For each further level, a key of all passages from level `first` down to it; the last key also says that none follow."""
    levels: dict[int, list[int]] = {}
    for at, digest, _ in row:
        if at >= first:
            levels.setdefault(at - first, []).append(digest)
    keys = [0]
    for at in sorted(levels):
        keys.append(_key("levels", keys[-1], at, sorted(levels[at])))
    return [*keys[1:], _key("end", keys[-1])]


def held_keys(row: list[tuple[int, int, int]]) -> set[int]:
    """Keys under which replies find a message, from the (level, digest, length) of its passages."""
    if not row:
        return set()
    return {*_by_depth(row, 0), *(k for k, _ in _in_context(row, 0)), *(_key(at, digest) for at, digest, _ in row)}


def sought_keys(row: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(key, rank, length) of what the message that a reply answers may hold; the highest rank found decides.

    Quotes lie one level deeper in the reply than in that message. In order of
    rank: all passages on as many levels as possible, a passage with what it
    answered, all that its writer wrote, a passage. Where the reply kept only older
    passages, a message that quotes them or their writer's stands in for it.
    """
    quoted = [p for p in row if p[0]]
    if not quoted:
        return []
    first = min(at for at, _, _ in quoted)
    return [
        *((key, 2 if n == 1 else n + 2, 0) for n, key in enumerate(_by_depth(row, 1), 1)),
        *((key, 3, length) for key, length in _in_context(row, 1)),
        *((_key(at - 1, digest), int(at == 1), length) for at, digest, length in quoted if at == first),
        *((_key(0, digest), 1 - at, length) for at, digest, length in quoted if at > 1),
    ]


def _parsed(messages: DataFrame) -> DataFrame:
    """message_id, sent, body (own passages), `held` and `sought` keys."""
    sought = pa.list_(pa.struct([("key", pa.int64()), ("rank", pa.int32()), ("length", pa.int32())]))
    schema = T.StructType([
        messages.schema["message_id"], messages.schema["sent"], T.StructField("body", T.StringType()),
        T.StructField("held", T.ArrayType(T.LongType())),
        T.StructField("sought", T.ArrayType(T.StructType([
            T.StructField("key", T.LongType()), T.StructField("rank", T.IntegerType()), T.StructField("length", T.IntegerType())
        ]))),
    ])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passages(x.as_py()) for x in batch.column(2)]
            digests = [[(at, passage_digest(p), len(p)) for at, p in row] for row in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(["\n\n".join(p for at, p in r if at == 0) for r in rows], pa.string()),
                pa.array([sorted(held_keys(r)) for r in digests], pa.list_(pa.int64())),
                pa.array([[dict(zip(("key", "rank", "length"), k)) for k in sought_keys(r)] for r in digests], sought),
            ], schema.names)

    return messages.select("message_id", "sent", "text").mapInArrow(parsed, schema)


def _found(parsed: DataFrame) -> DataFrame:
    """message_id, rank, length and `_original` (key, sent, message_id): the last message sent before that holds a sought key.

    Held and sought keys are put in one order of key and time, which is cut into
    stretches of similar size, so a key that very many messages share is spread
    over tasks. Each task passes the last holder down its stretch; where a stretch
    starts with replies, the last holder of the stretches before it counts.
    """
    order = ["key", "sent", "holds", "message_id"]
    dated = parsed.where(F.col("sent").isNotNull())
    held = dated.select(F.explode("held").alias("key"), "sent", F.lit(True).alias("holds"), "message_id")
    sought = dated.select("sent", F.lit(False).alias("holds"), "message_id", F.explode("sought").alias("_s")).select("*", "_s.*").drop("_s")
    rows = (
        held.unionByName(sought, allowMissingColumns=True).select(*order, "rank", "length")
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    # One row per partition, so a single ordered window and a broadcast are bounded.
    lasts = rows.groupBy("_part").agg(F.max(F.when(F.col("holds"), F.struct("key", "sent", "message_id"))).alias("_last"))
    before = lasts.select("_part", F.max("_last").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    schema = T.StructType([
        *(rows.schema[c] for c in ("message_id", "key", "rank", "length", "_part")),
        *(T.StructField(f"_{c}", rows.schema[c].dataType) for c in ("key", "sent", "message_id")),
    ])

    def passed_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*last, batch]).combine_chunks()
            holds = table["holds"].to_numpy()
            at = np.maximum.accumulate(np.where(holds, np.arange(len(holds)), -1))
            if len(at) and at[-1] >= 0:
                last = table.slice(at[-1], 1).to_batches()
            replies = np.flatnonzero(~holds)
            holders = table.take(pa.array(at[replies], mask=at[replies] < 0))
            own = table.take(pa.array(replies))
            columns = [own[c] for c in ("message_id", "key", "rank", "length", "_part")] + [holders[c] for c in ("key", "sent", "message_id")]
            yield from pa.Table.from_arrays(columns, schema.names).to_batches()

    holder = F.when(F.col("_key").isNotNull(), F.struct(F.col("_key").alias("key"), F.col("_sent").alias("sent"), F.col("_message_id").alias("message_id")))
    return (
        rows.mapInArrow(passed_down, schema).join(F.broadcast(before), "_part")
        .select("message_id", "key", "rank", "length", F.coalesce(holder, "_before").alias("_original"))
        .where(F.col("_original.key") == F.col("key"))
    )


def _with_roots(links: DataFrame) -> DataFrame:
    """Adds `conversation_id` and `depth`: the first message above each one, and how many replies lie between.

    Every round doubles the distance each message looks up, so a chain of n
    replies takes about log2(n) rounds; messages that have reached their first one
    take no further part. Each round is checkpointed.
    """
    reply = F.col("parent_id").isNotNull()
    reached = links.select(
        "message_id", F.coalesce("parent_id", "message_id").alias("_up"), reply.cast("int").alias("depth"), reply.alias("_open")
    ).checkpoint()
    while not reached.where("_open").isEmpty():
        above = reached.where("depth > 0").select(
            F.col("message_id").alias("_up"), F.col("_up").alias("_top"), F.col("depth").alias("_more")
        )
        moved = reached.where("_open").join(above, "_up", "left").select(
            "message_id", F.coalesce("_top", "_up").alias("_up"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_top").isNotNull().alias("_open"),
        )
        reached = reached.where("not _open").unionByName(moved).checkpoint()
    return links.join(reached.drop("_open").withColumnRenamed("_up", "conversation_id"), "message_id")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, in reply order within their conversations.

    `messages` needs message_id, sent (anything that orders messages in time) and
    text; further columns are ignored. A reply hangs on the last message sent
    before it that holds everything it quotes, or else as much of it as can be told
    (see `sought_keys`), at least one passage; all other messages open
    conversations. Returns conversation_id (id of the opening
    message), depth (0 for that message), message_id, parent_id, sent and text,
    sorted by conversation, depth and time. Rows without message_id are left out,
    and of rows that share one the first sent counts. A missing text is empty.
    """
    parsed = (
        _parsed(messages.where(F.col("message_id").isNotNull()))
        .groupBy("message_id").agg(F.min(F.struct("sent", "body", "held", "sought")).alias("_m"))
        .select("message_id", "_m.*").checkpoint()
    )
    parents = _found(parsed).groupBy("message_id").agg(
        F.max(F.struct("rank", "length", "_original.sent", "_original.message_id")).getField("message_id").alias("parent_id")
    )
    links = parsed.join(parents, "message_id", "left").select("message_id", "parent_id", "sent", F.col("body").alias("text")).checkpoint()
    return _with_roots(links).select("conversation_id", "depth", "message_id", "parent_id", "sent", "text").orderBy(
        "conversation_id", "depth", "sent", "message_id"
    )
