"""Training sequences in a keyed random order, as binary shards.

Token ids are packed into sequences of one length. A Feistel network keyed by
the seed permutes the sequence numbers; numbers that fall outside the range walk
on through the network until they are inside, so each sequence gets exactly one
slot and no shuffled list is ever stored. Every shard holds the same number of
slots in order, and every sequence the same number of bytes, so training reads
shards from start to end and resumes at any step from its number alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_bpe import SPLIT_PATTERN, encoder_for, read_ranks

SEQUENCE_TOKENS = 512
SHARD_SEQUENCES = 2048
_ROUNDS = 4


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit mixer."""
    x = values ^ np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The slot of each number in a keyed permutation of 0 .. total-1."""
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = [int.from_bytes(hashlib.sha256(f"{seed}:{r}".encode()).digest()[:8], "big") for r in range(_ROUNDS)]
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), dtype=bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[outside] = left << np.uint64(half) | right
        outside = out >= total
    return out.astype(np.int64)


def token_sequences(documents: DataFrame, length: int = SEQUENCE_TOKENS, ranks_path: str | None = None) -> DataFrame:
    """One row per sequence of `length` ids, as little-endian 16- or 32-bit numbers in `tokens`.

    `documents` needs text. Each non-empty text is followed by an end mark, the
    first id after the vocabulary; texts run on from sequence to sequence, and end
    marks fill the last sequence of a partition.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder_for(ranks.value)
        vocabulary = bpe.ranks
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}).encode_to_numpy
        end = max(vocabulary.values()) + 1
        kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
        rest = np.empty(0, dtype=kind)

        def ids_of(text: str) -> np.ndarray:
            try:
                return encode(text).astype(kind)
            except ValueError:  # the faster encoder gives up on very long white space
                return np.array(bpe.encode(text), dtype=kind)

        for batch in batches:
            parts = [rest]
            for text in batch.column(0):
                if text := text.as_py():
                    parts += [ids_of(text), np.array([end], dtype=kind)]
            stream = np.concatenate(parts)
            whole = len(stream) // length * length
            rest = stream[whole:]
            yield _rows(stream[:whole], length)
        if len(rest):
            yield _rows(np.concatenate([rest, np.full(length - len(rest), end, dtype=kind)]), length)

    return documents.select("text").mapInArrow(packed, "tokens binary")


def _rows(stream: np.ndarray, length: int) -> pa.RecordBatch:
    stride = length * stream.itemsize
    offsets = np.arange(len(stream) // length + 1, dtype=np.int32) * stride
    column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(stream.tobytes())])
    return pa.RecordBatch.from_arrays([column], ["tokens"])


def training_shards(
    documents: DataFrame, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES, seed: int = 7,
    ranks_path: str | None = None,
) -> DataFrame:
    """All sequences of the documents in training order, one row per shard.

    Returns shard, first_slot, sequences, stride (bytes of a sequence) and data,
    in which the sequence of slot s starts at byte (s - first_slot) * stride.
    Every shard but the last holds `shard_sequences` sequences. Documents without
    text add nothing; without any text there are no shards.
    """
    numbered = token_sequences(documents, length, ranks_path).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    shards = max(1, -(-total // shard_sequences))

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, seed))

    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    slotted = (
        numbered.withColumn("_part", part).join(F.broadcast(before), "_part")
        .select(slot_of(number).alias("slot"), "tokens")
        .withColumn("shard", F.expr(f"cast(slot div {shard_sequences} as int)"))
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, parts = None, []
        for batch in batches:
            first = batch.column("slot")[0].as_py() if first is None and len(batch) else first
            parts += batch.column("tokens").to_pylist()
        if parts:
            yield pa.RecordBatch.from_pylist([{
                "shard": first // shard_sequences, "first_slot": first, "sequences": len(parts),
                "stride": len(parts[0]), "data": b"".join(parts),
            }], schema=_SHARD)

    return (
        slotted.repartitionById(shards, "shard").sortWithinPartitions("slot")
        .mapInArrow(joined, "shard int, first_slot long, sequences int, stride int, data binary")
    )


_SHARD = pa.schema([
    ("shard", pa.int32()), ("first_slot", pa.int64()), ("sequences", pa.int32()), ("stride", pa.int32()), ("data", pa.binary()),
])


def read_sequence(shards: DataFrame, slot: int) -> bytes | None:
    """The bytes of one sequence, found from its slot alone; None beyond the last."""
    at = (F.lit(slot) - F.col("first_slot")) * F.col("stride")
    row = shards.where((F.col("first_slot") <= slot) & (F.col("first_slot") + F.col("sequences") > slot)).select(
        F.substring("data", at.cast("int") + 1, F.col("stride"))
    ).first()
    return bytes(row[0]) if row else None


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents as binary shards in training order."""
    return training_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
