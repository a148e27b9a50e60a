"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

A pre-token is a linked list of byte pieces. Each neighbouring pair that the
vocabulary can merge waits in the bucket of its rank; a two-level bitmap shows
which buckets hold anything, so the next rank is found by two find-first-set
steps however long the pre-token is. Entries whose pair has changed meanwhile
are skipped when they surface. The work per merge does not grow with the
pre-token, apart from the heap of one bucket.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
_WORD = 256  # ranks per word of the lower bitmap
CACHED_PIECES = 700_000  # pre-tokens an encoder remembers before it starts afresh
CACHED_LENGTH = 64  # longest pre-token worth remembering


class RankQueue:
    """List positions in buckets by merge rank, under a two-level bitmap of the buckets in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
        else:
            self.fill(rank, [position])

    def fill(self, rank: int, positions: list[int]) -> None:
        """Starts a bucket with ascending positions."""
        self.buckets[rank] = positions
        word, bit = divmod(rank, _WORD)
        self.words[word] = self.words.get(word, 0) | 1 << bit
        self.top |= 1 << word

    def lowest(self) -> int:
        """The lowest rank in use, found from the lowest set bit of each level."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        return word * _WORD + (bits & -bits).bit_length() - 1

    def retire(self, rank: int) -> None:
        """Clears the bit of an emptied bucket."""
        word, bit = divmod(rank, _WORD)
        self.words[word] ^= 1 << bit
        if not self.words[word]:
            self.top ^= 1 << word


class ByteBPE:
    """Encoder and decoder for a vocabulary given as ranks of byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.pieces}
        self.split = regex.compile(pattern).findall
        self.pair_ranks = np.full(1 << 16, -1, dtype=np.int64)
        for piece, rank in ranks.items():
            if len(piece) == 2:
                self.pair_ranks[piece[0] << 8 | piece[1]] = rank
        self._seen: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_lines(cls, lines: bytes) -> ByteBPE:
        """Reads a rank file: a base64 byte string and its rank on each line."""
        return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())})

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each of some non-empty pre-tokens, which share one queue but never merge with each other."""
        ranks, data = self.ranks, b"".join(pieces)
        n, lengths = len(data), np.array([len(p) for p in pieces])
        ends = lengths.cumsum()
        stop = np.repeat(ends, lengths).tolist()  # end of the pre-token that holds a position
        after = list(range(1, n + 1))
        first = np.arange(-1, n - 1)
        first[ends - lengths] = -1
        before = first.tolist()
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
        pairs = np.full(n, -1, dtype=np.int64)
        pairs[:-1] = self.pair_ranks[codes[:-1] << 8 | codes[1:]]
        pairs[ends - 1] = -1
        waiting = pairs.tolist()  # rank for which the pair that starts here waits now
        queue = RankQueue()
        order = np.argsort(pairs, kind="stable")
        order = order[np.searchsorted(pairs[order], 0):]
        for group in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1) if len(order) else []:
            queue.fill(int(pairs[group[0]]), group.tolist())
        push = queue.push
        while queue.top:
            rank = queue.lowest()
            bucket = queue.buckets[rank]
            next_rank = rank
            while bucket and next_rank >= rank:  # a merge may make a pair of lower rank, which goes first
                i = heappop(bucket)
                if waiting[i] != rank:  # stale
                    continue
                gone = after[i]
                after[i] = following = after[gone]
                waiting[gone] = waiting[i] = -1
                if following < stop[i]:
                    before[following] = i
                    new = ranks.get(data[i:after[following]])
                    if new is not None:
                        waiting[i] = new
                        push(new, i)
                        next_rank = new
                j = before[i]
                if j >= 0:
                    new = ranks.get(data[j:following])
                    if new is None:
                        waiting[j] = -1
                    else:
                        waiting[j] = new
                        push(new, j)
                        if new < next_rank:
                            next_rank = new
            if not bucket:
                queue.retire(rank)
        out, i = [], 0
        for end in ends.tolist():
            ids = []
            while i < end:
                ids.append(ranks[data[i:after[i]]])
                i = after[i]
            out.append(tuple(ids))
        return out

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; surrogates, which UTF-8 cannot hold, count as question marks."""
        if len(self._seen) > CACHED_PIECES:
            self._seen.clear()
        pieces = self.split(text)
        tokens = list(map(self._seen.get, pieces))
        if None in tokens:
            new = list({p for p, t in zip(pieces, tokens) if t is None})
            found = dict(zip(new, self.encode_pieces([p.encode("utf-8", "replace") for p in new])))
            tokens = [found[p] if t is None else t for p, t in zip(pieces, tokens)]
            self._seen.update((p, t) for p, t in found.items() if len(p) <= CACHED_LENGTH)
        return list(chain.from_iterable(tokens))

    def notation(self, ids: list[int]) -> str:
        """The ids in decimal, joined by spaces."""
        return " ".join(map(self.decimals.__getitem__, ids))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


_ENCODERS: dict[str, ByteBPE] = {}


def encoder_for(lines: bytes) -> ByteBPE:
    """The encoder of a rank file's content, built once per Python worker so that its memory of pre-tokens lasts."""
    name = hashlib.sha256(lines).hexdigest()
    if name not in _ENCODERS:
        _ENCODERS[name] = ByteBPE.from_lines(lines)
    return _ENCODERS[name]


def read_ranks(ranks_path: str | None = None) -> bytes:
    """The content of a rank file; by default that of RANKS_FILE in the folder TOKENIZER_DIR names."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode_documents(
    documents: DataFrame, ranks_path: str | None = None, with_ids: bool = True, keep_pieces: bool = False
) -> DataFrame:
    """Token ids of every document and proof that they decode to its text, one row per input row.

    `documents` needs doc_id and text; further columns are ignored, and a missing
    text counts as empty. Returns doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by spaces), decoded_sha256 (of the decoded bytes) and, unless
    `with_ids` is off, token_ids. With `keep_pieces` a Python worker remembers the
    pre-tokens it has met from task to task, which saves time and holds up to about
    200 MB until the worker ends.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = T.StructType([
        documents.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
        *([T.StructField("token_ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder_for(ranks.value)
        for batch in batches:
            counts, ids_digests, text_digests, tokens = [], [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(bpe.notation(ids).encode()).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if with_ids:
                    tokens.append(pa.array(ids, pa.int32()))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            if with_ids:
                offsets = pa.array([0, *_running(counts)], pa.int32())
                columns.append(pa.ListArray.from_arrays(offsets, pa.concat_arrays(tokens) if tokens else pa.array([], pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, schema.names)
        if not keep_pieces:
            _ENCODERS.clear()

    return documents.select("doc_id", "text").mapInArrow(encoded, schema)


def _running(counts: list[int]) -> Iterator[int]:
    total = 0
    for n in counts:
        total += n
        yield total


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every stored document."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_ids=False, keep_pieces=True)
