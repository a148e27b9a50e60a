"""Counts that describe a text: the rules and both document models read them.

`with_statistics` makes one pass over the texts in Arrow batches and returns one
narrow row per document, so models are fitted and applied without touching a
text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WINDOW = 8  # words in a window that counts as repeated when it occurs twice

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (
    "log_words", "mean_word", "symbol_share", "upper_share", "digit_share", "punctuation_share", "bar_share",
    "exclamation_share", "other_share", "distinct_share", "top_word_share", "repeat_share", "dup_line_share",
    "words_per_line", "long_word_share", "adjacent_equal_share",
)

# Columns of a 256-entry byte histogram summed into one figure each.
_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_UPPER = np.arange(65, 91)
_DIGIT = np.arange(48, 58)
_PUNCTUATION = np.frombuffer(b".,;:?!'\"()-", dtype=np.uint8)
_OTHER = np.frombuffer(b"=_{}[]\\/@~^`+", dtype=np.uint8)


def repeated_window_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of `window` words found at least twice in the text (`window` a power of two).

    Windows get exact class numbers by doubling: two windows of 2k words are
    equal when both their halves are.
    """
    codes, span = ids, 1
    while span < window:
        if len(codes) <= span:
            return 0
        pairs = codes[:-span] * np.int64(len(ids) + 1) + codes[span:]
        values, codes = np.unique(pairs, return_inverse=True)
        if len(values) == len(codes):  # no two windows of this length agree, so no longer ones do
            return 0
        span *= 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The values of COUNTS and SHARES for one text; a missing text counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()  # on ASCII white space, exactly [\x20\x09-\x0D]
    n = len(words)
    if n == 0:
        return [0] * len(COUNTS), [0.0] * len(SHARES)
    histogram = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    chars = len(text)
    word_chars = chars - int(histogram[9:14].sum() + histogram[32])
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=n)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    lines = [x for x in data.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_window_words(ids)
    symbols = int(histogram[_SYMBOLS].sum())
    share = lambda which: float(histogram[which].sum()) / word_chars
    return [n, word_chars, symbols, dup_lines, repeated], [
        float(np.log1p(n)), word_chars / n, symbols / word_chars, share(_UPPER), share(_DIGIT), share(_PUNCTUATION),
        float(histogram[124]) / n, float(histogram[33]) / n, share(_OTHER), len(numbers) / n,
        float(np.bincount(ids).max()) / n, repeated / n, dup_lines / len(lines), n / len(lines),
        float(np.count_nonzero(lengths > 24)) / n, float(np.count_nonzero(ids[1:] == ids[:-1])) / n,
    ]


def with_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, the COUNTS as longs and `features`, the SHARES as an array of doubles."""
    schema = T.StructType(
        [documents.schema[key]]
        + [T.StructField(c, T.LongType()) for c in COUNTS]
        + [T.StructField("features", T.ArrayType(T.DoubleType()))]
    )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = [text_statistics(x.as_py()) for x in batch.column(1)]
            counts = np.array([r[0] for r in rows], dtype=np.int64).reshape(-1, len(COUNTS))
            features = np.array([r[1] for r in rows], dtype=np.float64).reshape(-1)
            offsets = pa.array(np.arange(len(rows) + 1) * len(SHARES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in counts.T), pa.ListArray.from_arrays(offsets, features)],
                [key, *COUNTS, "features"],
            )

    return documents.select(key, text).mapInArrow(batches, schema)


def feature_matrix(column: pa.Array) -> np.ndarray:
    """A `features` column as a matrix with one row per document."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(SHARES))
