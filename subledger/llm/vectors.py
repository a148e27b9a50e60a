"""Helpers for tables of vectors: which rows can be compared, and their numbers as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for a vector without missing, infinite or undefined components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def one_row_each(rows: DataFrame, key: str) -> DataFrame:
    """One row for each value of `key`, the smallest by its other columns in order; rows without a key go."""
    others = [c for c in rows.columns if c != key]
    return (
        rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
        .select(key, *[F.col("_row")[c].alias(c) for c in others])
    )


def matrix(vectors: pa.Array, width: int, kind: type) -> np.ndarray:
    """List vectors as rows of `width` numbers; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width), dtype=kind)
    out[np.arange(width)[None, :] < lengths[:, None]] = values
    return out
