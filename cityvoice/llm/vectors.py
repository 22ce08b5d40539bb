"""Embedding columns as tables of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Is there a vector, with a finite number in every place?"""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding, one row per vec_id; of several the greatest counts. Rows without a vec_id are left out."""
    best = F.max(F.struct("label", "embedding")).alias("best")
    return vectors.where("vec_id is not null").groupBy("vec_id").agg(best).select("vec_id", "best.*")


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as rows of doubles; shorter lists are filled up with zeros."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks] or [np.zeros(0)]).astype(np.float64)
    sizes = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in chunks] or [np.zeros(0, int)]).astype(int)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = flat
    return matrix
