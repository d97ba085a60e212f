"""Embedding columns as matrices of integers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 26


def is_whole(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def vector_size(vectors: DataFrame, column: str) -> int:
    """The number of components of the vectors, 0 if there are none."""
    first = vectors.select(F.size(column)).first()
    return first[0] if first else 0


def integer_matrix(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of all components, a row for each vector.

    Fails if a vector has another size or a component that leaves no room for exact sums.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) and set(np.unique(column.value_lengths().to_numpy())) != {size}:
        raise ValueError(f"all vectors must have {size} components")
    numbers = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(numbers) and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // scale} are not supported")
    return numbers.astype(np.int64).reshape(-1, size)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two integer matrices.

    They are computed in the fastest number type that holds them, and all sums on the
    way, without rounding.
    """
    length = lambda m: float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max())) if len(m) else 0.0
    most = length(a) * length(b)
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
    return a.astype(kind) @ b.astype(kind).T
