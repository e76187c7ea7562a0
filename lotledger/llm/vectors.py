"""Helpers for embedding columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import whole


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite values."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid, equal-length vectors to a float64 matrix with one row per vector."""
    return (
        whole(vectors).flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def rescale(values: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale the largest magnitude to near 1 so squaring cannot overflow. Using a power of two keeps this exact."""
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=axis, keepdims=True))[1])
