"""Shared helpers for embedding operators: vector validation, normalization and cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    lit,
)

from touchline.llm.batches import list_array_to_matrix


def is_valid_vector(column: str) -> Column:
    """Check that cosine similarity is defined: the vector is not null, empty or zero, and has no null or non-finite values."""
    max_abs = greatest(F.abs(array_max(column)), F.abs(array_min(column)))
    # When the value is absent, array_contains returns null if and only if the array has a null element.
    has_no_missing = ~array_contains(col(column).cast("array<double>"), float("nan"))
    return coalesce(
        (max_abs > 0) & (max_abs < float("inf")) & has_no_missing, lit(False)
    )


def rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 and scale them by powers of two, preventing overflow without changing cosines."""
    values = list_array_to_matrix(vectors).astype(np.float64)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def units(values: np.ndarray) -> np.ndarray:
    """L2-normalize vectors and cast them to float32, which is precise enough for candidate generation."""
    return (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity along the last axis. Equal vectors give bit-identical results regardless of position."""
    return (left * right).sum(axis=-1) / np.sqrt(
        (left * left).sum(axis=-1) * (right * right).sum(axis=-1)
    )
