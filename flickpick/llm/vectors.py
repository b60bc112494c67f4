"""Columns of number lists as matrices, for work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F


def is_finite(vector: str) -> Column:
    """True where vector is a list of numbers, without null, NaN or infinite entries."""
    inside = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.col(vector).isNotNull() & inside


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per list; lists shorter than width count as ending in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows
