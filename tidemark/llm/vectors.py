"""Vectors stored as arrays, as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector exists and has neither null, NaN nor infinite components."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")


def as_matrix(column: pa.Array, width: int, dtype=np.float64) -> np.ndarray:
    """One row for each vector without nulls; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.astype(dtype).reshape(-1, width)
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out
