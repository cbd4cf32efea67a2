"""Vectors of whole numbers as matrices, and back as columns of lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components are held to this size, so that sums of 64 squared differences fit 64 bits.
LARGEST = 1 << 27


def all_finite(vector: str) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    parts = F.col(vector).cast("array<double>")
    return F.col(vector).isNotNull() & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def matrix(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """One row for each list of numbers; a shorter one ends in zeros."""
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), dtype=kind)
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def floors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, taken as a double."""
    return np.clip(np.floor(scale * matrix(column, width, np.float64)), -LARGEST, LARGEST).astype(np.int64)


def lists(values: np.ndarray) -> pa.Array:
    """A column of lists, one for each row of a matrix."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def whole_sum(column: str) -> Column:
    """The sum of a column of whole numbers; one above 64 bits becomes the largest that fits."""
    return F.least(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(2**63 - 1)).cast("long")
