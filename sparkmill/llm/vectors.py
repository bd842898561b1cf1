"""Reading a column of embedding vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is not null and every component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, not all zero, and every component a finite number."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def width(vectors: DataFrame, vector: str) -> int:
    """The longest vector's length; shorter ones count as filled up with zeros."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 1


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """One row per vector in double precision, scaled to length one."""
    lists = column.cast(pa.large_list(pa.float64()))
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))
