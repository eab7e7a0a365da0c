"""Checking and reading columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for vectors that have a direction: not null, zero or empty, all components finite."""
    number = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a double matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def group_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])) if len(keys) else []
