"""Embedding columns as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(rows: DataFrame, vector_col: str) -> int:
    """The most common number of entries (the larger of two equally common ones); 0 without vectors."""
    sizes = rows.select(F.size(vector_col).alias("size")).where("size > 0").groupBy("size").count()
    found = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found["size"] if found else 0


def finite_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a column of double lists that hold ``length`` finite numbers, and these as a matrix."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(column.take(pa.array(rows))).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    matrix = np.asarray(flat, np.float64).reshape(len(rows), length)
    finite = np.isfinite(matrix).all(axis=1)
    return rows[finite], matrix[finite]
