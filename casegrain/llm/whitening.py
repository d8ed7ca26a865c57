"""Whitened principal components of embeddings.

Vectors are rounded down to a grid, each distinct grid point counts once, and the covariance of
these points is summed in tasks. Its leading eigenvectors, a matrix whose size depends on the
vectors' length alone, go to all tasks, which project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.eigen import leading_eigenpairs
from casegrain.llm.vectors import finite_vectors, usual_length
from casegrain.llm.work import saved
from casegrain.session import ship_package

GRID = 64
WIDTHS = (1, 2, 4, 8)
SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def grid_points(matrix: np.ndarray) -> np.ndarray:
    return np.floor(GRID * matrix).astype(np.int64)


def packed(points: np.ndarray) -> list[bytes]:
    """Each point's numbers in the fewest bytes that hold them all, so equal points are equal bytes."""
    most = np.abs(points).max(axis=1, initial=0)
    width = np.select([most < 1 << 8 * w - 1 for w in WIDTHS[:-1]], WIDTHS[:-1], WIDTHS[-1])
    codes = [b""] * len(points)
    for w in WIDTHS:
        chosen = np.flatnonzero(width == w)
        raw, size = points[chosen].astype(f"<i{w}").tobytes(), w * points.shape[1]
        for k, row in enumerate(chosen.tolist()):
            codes[row] = raw[k * size:(k + 1) * size]
    return codes


def unpacked(codes: list[bytes], length: int) -> np.ndarray:
    """Points in any order."""
    by_width = [b"".join(c for c in codes if len(c) == w * length) for w in WIDTHS]
    return np.concatenate([np.frombuffer(raw, f"<i{w}").reshape(-1, length).astype(np.int64)
                           for w, raw in zip(WIDTHS, by_width)])


def _summed(points: DataFrame, length: int, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up ``terms`` of blocks of points: in each task first, then place by place in Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            here = terms(unpacked(batch.column(0).to_pylist(), length))
            total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = points.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def _products(centred: np.ndarray) -> np.ndarray:
    """The number of rows, their sums and the upper triangle of their products."""
    return np.concatenate(([len(centred)], centred.sum(axis=0), (centred.T @ centred)[np.triu_indices(centred.shape[1])]))


def _covariance(sums: np.ndarray, length: int) -> np.ndarray:
    n, mean = sums[0], sums[1:length + 1] / sums[0]
    upper = np.zeros((length, length))
    upper[np.triu_indices(length)] = sums[length + 1:] / n
    return upper + np.triu(upper, 1).T - np.outer(mean, mean)


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance one.

    One row per input row and component, numbered from 1 by falling variance: ``whitened``,
    ``explained`` (the component's share of the whole variance) and, equal for all components,
    ``n`` (distinct grid points), ``deviation`` (the squared distance of n times the point from
    the points' sum; NULL beyond 64 bits) and ``identity_error`` (how far the covariance of the
    whitened points is from the identity).

    Left out are vectors that are NULL, hold NULL or non-finite entries, or have another length
    than most. Repeated rows each have their result. Where points don't vary at all along a
    component, ``whitened`` is NULL. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    given = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = usual_length(given, "vector")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed(grid_points(finite_vectors(batch.column(0), length)[1])), pa.binary())], ["point"])

    points = saved(given.select("vector").mapInArrow(pack, "point binary").distinct(), "points")
    totals = _summed(points, length, lambda x: np.concatenate(([len(x)], x.sum(axis=0))), "long")
    if not len(totals):
        return spark.createDataFrame([], SCHEMA)
    n, total = int(totals[0]), totals[1:]

    whole, rest = total // n, total % n / n

    def centred(x: np.ndarray) -> np.ndarray:
        """Distances from the mean, of which the whole numbers are subtracted first, without rounding."""
        return (x - whole) - rest

    covariance = _covariance(_summed(points, length, lambda x: _products(centred(x)), "double"), length)
    variance = float(np.trace(covariance))
    values, vectors = leading_eigenpairs(covariance, min(components, length))
    varying = values > length * np.finfo(float).eps * variance
    projection = vectors / np.sqrt(np.where(varying, values, np.nan))
    used, kept = projection[:, varying], int(varying.sum())
    after = _summed(points, length, lambda x: _products(centred(x) @ used), "double")
    error = float(np.abs(_covariance(after, kept) - np.eye(kept)).max()) if kept else None
    explained = values / variance if variance else np.full(len(values), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = finite_vectors(batch.column(1), length)
            x = grid_points(matrix)
            apart = n * x - total
            # Sums of 64-bit products are right wherever the true sum fits, whatever overflows on the way.
            deviation = pa.array((apart * apart).sum(axis=1), mask=(apart.astype(float) ** 2).sum(axis=1) >= 2 ** 63)
            row, component = np.divmod(np.arange(len(x) * len(values)), len(values))
            whitened = (centred(x) @ projection).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places[row])), pa.array((component + 1).astype(np.int32)),
                 pa.array(np.full(len(row), n)), deviation.take(pa.array(row)), pa.array(whitened, from_pandas=True),
                 pa.array(explained[component], from_pandas=True), pa.array([error] * len(row), pa.float64())],
                [field.split()[0] for field in SCHEMA.split(", ")])

    return given.mapInArrow(project, SCHEMA)
