"""Leading eigenpairs of a symmetric matrix.

Householder reflections make the matrix tridiagonal, Sturm counts bisect the wanted eigenvalues
out of it, and inverse iteration finds their vectors, kept orthogonal within clusters of close
eigenvalues.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3
ITERATIONS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit reflection vectors that lead there."""
    a = np.array(matrix, np.float64)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny ** 0.5
    below, q = np.zeros(len(at), np.int64), np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate(([0.0], off))):
        q = d - at - e * e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        below += q < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, bisected until no double lies between the bounds."""
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, np.nextafter((diagonal + reach).max(), np.inf))
    above = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low < np.finfo(float).eps * np.abs(diagonal).max())):
            return middle
        smaller = sturm_counts(diagonal, off, middle) <= above
        low, high = np.where(smaller, middle, low), np.where(smaller, high, middle)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order and their unit vectors, one per column."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, count)
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(whole).sum(axis=1).max() or 1.0
    vectors, random = np.zeros((len(matrix), count)), np.random.default_rng(1)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            first = k
        close = vectors[:, first:k]
        # A shift of a few rounding errors keeps the system solvable and equal eigenvalues apart.
        shifted = whole - np.eye(len(whole)) * (value + (k - first + 1) * 4 * np.finfo(float).eps * norm)
        y = random.normal(size=len(whole))
        for _ in range(ITERATIONS):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for _ in range(2):
                y -= close @ (close.T @ y)
        vectors[:, k] = y / np.linalg.norm(y)
    for k in reversed(range(len(reflections))):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors
