"""The Merkle manifest, whitening and nearest vectors against plain versions, over small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from casegrain.llm import jobs, manifest, nearest_vectors, whitening
from casegrain.llm.eigen import leading_eigenpairs

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels, k):
    for level in levels[:-1]:
        first = k // 16 * 16
        yield "".join(level[first:k]), "".join(level[k + 1:first + 16])
        k //= 16


def _checked(docs):
    """All trees in memory, and each proof read off them."""
    groups = {}
    for doc in docs:
        groups.setdefault(doc[1], []).append((doc[0], _sha(*map(_field, doc[:5])), _sha(*map(_field, doc[:4] + doc[5:]))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = {name: _tree([leaf for _, leaf, _ in groups[name]]) for name in names}
    top = _tree([trees[name][-1][0] for name in names])
    for place, name in enumerate(names):
        for k, (doc_id, leaf, node) in enumerate(groups[name]):
            proof = [*_siblings(trees[name], k), *_siblings(top, place)]
            for before, after in proof:
                node = _sha(before, node, after)
            yield (doc_id, leaf, trees[name][-1][0], top[-1][0], _sha(*(a + b for a, b in proof)), node, node == top[-1][0])


def test_manifest_proofs_equal_those_of_trees_in_memory(spark):
    sizes = {None: 3, "": 1, "a": 16, "é": 17, "b": 300, "lone": 1}
    docs = [(k, source, None if k % 3 else "en", k, f"Text {k}", f"text {k}" if k % 5 == 0 else f"Text {k}")
            for source, size in sizes.items() for k in range(size)]
    docs += [(7, "b", None, 7, "Text 7", "Text 7")] * 2 + [(None, "b", None, None, None, None), (None, "b", "de", 0, "", None)]
    docs += [(k, f"small {k}", None, None, None, None) for k in range(20)]
    found = jobs.checked_against_manifest(spark.createDataFrame(docs, DOCS))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_checked(docs), key=repr)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "A", "A")], DOCS)
    row = jobs.checked_against_manifest(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == _sha("")
    assert jobs.checked_against_manifest(one.limit(0)).count() == 0


def test_manifest_proves_only_what_is_asked_and_keeps_extra_columns(spark):
    rows = spark.range(40).selectExpr("id doc_id", "'s' source", "sha2(string(id), 256) leaf", "id * 2 as height", "'x' path")
    built = manifest.build_manifest(rows)
    found = manifest.prove(built, built.leaves.where("row.doc_id in (3, 39)"))
    found = found.withColumn("root", manifest.folded(F.col("digest"), F.col("path"))).collect()
    assert {(r.row.doc_id, r.row.height, r.root) for r in found} == {(3, 6, built.root), (39, 78, built.root)}


@pytest.mark.parametrize("matrix", [np.eye(20), np.zeros((5, 5)), np.ones((9, 9)), np.diag([3.0, 3, 3, 1, 1]),
                                    np.cov(np.random.default_rng(1).normal(size=(40, 300)))])
def test_leading_eigenpairs(matrix):
    count = min(16, len(matrix))
    values, vectors = leading_eigenpairs(matrix, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def _vectors(spark, rows, kind="float"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")


def test_whitening_equals_a_dense_computation(spark):
    random = np.random.default_rng(5)
    matrix = random.normal(size=(400, 20)) * np.linspace(3, 0.5, 20) + 7
    matrix[100:300] = matrix[99]  # many copies count once
    odd = [(900, None, 1), (901, [None] * 20, 1), (902, [float("nan")] * 20, 1), (903, [1.0], 1), (904, [float("inf")] * 20, None)]
    rows = [(k, v.tolist(), None) for k, v in enumerate(matrix)] + [(None, matrix[0].tolist(), 0)]
    found = whitening.whiten(_vectors(spark, rows + odd, "double")).toPandas()
    assert len(found) == 16 * 401 and sorted(found.component.unique()) == list(range(1, 17))
    x = np.floor(64 * matrix).astype(int) + 1_000_000
    points = np.unique(x, axis=0)
    n, total = len(points), points.sum(axis=0)
    centred = (n * points - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = ((n * x - total) / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = found.dropna(subset="vec_id").sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 16)), np.abs(expected), atol=1e-9)
    assert (got.deviation.to_numpy()[::16] == ((n * x - total) ** 2).sum(axis=1)).all() and (found.n == n).all()
    assert np.allclose(found.explained[:16].sort_values(ascending=False), values[::-1][:16] / values.sum()) and found.identity_error.max() < 1e-9


def test_whitening_without_variance_and_without_rows(spark):
    same = _vectors(spark, [(1, [0.5, 2.0], 0), (2, [0.5, 2.0], 0)])
    rows = whitening.whiten(same).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 0, None, None)] * 4
    assert whitening.whiten(same.limit(0)).count() == whitening.whiten(_vectors(spark, [(1, None, 0)])).count() == 0


def _nearest(ids, matrix, queries, most):
    """Exact neighbours by comparing everything."""
    for q in queries:
        scores = [(-float((matrix[q] * v).sum()), i) for i, v in zip(ids, matrix) if i != ids[q]]
        yield from ((ids[q], rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most]))


def test_small_tables_are_searched_whole(spark):
    random = np.random.default_rng(6)
    matrix = random.normal(size=(300, 8)) * random.uniform(0.1, 5, size=(300, 1))
    matrix[50:150] = matrix[49]  # ties between copies
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [0.0] * 8, 1), (903, [1.0], 1), (None, [9.0] * 8, 1), (0, matrix[0].tolist(), 1)]
    rows = _vectors(spark, [(k, v.tolist(), None) for k, v in enumerate(matrix)] + odd, "double")
    found = nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0 or vec_id > 899"), 7)
    got, expected = sorted(map(tuple, found.collect())), sorted(_nearest(range(300), matrix, range(0, 300, 20), 7))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=1e-12)


def test_fewer_rows_than_neighbours(spark):
    rows = _vectors(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (20, [1.0, 1.0], 0)])
    assert [tuple(r) for r in nearest_vectors.nearest_vectors(rows, rows.where("vec_id = 20")).collect()] == [(20, 1, 1, 1.0), (20, 2, 2, 1.0)]
    assert nearest_vectors.nearest_vectors(rows.limit(0), rows).count() == 0


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 4)])
def test_nine_tenths_of_the_nearest_vectors_are_found(spark, monkeypatch, lengths):
    monkeypatch.setattr(nearest_vectors, "SAMPLE_NUMBERS", 1 << 16)
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 100)
    random = np.random.default_rng(7)
    matrix = random.normal(size=(6000, 24)) + 2 * random.normal(size=(30, 24))[random.integers(0, 30, 6000)]
    matrix *= random.uniform(*lengths, size=(6000, 1)) / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = _vectors(spark, [(k, v.tolist(), None) for k, v in enumerate(matrix)], "double")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 50 = 0")).collect()}
    exact = {(q, i) for q, _, i, _ in _nearest(range(6000), matrix, range(0, 6000, 50), 20)}
    assert len(found) == len(exact) and len(found & exact) >= 0.9 * len(exact)
