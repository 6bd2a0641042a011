"""Whitened embeddings against a direct solution; all vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickmart.llm.embedding_whitening import refined_eigenvectors, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, explained string"


def _vectors() -> dict[int, list]:
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 2
    return {i: [float(x) for x in np.float32(row)] for i, row in enumerate(mixed)}


def test_equals_a_direct_solution(spark):
    vectors = _vectors()
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] * 6), (904, [math.inf] + [1.0] * 5), (905, [1.0, 2.0])]
    rows = [(i, v, 1, "x") for i, v in [*vectors.items(), (0, vectors[0]), *odd]]
    found = whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4), components=5, scale=64, offset=1000).collect()
    assert sorted(r["vec_id"] for r in found) == sorted([*vectors, 0])

    x = np.array([[math.floor(64 * c) + 1000 for c in vectors[i]] for i in [*vectors, 0]], dtype=np.int64)
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    whitened = {r["vec_id"]: r["whitened"] for r in found}
    signs = np.sign(np.array(whitened[1]) * expected[1])
    for place, i in enumerate(vectors):
        assert np.allclose(whitened[i], signs * expected[place], atol=1e-9)
    for r in found:
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r["vec_id"]], sums))
        assert np.allclose(r["explained"], values[::-1][:5] / values.sum()) and r["identity_error"] < 1e-10


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5], [1, 1, 1, 1], [4, 1 + 1e-9, 1, 1 - 1e-9], [2, 2, 1e-6, 0], [1 + 1e-12, 1, 1, 0]])
def test_clustered_eigenvalues(values):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.allclose(found, values, atol=1e-15 * 20)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-15 * 4
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * 8


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r["vec_id"], r["whitened"], r["deviation"]) for r in whiten_embeddings(same).orderBy("vec_id").collect()] == [(1, [], 0), (2, [], 0)]
    assert whiten_embeddings(same.where("false")).collect() == []


def test_deviations_beyond_a_long_are_exact(spark):
    rows = spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [5.0])], "vec_id long, embedding array<double>")
    x = [64 * 10**9, -64 * 10**9, 320]
    found = {r["vec_id"]: r["deviation"] for r in whiten_embeddings(rows).collect()}
    assert found == {i + 1: (3 * x[i] - sum(x)) ** 2 for i in range(3)}
