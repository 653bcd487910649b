"""Whitening against a dense solution, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.eigen import leading_eigenvectors
from tidemark.llm.whitening import whiten, whole_components


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_leading_eigenvectors_of_ordinary_and_degenerate_matrices(n):
    a = np.random.default_rng(n).standard_normal((n, 2 * n))
    for matrix in (a @ a.T, 1e-9 * a @ a.T, np.eye(n), np.diag(np.arange(n) % 3.0), np.zeros((n, n)), np.ones((n, n))):
        values, vectors = leading_eigenvectors(matrix, 6)
        scale = 1e-13 * max(np.abs(matrix).max(), 1e-300) * n
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=0, atol=10 * scale)
        assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=10 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-12)


def vectors() -> dict[int, list[float]]:
    rng = np.random.default_rng(2)
    found = {i: row.tolist() for i, row in enumerate(rng.standard_normal((400, 20)) @ np.diag(np.linspace(0.1, 2, 20)))}
    found[1] = found[0]
    return found | {1000 + i: found[3] for i in range(200)}


def test_projections_match_a_dense_solution(spark):
    rows = vectors()
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 20), (2003, [float("-inf")] * 20), (2004, [1e300] * 20)]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, e array<double>").selectExpr("*", "'clash' AS n", "1 AS i").repartition(5)
    found = whiten(whole_components(table, "e", 64, 1_000_000), 6).toPandas()
    x = {i: tuple(int(np.floor(64 * c)) + 1_000_000 for c in v) for i, v in rows.items()}
    fit = sorted(set(x.values()))
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    dense = np.array(fit, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(dense.T @ dense / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert set(found["n"]) == {n} and len(found) == 6 * len(rows)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        k = component - 1
        expected = np.array([(np.array(x[i], float) - np.array(sums) / n) @ axes[:, k] / np.sqrt(values[k]) for i in part["vec_id"]])
        sign = np.sign(expected @ part["whitened"])
        assert np.allclose(sign * expected, part["whitened"], atol=1e-8)
        assert np.allclose(part["explained"], values[k] / values.sum(), rtol=1e-9)
    for i, deviation in zip(found["vec_id"], found["deviation"]):
        assert deviation == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))


def test_vectors_without_variance_and_empty_tables_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, x array<long>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0


def test_large_numbers_and_shorter_vectors(spark):
    large, other = 3_000_000_000, 100_000_000
    table = spark.createDataFrame([(1, [large, 0]), (2, [0, other]), (3, [7])], "vec_id long, x array<long>")
    found = {(r.vec_id, r.component): r.deviation for r in whiten(table).collect()}
    exact = {1: (2 * large - 7) ** 2 + other**2, 2: (large + 7) ** 2 + 4 * other**2, 3: (14 - large) ** 2 + other**2}
    assert found == {(i, c): d if d < 2**63 else None for i, d in exact.items() for c in (1, 2)}
