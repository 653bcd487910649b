"""Links between vectors against all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import vector_dedup
from tidemark.llm.vector_dedup import near_duplicate_vectors


def cloud(seed: int, width: int = 16) -> list[tuple]:
    """Ordinary vectors, pairs near the threshold, chains, and a crowd of copies with and without company."""
    rng = np.random.default_rng(seed)
    rows = list(rng.standard_normal((300, width)))
    for noise in (0.05, 0.09, 0.12):
        rows += [rows[i] + noise * np.linalg.norm(rows[i]) * rng.standard_normal(width) for i in range(60)]
    for centre, noise in ((rows[0], 0.02), (rows[1], 0.08), (rng.standard_normal(width), 0.01)):
        rows += [3 * centre + noise * np.linalg.norm(centre) * rng.standard_normal(width) for _ in range(80)]
    rows += [rows[5]] * 30
    return [(int(i), v.tolist(), int(rng.integers(0, 2))) for i, v in zip(rng.permutation(len(rows)), rows)]


def expected(rows: list[tuple], width: int) -> list[tuple]:
    usable = [i for i, (_, v, label) in enumerate(rows) if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.zeros((len(rows), width))
    for i in usable:
        v = np.array(rows[i][1]) / np.abs(rows[i][1]).max()
        unit[i, : len(v)] = v / np.linalg.norm(v)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    first = np.array([r[0] for r in rows])
    while (new := np.minimum(first, np.where(near, first, first.max()).min(axis=1))).tolist() != first.tolist():
        first = new
    return sorted((r[0], int(k), int(c), r[0] == c) for r, k, c in zip(rows, near.sum(axis=1), first))


@pytest.mark.parametrize("seed, pack, crowd", [(1, 1024, 8), (2, 40, 10_000), (3, 40, 8)])
def test_links_match_all_pairs(spark, monkeypatch, seed, pack, crowd):
    monkeypatch.setattr(vector_dedup, "PACK", pack)
    monkeypatch.setattr(vector_dedup, "CROWD", crowd)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [1.0, None], [nan] * 16, [inf] + [0.0] * 15, [1.0], [2.0, 0.1], [1e300, 1e299]]
    rows = cloud(seed) + [(5000 + i, v, 1) for i, v in enumerate(odd)] + [(6000, [1.0], None), (6000, [1.0], 1), (6000, [9.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, label int").selectExpr("*", "'clash' AS row", "1 AS links")
    found = near_duplicate_vectors(table.repartition(4), "v", "label")
    assert sorted(map(tuple, found.collect())) == expected(rows, 16)


def test_tables_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, v array<float>, label int")
    assert near_duplicate_vectors(empty, "v", "label").count() == 0
    nulls = spark.createDataFrame([(4, None, 1), (4, None, 1)], empty.schema)
    assert list(map(tuple, near_duplicate_vectors(nulls, "v", "label").collect())) == [(4, 0, 4, True)] * 2
