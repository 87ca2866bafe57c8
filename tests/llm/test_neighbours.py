"""The neighbour search against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from finlake.llm import neighbours


def true_neighbours(rows, queries, k):
    """Per query id, the k largest (score, -id) of other ids; unusable vectors take no part."""
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8}
    return {
        q: [i for _, i in sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q)[:k]]
        for q in queries if q in good
    }


def found(result):
    got = {}
    for r in sorted(result.collect()):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append(r.vec_id)
    return got


@pytest.mark.parametrize("group_rows", [40, 4096])
def test_recall_with_very_common_vectors(spark, monkeypatch, group_rows):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) / 3).tolist()) for i in range(1500)]
    rows = [(i, rows[5][1] if i % 3 == 0 else v) for i, v in rows]  # a third are copies
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(7)
    result = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10)
    got, want = found(result), true_neighbours(rows, range(0, 1500, 20), 10)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    vectors = dict(rows)
    assert all(r.score == pytest.approx(np.dot(vectors[r.query_id], vectors[r.vec_id]), abs=1e-12) for r in result.collect())


def test_odd_rows(spark):
    one, two = [1.0] * 8, [2.0] + [0.0] * 7
    rows = [
        (0, one), (1, two), (1, two), (2, one), (3, None), (4, []), (5, [0.0] * 8), (6, one[:7] + [float("nan")]),
        (7, one[:7] + [None]), (8, one[:7] + [float("inf")]), (9, [1.0, 2.0]), (None, one), (20, two), (40, None),
    ]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "vec_id long, vector array<double>, leaf string, h1 int")
    got = found(neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 3))
    assert got == true_neighbours([r for n, r in enumerate(rows) if n != 2], [0, 20], 3) == {0: [2, 1, 20], 20: [1, 0, 2]}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0
