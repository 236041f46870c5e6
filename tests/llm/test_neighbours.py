"""Nearest neighbours against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesframe.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(0)
    v = rng.standard_normal((3000, 32)).astype(np.float32)
    v[100:140] = v[100]  # repeated vectors tie
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, SCHEMA)
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 50))
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, near in found.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine.round(12)))[:5]
        hits += len(set(best.tolist()) & {i for i, _ in near.values()})
        assert list(near) == sorted(near) or sorted(near) == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - s) < 1e-12 for i, s in near.values())
    assert hits >= 0.9 * 5 * len(found)
    assert [found[100][k][0] for k in range(1, 6)] == [101, 102, 103, 104, 105]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], SCHEMA)
    got = neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def clustered(rng, n=4000, clusters=40):
    centres = rng.standard_normal((clusters, 32))
    return centres[rng.integers(clusters, size=n)] + 0.2 * rng.standard_normal((n, 32))


@pytest.mark.parametrize("rows, queries", [(10_000, 5_000), (50, 7)])
def test_cut_lists_and_cut_queries(spark, monkeypatch, rows, queries):
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", rows)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PART", queries)
    v = clustered(np.random.default_rng(1))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], SCHEMA)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    assert len({(r.query_id, r.vec_id) for r in got}) == len({(r.query_id, r["rank"]) for r in got}) == 5 * 400
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    cosine = unit[::10] @ unit.T
    cosine[np.arange(400), np.arange(0, 4000, 10)] = -2
    best = np.argsort(-cosine, axis=1)[:, :5]
    assert sum(r.vec_id in best[r.query_id // 10] for r in got) >= 0.9 * len(got)


def test_clustered_vectors_need_few_lists():
    v = clustered(np.random.default_rng(2))
    index, visits = neighbours.cheapest_index(v, 10_000_000, 5)
    assert len(index.centres) == 500 and visits < 500 / 5
    scattered = np.random.default_rng(3).standard_normal((4000, 32))
    index, visits = neighbours.cheapest_index(scattered, 100_000, 5)
    assert visits > len(index.centres) / 5
