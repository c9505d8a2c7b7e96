"""Search by pivots against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from transit_risk.llm import vector_search as search

SCHEMA = "vec_id long, embedding array<float>, ring int, score string"


def brute_force(rows: list[tuple], is_query, k: int) -> list[tuple[int, int, int, int]]:
    usable = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(float(np.float32(x)) * 256) for x in v]) for i, v in usable]
    found = []
    for place, (query_id, query) in enumerate(whole):
        if is_query(query_id):
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for other, (i, v) in enumerate(whole) if other != place)
            found += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def clustered(rng: random.Random, n: int) -> list[tuple]:
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    vectors = [[x + rng.gauss(0, 0.1) for x in rng.choice(centres)] for _ in range(n)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8, [1.0], [3e4] * 8, [3e7] * 8]
    return [(i, v, 0, "") for i, v in enumerate(odd + vectors + [vectors[0]] * 300)]


def test_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 50)
    monkeypatch.setattr(search, "QUERIES", 7)
    monkeypatch.setattr(search, "SAMPLE", 200)
    rows = clustered(random.Random(3), 900)
    found = search.vector_search(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, k=4).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, lambda i: i % 5 == 0, 4)


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(4)
    vectors = np.rint(np.repeat(rng.normal(0, 200, (8, 16)), 100, axis=0) + rng.normal(0, 10, (800, 16)))
    pivots = search.find_pivots(vectors, 8)
    apart = search.distances(vectors, pivots)
    ring = apart.argmin(axis=1) * 100 + apart.min(axis=1) // 10
    members = [np.flatnonzero(ring == r) for r in np.unique(ring)]
    rings = {
        "pivot": np.array([apart[m[0]].argmin() for m in members]),
        "low": np.array([apart[m].min(axis=1).min() for m in members]),
        "high": np.array([apart[m].min(axis=1).max() for m in members]),
        "square": np.array([(vectors[m] ** 2).sum(axis=1).max() for m in members]),
    }
    bounds = search.highest_products(vectors, pivots, rings)
    products = vectors @ vectors.T
    assert all((products[:, m].max(axis=1) <= bounds[:, i]).all() for i, m in enumerate(members))
    assert (bounds < np.sort(products, axis=1)[:, -6:-5]).mean() > 0.5


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.5], 0, ""), (None, [0.5, 1.0], 0, ""), (3, None, 0, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in search.vector_search(frame, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, None, 256 * 128 + 128 * 256)]
    assert search.vector_search(frame.where("vec_id = 3"), F.lit(True)).collect() == []
    assert search.vector_search(frame.where("false"), F.lit(True)).collect() == []
