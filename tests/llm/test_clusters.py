"""Clustering against a full comparison of every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from churnwatch.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def brute_force(rows: list[tuple], k: int, rounds: int) -> dict:
    """{vec_id: (cluster, distance, cluster inertia, inertia, centroid)} in plain integers."""
    vectors = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict = {}
        for v in vectors.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: nearest(v) for i, v in vectors.items()}
    spread: dict = {}
    for distance, n in found.values():
        spread[n] = spread.get(n, 0) + distance
    return {i: (n, d, spread[n], sum(spread.values()), centroids[n]) for i, (d, n) in found.items()}


def clustered(spark, rows, **options) -> dict:
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA)
    return {r["vec_id"]: tuple(r)[1:] for r in clusters.cluster_vectors(table, **options).collect()}


@pytest.mark.parametrize("shape", ["spread", "bunched", "equal", "few"])
def test_equals_a_full_comparison(spark, shape):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(400, 64))
    if shape == "bunched":
        data = data * 0.05 + draw.normal(size=(9, 64))[draw.integers(9, size=400)]
    if shape == "equal":
        data[50:300] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data[:5] if shape == "few" else data)]
    assert clustered(spark, rows) == brute_force(rows, 16, 3)


def test_bounds_hold_and_spare_comparisons():
    draw = np.random.default_rng(4)
    centres = draw.integers(-99, 99, size=(16, 64))
    vectors = centres[draw.integers(16, size=500)] + draw.integers(-9, 9, size=(500, 64))
    simplex = clusters.Simplex(centres)
    apexes, corners = simplex.apexes(vectors.astype(float)), simplex.apexes(centres.astype(float))
    exact = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    flat = ((apexes[:, None, :-1] - corners[None, :, :-1]) ** 2).sum(axis=2)
    height, other = apexes[:, None, -1], corners[None, :, -1]
    assert (flat + (height - other) ** 2 <= exact + 1e-3).all()
    assert (flat + (height + other) ** 2 >= exact - 1e-3).all()
    cluster, distance, compared = clusters.nearest_centroids(vectors, apexes, centres, corners)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 4


def test_odd_vectors_take_no_part(spark):
    good = [(i, [float(i % 3)] * 64) for i in range(6)]
    odd = [(10, None), (11, []), (12, [1.0] * 63), (13, [1.0] * 63 + [None]),
           (14, [1.0] * 63 + [float("nan")]), (15, [float("inf")] * 64), (16, [1e9] * 64)]
    assert clustered(spark, good + odd, k=2) == brute_force(good, 2, 3)
    assert clustered(spark, odd) == {}
    assert clustered(spark, []) == {}


def test_rows_without_id_and_repeated_rows_count_each(spark):
    rows = [(None, [0.0] * 64), (None, [0.0] * 64), (1, [1.0] * 64), (1, [1.0] * 64)]
    table = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    found = clusters.cluster_vectors(table, k=3).select("vec_id", "distance").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0), (1, 0), (None, 0), (None, 0)]
