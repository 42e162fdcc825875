"""Clusters of vectors against Lloyd's method in plain Python integers."""

import hashlib
import math
import random

import pytest

from riskweave.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, point int"


def _plain_lloyd(rows: list[tuple], dimensions: int, k: int, rounds: int) -> list[tuple]:
    kept = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)
    ]
    digest = lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest()
    centroids = [point for _, point in sorted(kept, key=lambda row: (digest(row), row[1]))[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda point: min((distance(point, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, point in kept:
            members[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(vec_id, *nearest(point)) for vec_id, point in kept]
    inertia = lambda number: sum(d for _, d, i in placed if number in (i, None))
    name = lambda i: hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()
    return sorted((vec_id, i, d, inertia(i), inertia(None), name(i)) for vec_id, d, i in placed)


@pytest.mark.parametrize("dimensions", [1, 32, 70])
def test_equals_plain_lloyd(spark, monkeypatch, dimensions):
    monkeypatch.setattr(vector_clusters, "CHUNK_ROWS", 16)
    chance = random.Random(dimensions)
    rows = [(i, [chance.gauss(i % 5, 1) for _ in range(dimensions)]) for i in range(150)]
    rows += [(200, rows[0][1]), (200, rows[0][1]), (3, rows[4][1])]  # repeated rows and ids
    rows += [(300 + i, [0.25] * dimensions) for i in range(60)]  # copies, some of them first centroids
    rows += [(400, None), (401, []), (402, [1.0] * (dimensions + 1)), (403, [None] * dimensions)]
    rows += [(404, [math.nan] * dimensions), (405, [-math.inf] * dimensions)]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = vector_clusters.centroid_clusters(vectors.repartition(5), dimensions, k=8, rounds=4)
    assert sorted(map(tuple, got.collect())) == _plain_lloyd(rows, dimensions, 8, 4)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 2.0]), (None, [0.1, -1.0])]
    got = vector_clusters.centroid_clusters(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA), 2)
    assert sorted((row.cluster, row.distance) for row in got.collect()) == [(0, 0), (1, 0)]
    assert {row.vec_id for row in got.collect()} == {1, None}
    nothing = vector_clusters.centroid_clusters(spark.createDataFrame([], SCHEMA), 2)
    assert nothing.count() == 0 and nothing.columns == got.columns
