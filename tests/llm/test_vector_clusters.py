"""Clusters found by way of compressed vectors against a plain k-means in whole numbers.  All vectors are made up."""

import hashlib
import math
import random

import pytest

from flowscope.llm import vector_clusters


def plain(rows, clusters, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {}
    for _, k, d in found:
        inertia[k] = inertia.get(k, 0) + d
    return sorted((i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, k, d in found)


def clustered(spark, rows, **options):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    return sorted(tuple(r) for r in vector_clusters.cluster_vectors(vectors, **options).collect())


@pytest.mark.parametrize("size", [4, 7])
def test_equals_plain_version(spark, size):
    rng = random.Random(size)
    rows = [(k, [rng.gauss(k % 5, 0.4) for _ in range(size)]) for k in range(300)]
    rows += [(1000 + k, [0.25] * size) for k in range(150)]  # one very common vector
    rows += [(2000 + k, [rng.choice([0.0, 1.0]) for _ in range(size)]) for k in range(60)]  # many ties
    rows += [(3000, None), (3001, []), (3002, [1.0] * (size + 1)), (3003, [None] * size), (3004, [math.nan] * size),
             (3005, [1.0] * (size - 1) + [math.inf]), (3006, [-900.0] * size), (3007, [5000.0] + [0.0] * (size - 1))]
    assert clustered(spark, rows, clusters=9, size=size) == plain(rows, 9, 5, size)


def test_values_outside_the_sample_are_assigned_exactly(spark, monkeypatch):
    monkeypatch.setattr(vector_clusters, "SAMPLE", 12)
    rng = random.Random(3)
    rows = [(k, [rng.gauss(0, 3) for _ in range(6)]) for k in range(400)]
    assert clustered(spark, rows, clusters=8, size=6, rounds=3) == plain(rows, 8, 3, 6)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.25])]
    assert clustered(spark, rows, size=2) == plain(rows, 40, 5, 2)
    assert clustered(spark, [(1, None)], size=2) == []


def test_too_large_components_fail(spark):
    with pytest.raises(Exception, match="component too large in vector 7"):
        clustered(spark, [(7, [1e12, 0.0])], size=2)
