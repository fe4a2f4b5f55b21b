"""Centroid clustering against plain Python on small vectors made up for the tests."""

import hashlib
import math

import numpy as np

from tablesync.llm import centroids


def plain_clusters(rows, clusters, rounds, size, scale):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
             if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(whole, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centres = [v for _, v in start]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in whole:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in whole]
    inertia = {k: sum(d for _, j, d in found if j == k) for k in range(len(centres))}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), tuple(centres[k])) for i, k, d in found)


def test_clusters_match_plain_python(spark):
    rng = np.random.default_rng(5)
    grid = rng.integers(-2, 3, (300, 4)) / 4  # few values, so that many distances tie
    rows = [(i, v.tolist()) for i, v in enumerate(grid)] + [(i, grid[0].tolist()) for i in range(300, 500)]
    rows += [(7, grid[7].tolist()), (900, None), (901, []), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan"), 0.0, 0.0, 0.0]),
             (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [0.5] * 5), (906, [-0.01] * 4)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    for clusters, rounds in ((16, 3), (5, 1), (1, 2)):
        got = centroids.cluster_vectors(spark, frame.repartition(3), clusters, rounds, size=4, scale=64).collect()
        wanted = plain_clusters([(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], clusters, rounds, 4, 64)
        assert sorted((*r[:5], tuple(r[5])) for r in got) == wanted


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1e300, 0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.distance, r.centroid) for r in centroids.cluster_vectors(spark, two, size=2).collect()}
    assert got == {1: (0, [0, 64]), 2: (0, [centroids.largest_component(2), 0])}
    assert centroids.cluster_vectors(spark, two, size=3).collect() == []
