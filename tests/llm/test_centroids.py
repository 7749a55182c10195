"""Clusters of vectors against k-means in plain Python."""

import hashlib
import math
import random

import pytest

from bahikhata.llm import centroids
from bahikhata.session import ship_package

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest(), v) for i, v in kept)
    centre = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centre))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for k in range(len(centre)):
            mine = [v for (_, v), o in zip(kept, own) if o == k]
            if mine:
                centre[k] = [sum(c) // len(mine) for c in zip(*mine)]
    return [(i, *reversed(nearest(v))) for i, v in kept], centre


def test_clusters_equal_plain_means(spark):
    ship_package(spark)
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 5, 1.5) for _ in range(4)], "x") for i in range(400)]
    rows = [(i, [float.fromhex(float(x).hex()) for x in map(lambda x: round(x * 1024) / 1024, v)], c) for i, v, c in rows]
    rows += [(500, None, "x"), (501, [1.0, 2.0, 3.0], "x"), (502, [1.0, None, 2.0, 3.0], None), (503, [1.0, math.nan, 0.0, 0.0], "x"),
             (504, [1.0, math.inf, 0.0, 0.0], "x"), (None, [0.5] * 4, "x"), (7, rows[7][1], "x"), *[(600 + i, [2.0] * 4, "x") for i in range(200)]]
    got = centroids.cluster(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), 6, 3, 4, 16).collect()
    want, centre = plain(rows, 6, 3, 4, 16)
    assert sorted(map(repr, want)) == sorted(repr((r.vec_id, r.cluster, r.distance)) for r in got)
    for r in got:
        assert r.centroid == centre[r.cluster] and r.inertia == sum(d for *_, d in want)
        assert r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)


def test_few_and_no_vectors(spark):
    docs = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x"), (3, [9.0, 9.0], "x")], SCHEMA)
    rows = centroids.cluster(spark, docs, 16, 2, 2).collect()
    assert len(rows) == 3 and {r.inertia for r in rows} == {0} and len({r.cluster for r in rows}) == 2
    assert centroids.cluster(spark, docs, 16, 2, 5).count() == 0


def test_components_beyond_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(spark, spark.createDataFrame([(1, [1e20, 0.0], "x")], SCHEMA), size=2).collect()
