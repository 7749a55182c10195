"""Exact k-means over vectors of whole numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored

SIZE, SCALE, CLUSTERS, ROUNDS = 64, 64, 16, 3

#: Components up to this size keep every product, sum and squared distance within 64 bits.
LARGEST = 2**27


def whole_vectors(rows: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: ``embedding`` times ``scale``, rounded down; rows without ``size`` finite components are left out."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall("vector", lambda v: F.abs(v) <= LARGEST)
    kept = rows.filter((F.size(x) == size) & ~bad).select("vec_id", whole.alias("vector"))
    return kept.select("vec_id", F.when(fits, F.col("vector").cast("array<int>")).otherwise(
        F.raise_error(F.lit("a component is too large for exact distances"))).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; fewer if there are fewer."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def nearest(vectors: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with their dot products brought up to date, nearest centroid and squared distance.

    ``dots`` are the products with the centroids as they were, and only the
    components that ``moved`` are multiplied. Of equally near centroids the
    first counts.
    """
    norms = (centroids * centroids).sum(1)
    changes = [(k, np.flatnonzero(m), m[m != 0]) for k, m in enumerate(moved) if m.any()]

    def update(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, dots = matrix(batch.column("vector"), centroids.shape[1]), matrix(batch.column("dots"), len(centroids))
            for k, at, by in changes:
                dots[:, k] += v[:, at] @ by
            beyond = norms - 2 * dots
            cluster = beyond.argmin(1)
            distance = beyond[np.arange(len(v)), cluster] + (v * v).sum(1)
            ends = pa.array(np.arange(len(v) + 1, dtype=np.int32) * len(centroids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
                 pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "vector", "dots", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector", "dots").mapInArrow(
        update, f"vec_id {kind}, vector array<int>, dots array<long>, cluster int, distance long")


def means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a cluster without vectors keeps its centroid."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cluster, v = np.asarray(batch.column("cluster")), matrix(batch.column("vector"), centroids.shape[1])
            for k in np.unique(cluster):
                total[k] += v[cluster == k].sum(0)
            n += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()),
                                          pa.array(np.repeat(n, centroids.shape[1]))], ["cell", "total", "n"])

    whole = [F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("total", "n")]
    cells = vectors.select("cluster", "vector").mapInArrow(add, "cell long, total long, n long").groupBy("cell").agg(*whole)
    out = centroids.copy()
    for r in cells.filter("n > 0").collect():
        out.flat[r.cell] = int(r.total) // int(r.n)
    return out


def cluster(spark: SparkSession, rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE,
            scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Clusters of the vectors in ``rows`` (``vec_id, embedding``) after ``rounds`` of k-means in whole numbers.

    Returns per vector ``vec_id, cluster, distance`` (squared, to its
    centroid), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid``. Vectors are ``embedding`` times
    ``scale``, rounded down. Those of another length than ``size``, or with a
    null or non-finite component, are left out; a component beyond ``LARGEST``
    is an error. Every row counts, repeated ones too, and a null id is an id
    like any other. Without vectors the result is empty.

    Every vector's dot products with all centroids are stored with it. A round
    adds what the moved components of each centroid change.
    """
    vectors = stored(spark, whole_vectors(rows, size, scale))
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, size)
    if not len(centroids):
        kind = rows.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid array<long>")
    moved = centroids  # from the origin, where all products are 0
    vectors = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    for last in [False] * rounds + [True]:
        vectors = stored(spark, nearest(vectors, centroids, moved))
        if not last:
            new = means(vectors, centroids)
            centroids, moved = new, new - centroids
    sums = {r.cluster: r.inertia for r in vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = spark.createDataFrame([(k, n, sum(sums.values()), centroids[k].tolist()) for k, n in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return vectors.select("vec_id", "cluster", "distance").join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
