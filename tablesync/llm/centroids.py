"""Centroid clustering of vectors, with Orchard's search for the nearest centroid.

Vectors are compared as whole numbers, so that distances, ties and new centroids are exact and do not depend on
how rows are spread over tasks. Only the centroids, and one sum per centroid and component, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import materialize

#: Vectors that are searched side by side.
_ROWS = 8192


class CentroidSearch:
    """For every centroid, the others in order of their distance from it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
        np.fill_diagonal(gaps, -1)  # itself comes first and is left out
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (of equally near ones the first) and its squared distance.

        A vector walks along the list of its best centroid so far. A closer one found there becomes the best, and
        the walk goes on at the start of that one's list, past centroids met before. It ends at the first neighbour
        more than twice as far from the best centroid as the vector is: neither that one nor any later one is closer.
        """
        best, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(1)
        met = np.zeros((len(vectors), len(self.centroids)), bool)
        met[:, 0] = True
        walking = np.arange(len(vectors))
        while True:
            walking = walking[place[walking] < self.neighbours.shape[1]]
            walking = walking[self.gaps[best[walking], place[walking]] <= 4 * distance[walking]]
            if not len(walking):
                return best, distance
            other = self.neighbours[best[walking], place[walking]]
            place[walking] += 1
            new = ~met[walking, other]
            rows, other = walking[new], other[new]
            met[rows, other] = True
            found = ((vectors[rows] - self.centroids[other]) ** 2).sum(1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0


def largest_component(size: int) -> int:
    """Components are held within this bound, so that four times a squared distance fits in 63 bits."""
    return isqrt((1 << 58) // size)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and ``components``, the whole numbers floor(scale * x), of all vectors with ``size`` finite components.

    Other vectors, null ones included, are left out. Components beyond :func:`largest_component` become that bound.
    """
    most = largest_component(size)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            full = np.flatnonzero(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == size)
            values = lists.take(pa.array(full)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            finite = np.isfinite(values).all(1)
            with np.errstate(over="ignore"):
                numbers = np.clip(np.floor(values[finite] * scale), -most, most).astype(np.int32)
            offsets = pa.array(np.arange(len(numbers) + 1, dtype=np.int32) * np.int32(size))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(full[finite])),
                                              pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel()))], ["vec_id", "components"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(convert, "vec_id long, components array<int>")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            yield batch, batch.column("components").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The components of the ``count`` vectors whose ids have the smallest hashes, in order of these."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "components").limit(count).select("components").collect()
    return np.array([row[0] for row in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays.

    Each task adds up its vectors by centroid, so that a centroid with most of all vectors is one row per task.
    """
    search, (count, size) = CentroidSearch(centroids), centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)  # the last column counts vectors
        for _, block in _blocks(batches, size):
            nearest, _ = search.nearest(block)
            order = np.argsort(nearest, kind="stable")
            own, first = np.unique(nearest[order], return_index=True)
            sums[own, :size] += np.add.reduceat(block[order], first)
            sums[own, size] += np.bincount(nearest, minlength=count)[own]
        own = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(own, pa.int32()), "sums": pa.array(list(sums[own]), pa.list_(pa.int64()))})

    rows = (vectors.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("part").alias("total")).collect())
    totals = np.zeros((count, size + 1), np.int64)
    for row in rows:
        totals[row.cluster, row.at] = row.total
    filled = totals[:, size] > 0
    moved = centroids.copy()
    moved[filled] = totals[filled, :size] // totals[filled, size:]
    return moved


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """vec_id, ``cluster``, squared ``distance`` to its centroid, and for each cluster its inertia and centroid.

    ``vectors`` has vec_id and ``embedding``, an array of floating-point numbers; :func:`whole_vectors` says which
    ones count and how they are rounded. Each round assigns all vectors to their nearest centroids and moves these
    to the means; then vectors are assigned once more. Repeated rows are rows of their own; with fewer vectors than
    ``clusters`` every vector starts a cluster; without vectors the result is empty. ``cluster_inertia`` and
    ``inertia`` are the distances summed over a cluster and over all, ``centroid`` is an array of whole numbers. The
    lists of neighbours take 16 bytes for each pair of centroids, in every task.
    """
    whole = materialize(whole_vectors(vectors, size, scale), spark, "vectors")
    centroids = first_centroids(whole, clusters, seed)
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        none = spark.createDataFrame([], schema)
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(none, "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    search = CentroidSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, size):
            nearest, distance = search.nearest(block)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(whole.mapInArrow(assign, "vec_id long, cluster int, distance long"), spark, "clusters")
    inertia = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame([(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()], schema)
    # One row for each centroid.
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
