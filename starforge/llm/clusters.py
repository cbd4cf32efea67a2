"""Cluster vectors around centroids by a tournament of bisecting planes.

The points as near to one centroid as to another form a plane. Its normal and
threshold are whole numbers that depend on the two centroids alone, so they are
worked out once a round. A vector then finds its centroid by k - 1 signs: the
winner so far meets the next centroid, and the side of their plane on which the
vector lies tells which of them is out. Only the distance to the last winner is
ever computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.vectors import all_finite, floors, whole_sum
from starforge.llm.words import extended
from starforge.sources.tables import Tables


@dataclass
class Bisectors:
    """Planes between centroids: beyond ``thresholds[i, j]`` along ``normals[i, j]``, j is nearer than i."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        squares = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; on a plane itself the smaller number stays."""
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def moved_centroids(rows: DataFrame, vector: str, planes: Bisectors, scale: int) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays.

    A task hands on one sum for each centroid and component, so the means cost
    the same to gather whatever the number of vectors.
    """
    k, width = planes.centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 1), dtype=np.int64)
        for batch in batches:
            values = floors(batch.column(0), width, scale)
            best = planes.nearest(values)
            for cluster in range(k):
                own = values[best == cluster]
                sums[cluster] += np.append(own.sum(axis=0), len(own))
        cluster, place = np.indices(sums.shape)
        columns = [pa.array(a.ravel()) for a in (cluster, place, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "place", "amount"])

    parts = rows.select(vector).mapInArrow(summed, "cluster long, place long, amount long")
    sums = [[0] * (width + 1) for _ in range(k)]
    for cluster, place, amount in parts.groupBy("cluster", "place").agg(F.sum("amount")).collect():
        sums[cluster][place] = amount
    means = [[s // count for s in own] if count else old for (*own, count), old in zip(sums, planes.centroids.tolist(), strict=True)]
    return np.array(means, dtype=np.int64).reshape(k, width)


def assigned(rows: DataFrame, vector: str, planes: Bisectors, scale: int) -> DataFrame:
    """Add each vector's ``cluster`` and squared ``distance``; columns of these names are replaced."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = floors(batch.column(vector), planes.centroids.shape[1], scale)
            best = planes.nearest(values)
            distance = ((values - planes.centroids[best]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best.astype(np.int32)), pa.array(distance)], names=[*batch.schema.names, "cluster", "distance"]
            )

    source = rows.drop("cluster", "distance")
    return source.mapInArrow(added, extended(source.schema, cluster="int", distance="long"))


def cluster_vectors(
    rows: DataFrame, key: str, vector: str, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """The vectors with their cluster, and the centroids.

    Components count as ``floor(scale * x)``, held to 2**27 either way. Rows
    whose vector is null, holds a null or non-finite component or has another
    number of components than ``width`` are left out. The first centroids are
    the ``k`` vectors whose ``<seed>:<key>`` has the smallest SHA-256 (a null key
    last, equal keys by their vectors), or all vectors if there are fewer. Means
    are exact and rounded down. Repeated rows count each time. An empty table
    gives no rows and no centroids.

    Every round reads the vectors again instead of keeping a copy of them, so a
    lost executor costs only its running tasks. Rounds end early once no
    centroid moves.
    """
    usable = rows.filter((F.size(vector) == width) & all_finite(vector))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = usable.select(vector).orderBy(order.asc_nulls_last(), vector).limit(k).toArrow()[vector].combine_chunks()
    centroids = floors(first, width, scale)
    for _ in range(rounds):
        moved = moved_centroids(usable, vector, Bisectors.between(centroids), scale)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return assigned(usable, vector, Bisectors.between(centroids), scale), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster of eight, its squared distance and how tight its cluster and all clusters are."""
    rows = Tables(spark, root)["embeddings"].select("vec_id", "embedding")
    found, centroids = cluster_vectors(rows, "vec_id", "embedding")
    found = found.drop("embedding")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(whole_sum("distance").alias("total")).collect()}
    inertia = min(sum(sums.values()), 2**63 - 1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(cluster, total, inertia, digests[cluster]) for cluster, total in sums.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row a centroid.
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
