"""Clusters against comparing every vector with every centroid, in plain whole numbers."""

import hashlib
import math
import os

import numpy as np
import pytest

from starforge.llm.clusters import Bisectors, cluster_vectors, embedding_clusters


def plain_clusters(vectors, k, rounds, scale):
    """Clusters and distances by id, and the centroids, of (id, vector) rows."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in vectors]
    order = sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in whole:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return {i: nearest(v)[::-1] for i, v in whole}, centroids


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_embeddings(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    usable = [(r.vec_id, r.embedding) for r in rows if r.embedding and len(r.embedding) == 64]
    usable = [(i, v) for i, v in usable if all(x is not None and math.isfinite(x) for x in v)]
    want, centroids = plain_clusters(usable, 8, 10, 1024)
    got = embedding_clusters(spark, folder).collect()
    assert len(got) == len(usable)
    inertia = sum(want[i][1] for i, _ in usable)
    for r in got:
        assert (r.cluster, r.distance) == want[r.vec_id]
        assert r.cluster_inertia == sum(want[i][1] for i, _ in usable if want[i][0] == r.cluster)
        assert r.inertia == inertia
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_signs_find_the_nearest_centroid_and_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-3, 4, (9, 2))
    centroids[5] = centroids[2]
    vectors = rng.integers(-4, 5, (500, 2))
    want = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.array_equal(Bisectors.between(centroids).nearest(vectors), want)


def test_unusable_rows_repeats_and_other_columns(spark):
    rows = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [9.0, -9.0]), (2, None), (3, [1.0, None]), (4, [1.0]), (5, [float("inf"), 0.0]), (6, [1e30, 0.0])]
    docs = spark.createDataFrame([(*r, "x", 7.0) for r in rows], "id long, v array<double>, cluster string, amount double")
    got, centroids = cluster_vectors(docs, "id", "v", k=3, rounds=4, width=2, scale=4)
    found = got.collect()
    assert got.columns == ["id", "v", "amount", "cluster", "distance"]
    assert sorted(str(r.id) for r in found) == ["1", "1", "6", "None"]
    assert len(centroids) == 3 and all(r.distance >= 0 for r in found)
    assert len({r.cluster for r in found if r.id == 1}) == 1


def test_no_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "id long, v array<double>")
    got, centroids = cluster_vectors(rows, "id", "v", width=2)
    assert got.count() == 0 and len(centroids) == 0
