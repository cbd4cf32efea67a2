"""Exact search against brute force."""

import math
import os

import numpy as np
import pytest

from starforge.llm import search
from starforge.llm.search import ImpactIndex, embedding_neighbours, nearest, whole_vectors
from pyspark.sql import functions as F


def brute(rows, asked, k):
    """The best of every asked row, by id, over (id, values) rows."""
    out = []
    for i, (query, values) in enumerate(rows):
        if asked(query):
            scores = [(-sum(a * b for a, b in zip(values, other)), near) for j, (near, other) in enumerate(rows) if j != i]
            out += [(query, rank, near, -score) for rank, (score, near) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_embeddings(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()
    whole = [(r.vec_id, [math.floor(256 * float(x)) for x in r.embedding]) for r in rows]
    got = sorted(map(tuple, embedding_neighbours(spark, sf0001).collect()))
    assert got == brute(whole, lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [2.0]), (3, []), (4, [-5.0, -5.0])]])
def test_ties_repeats_and_few_rows(spark, monkeypatch, rows):
    monkeypatch.setattr(search, "INDEX_ROWS", 2)
    got = nearest(spark.createDataFrame(rows, "id long, values array<double>"), F.col("id") % 2 == 0, 3)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 2 == 0, 3)


def test_any_choice_of_columns_and_null_ids(spark):
    rows = spark.createDataFrame([(None, [3.0]), (None, [3.0]), (2, [2.0]), (4, [3.0]), (5, [9.0])], "id long, values array<double>")
    near = nearest(rows, F.coalesce("id", F.lit(0)) % 2 == 0, 2)
    assert near.count() == 8
    want = [(4, 6), (4, 9), (4, 9), (5, 18), (5, 27), (5, 27), (5, 27), (None, 9)]
    assert sorted(map(tuple, near.select("id", "score").collect()), key=str) == want
    assert near.select("rank").distinct().count() == 2


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("-inf")]), (5, [0.999, -0.001])]
    got = whole_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "id", "v", 256).collect()
    assert [(r.id, r["values"]) for r in got] == [(5, [255.0, -1.0])]


def test_search_stops_before_the_last_segment_only_with_proof():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 1, (3000, 16)) ** 3 * 60)
    index, queries = ImpactIndex.of(vectors), vectors[:40]
    assert np.array_equal(sum(index.segments), vectors)
    for i, places, scores in index.search(queries, 5, np.arange(3000), np.arange(40)):
        exact = vectors @ queries[i]
        exact[i] = -np.inf
        assert places.tolist() == np.lexsort([np.arange(3000), -exact])[:5].tolist()
