"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold whole numbers. Every non-zero component is a posting of its
dimension, and postings lie in segments by their quantised impact, the largest
first. A search adds up one segment after another for all its queries. After a
segment, what the later ones can still add to a score is bounded by the length
of a vector's unread rest times that of the query. The search stops when that
bound proves that few vectors can be among the best, and scores those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root

#: Rows that are indexed together, and queries that are answered together.
INDEX_ROWS, QUERY_ROWS = 8192, 1024
#: Least impact of each segment; a posting lies in the first that it reaches.
SEGMENTS = (128, 64, 48, 32, 24, 16, 8, 1)
#: A search stops early once no more than this share of the vectors can be among the best.
FEW = 0.02


@dataclass
class ImpactIndex:
    """Vectors by segment. ``rests[i]`` is the length of what lies after segment i."""

    vectors: np.ndarray
    segments: list[np.ndarray]
    rests: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> ImpactIndex:
        impact, above = np.abs(vectors), np.inf
        segments, rests = [], []
        for least in SEGMENTS:
            segments.append(np.where((impact >= least) & (impact < above), vectors, 0.0))
            rests.append(np.sqrt((np.where(impact < least, vectors, 0.0) ** 2).sum(axis=1)))
            above = least
        return cls(vectors, segments, rests)

    def search(self, queries: np.ndarray, k: int, ids: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its best ``k`` places and scores, ties to the smaller id.

        ``own`` is the place of the query's own vector, which is left out, or -1.
        """
        scores = np.zeros((len(queries), len(self.vectors)))
        sizes = np.sqrt((queries**2).sum(axis=1))
        keep = min(k + 1, len(self.vectors))
        for segment, rest in zip(self.segments, self.rests, strict=True):
            if segment.any():
                scores += queries @ segment.T
            # The query's own vector may be among the best, so one more is needed for proof.
            slack = sizes[:, None] * rest * (1 + 1e-9)
            floor = -np.partition(-(scores - slack), keep - 1, axis=1)[:, keep - 1]
            possible = scores + slack >= floor[:, None]
            if possible.sum() <= FEW * possible.size or not rest.any():
                break
        for i, query in enumerate(queries):
            places = np.flatnonzero(possible[i])
            places = places[places != own[i]]
            exact = self.vectors[places] @ query
            best = np.lexsort([ids[places], -exact])[:k]
            yield i, places[best], exact[best]


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``values``, each ``floor(scale * x)``; rows with a missing or non-finite part are left out."""
    parts = F.col(vector).cast("array<double>")
    usable = F.col(vector).isNotNull() & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(usable).select(
        F.col(key).cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x * scale).cast("double")).alias("values")
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all rows but its own.

    ``vectors`` has ``id`` and ``values``, whole numbers below 2**20 or so, so
    that sums are exact. Queries are the rows that ``is_query`` selects. Blocks
    of queries meet blocks of rows, and only each meeting's best are handed on.
    Returns ``query_id``, ``rank``, ``id`` and ``score``; equal scores go to
    the smaller id, a null one last. A shorter vector counts as ending in zeros. Repeated rows
    are rows of their own. Fewer rows than ``k`` are all returned.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    queries = rows.filter(is_query)
    index_blocks = max(1, -(-rows.count() // INDEX_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return part.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")).withColumn(other, every)

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        values = table["values"].combine_chunks()
        out = np.zeros((len(table), width))
        lengths = np.asarray(values.value_lengths())
        out[np.arange(width) < lengths[:, None]] = np.asarray(values.flatten())
        return out

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "id", "score"]
        if not len(asked) or not len(held):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(pc.max(pc.list_value_length(t["values"])).as_py() for t in (asked, held))
        ids, places = np.asarray(held["id"].fill_null(2**63 - 1)), {r: i for i, r in enumerate(held["row"].to_pylist())}
        own = np.array([places.get(r, -1) for r in asked["row"].to_pylist()])
        index, found = ImpactIndex.of(matrix(held, width)), []
        for i, best, scores in index.search(matrix(asked, width), k, ids, own):
            found.append((np.full(len(best), i), best, scores.astype(np.int64)))
        query, near, scores = map(np.concatenate, zip(*found, strict=True))
        return pa.table([asked["row"].take(query), asked["id"].take(query), held["id"].take(near), scores], names=names)

    keys = ("index_block", "query_block")
    left = dealt(queries, "query_block", query_blocks, "index_block", index_blocks).groupBy(*keys)
    # Both sides come from one table. Under shared column identities, Spark would drop from the
    # right side what the caller does not read of the left.
    renewed = rows.select(*[F.col(c).alias(c) for c in rows.columns])
    right = dealt(renewed, "index_block", index_blocks, "query_block", query_blocks).groupBy(*keys)
    best = left.cogroup(right).applyInArrow(answer, "query_row long, query_id long, id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return (
        best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors most like every fiftieth embedding, by exact inner product."""
    vectors = whole_vectors(Tables(spark, root)["embeddings"], "vec_id", "embedding", 256)
    return nearest(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
