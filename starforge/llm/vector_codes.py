"""Compress vectors to short codes, one entry of a learned codebook for each part.

Codebooks are learned in rounds of assigning parts to their nearest entry and
moving entries to the mean of their parts. The distance of a part to its entry
is kept between rounds. If that entry did not move, the distance still holds
and all other resting entries are still farther away, so the part is compared
with the moved entries alone. Only parts whose own entry moved look at all
entries again. Late rounds move few entries and cost little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.vectors import all_finite, floors, lists, matrix, whole_sum
from starforge.llm.words import extended
from starforge.operators.skew import frequent_keys, join_spread
from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each part's nearest entry and its squared distance, ties to the lower place."""
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best]


def reassign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, book: np.ndarray, moved: np.ndarray) -> None:
    """Bring the codes and errors of one part position up to date with entries of which some moved."""
    lost = moved[codes]
    codes[lost], errors[lost] = nearest(parts[lost], book)
    active, held = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(held):
        best, distance = nearest(parts[held], book[active])
        rival = active[best]
        wins = (distance < errors[held]) | ((distance == errors[held]) & (rival < codes[held]))
        codes[held[wins]], errors[held[wins]] = rival[wins], distance[wins]


def updated(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The state after parts met the entries that moved; ``moved`` tells which did, by position."""
    positions, _, size = books.shape

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, values, *known = batch.columns
            parts = matrix(values, positions * size).reshape(len(batch), positions, size)
            codes, errors = (matrix(c, positions, kind) for c, kind in zip(known, (np.int16, np.int64), strict=True))
            for position in range(positions):
                reassign(parts[:, position], codes[:, position], errors[:, position], books[position], moved[position])
            yield pa.RecordBatch.from_arrays([row, values, lists(codes), lists(errors)], names=batch.schema.names)

    return state.mapInArrow(met, state.schema)


def part_means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The mean of each entry's parts, rounded down; an entry without parts stays.

    A task hands on one sum for each component of each entry.
    """
    positions, entries, size = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((positions, entries, size + 1), dtype=np.int64)
        for batch in batches:
            parts = matrix(batch.column(0), positions * size).reshape(len(batch), positions, size)
            codes = matrix(batch.column(1), positions)
            for position, entry in np.ndindex(positions, entries):
                own = parts[codes[:, position] == entry, position]
                sums[position, entry] += np.append(own.sum(axis=0), len(own))
        columns = [pa.array(np.arange(sums.size)), pa.array(sums.ravel())]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "amount"])

    amounts = [0] * (positions * entries * (size + 1))
    parts = state.select("parts", "codes").mapInArrow(summed, "place long, amount long")
    for place, amount in parts.groupBy("place").agg(F.sum("amount")).collect():
        amounts[place] = amount
    means = books.copy()
    for position, entry in np.ndindex(positions, entries):
        first = (position * entries + entry) * (size + 1)
        *own, count = amounts[first : first + size + 1]
        if count:
            means[position, entry] = [s // count for s in own]
    return means


def compress(
    rows: DataFrame, key: str, vector: str, keep: Sequence[str] = (), parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """``key``, the columns ``keep``, ``codes`` and ``errors`` of every usable vector, and the codebooks.

    ``codes`` has the place of each part's entry, ``errors`` the squared
    distances. Components count as ``floor(scale * x)``, held to 2**27 either way.
    Rows whose vector is null or holds a null or non-finite component are left
    out. A vector shorter than the longest, or than a multiple of ``parts``,
    ends in zeros. Each codebook starts as the parts of the ``entries`` vectors
    with the smallest keys (nulls last, equal keys by their vectors), or of all
    if there are fewer. Means are exact and rounded down. Repeated rows count
    each time. An empty table gives no rows and codebooks without entries.

    Vectors, codes and errors stay where they are computed, cached in memory or
    on the executors' disks, and two rounds at most are held at once. What a
    lost executor held is computed again from the rows. Only the result is
    checkpointed. Rounds end early once no entry moves.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    usable = rows.filter(all_finite(vector))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    size = -(-longest // parts)
    first = usable.select(vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow()[vector].combine_chunks()
    books = floors(first, parts * size, scale).reshape(len(first), parts, size).swapaxes(0, 1)

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros((len(batch), parts), dtype=np.int64)
            values = floors(batch.column(1), parts * size, scale).astype(np.int32)
            columns = [batch.column(0), lists(values), lists(none.astype(np.int16)), lists(none)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "parts", "codes", "errors"])

    source = usable.select(F.struct(key, *keep).alias("row"), vector)
    schema = extended(source.select("row").schema, parts="array<int>", codes="array<smallint>", errors="array<bigint>")
    state, moved = source.mapInArrow(started, schema), np.ones(books.shape[:2], dtype=bool)
    for step in range(rounds + 1):
        before, state = state, updated(state, books, moved).persist()
        if step < rounds:
            means = part_means(state, books)
            before.unpersist()
            books, moved = means, (means != books).any(axis=2)
            if not moved.any():
                break
    coded = state.select("row.*", "codes", "errors").checkpoint()
    before.unpersist()
    state.unpersist()
    return coded, books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code, what it loses, and what all embeddings of its label lose."""
    rows = Tables(spark, root)["embeddings"]
    coded, books = compress(rows, "vec_id", "embedding", ["label"])
    places = [F.lpad(F.lower(F.hex(F.col("codes")[i].cast("long"))), 2, "0") for i in range(len(books))]
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e)
    coded = coded.select("vec_id", "label", F.concat(*places).alias("code"), error.alias("error"))
    totals = coded.groupBy("label").agg(whole_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = join_spread(coded, totals, "label", frequent_keys(coded, "label"), ["vec_id"])
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
