"""Remove long passages that an earlier document holds already.

The word k-mers of all texts are the edges of a de Bruijn graph. Of the k-mers
in each window of words only the one with the least hash is looked at, so equal
windows look at equal edges. An edge that one document holds is in no repeated
window. Where all texts read the same words around an edge for the length of a
window, the edge lies on a path without branches: the path is repeated as one
piece, and the edge's first document decides for every window through it. Only
windows through an edge near a branch are compared word for word, as hashes of
128 bits at their places in the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import Block, mix, sequences, word_blocks
from starforge.sources.tables import Tables

#: Words of the shortest passage that is removed, and of an edge.
WINDOW, EDGE = 50, 12
_OTHER = 0x2545F4914F6CDD1D
_LAST = (1 << 63) - 1


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` neighbouring values stands, the first of equal ones."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = places[:-step], places[step:]
        places, reach = np.where(values[right] < values[left], right, left), reach + step
    return places


def window_edges(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows within a row, each with the place of its edge; and all edges' hashes.

    Of equal edges in a window, the first counts.
    """
    count = len(block.hashes) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    edges = sequences(block.hashes, EDGE)
    last = np.repeat(block.offsets[1:], np.diff(block.offsets))
    starts = np.flatnonzero(np.arange(count) + window <= last[:count])
    return starts, least_places(edges, window - EDGE + 1)[starts], edges


def repeated_edges(docs: DataFrame, window: int) -> DataFrame:
    """Places of edges that decide: ``key``, ``place`` and ``sure``.

    With ``sure``, every window through the edge is in an earlier document;
    otherwise its windows are to be compared. ``docs`` has ``key`` (of the
    row), ``rank`` (of the document) and ``text``.
    """
    reach = window - EDGE

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                _, places, hashes = window_edges(block, window)
                places = np.unique(places)
                rows = np.searchsorted(block.offsets, places, side="right") - 1
                # What stands around the edge within the row, place by place; 0 beyond the row's ends.
                around = np.zeros(len(places), dtype=np.uint64)
                for step in [*range(-reach, 0), *range(EDGE, EDGE + reach)]:
                    at = places + step
                    inside = (at >= block.offsets[rows]) & (at < block.offsets[rows + 1])
                    around *= np.uint64(_OTHER)
                    around[inside] += block.hashes[at[inside]]
                own = [batch.column(c).slice(block.first, len(block)).take(pa.array(rows)) for c in ("key", "rank")]
                yield pa.RecordBatch.from_arrays(
                    [
                        *own,
                        pa.array(places - block.offsets[rows], pa.int32()),
                        pa.array(hashes[places].view(np.int64)),
                        pa.array(mix(around).view(np.int64)),
                    ],
                    names=["key", "rank", "place", "edge", "around"],
                )

    found = docs.select("key", "rank", "text").mapInArrow(edges, "key long, rank long, place int, edge long, around long")
    shared = (
        found.groupBy("edge")
        .agg(
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
            F.min("around").alias("one"),
            F.max("around").alias("other"),
        )
        .filter("first < last")
        .select("edge", "first", (F.col("one") == F.col("other")).alias("sure"))
    )
    return (
        found.select("key", "rank", "place", "edge")
        .join(shared, "edge")
        .filter(~F.col("sure") | (F.col("first") < F.col("rank")))
        .select("key", "place", "sure")
    )


def _marked_windows(block: Block, places: list, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows whose edge stands at one of the row's ``places``, and their rows."""
    starts, at, _ = window_edges(block, window)
    marks = [np.asarray(p, dtype=np.int64) + block.offsets[i] for i, p in enumerate(places) if p is not None and len(p)]
    use = np.isin(at, np.concatenate(marks)) if marks else np.zeros(len(at), dtype=bool)
    return starts[use], np.searchsorted(block.offsets, starts[use], side="right") - 1


def branch_windows(marked: DataFrame, window: int) -> DataFrame:
    """Windows to compare, found by their words in an earlier document: ``key`` and ``starts``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                own = batch.slice(block.first, len(block))
                starts, rows = _marked_windows(block, own.column("compare").to_pylist(), window)
                hashes = np.zeros((2, len(starts)), dtype=np.uint64)
                for step in range(window):
                    words = block.hashes[starts + step]
                    hashes[0] = hashes[0] * np.uint64(0xD1342543DE82EF95) + words
                    hashes[1] = hashes[1] * np.uint64(_OTHER) + mix(words)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[own.column(c).take(pa.array(rows)) for c in ("key", "rank")],
                        pa.array(starts - block.offsets[rows], pa.int32()),
                        *[pa.array(h.view(np.int64)) for h in hashes],
                    ],
                    names=["key", "rank", "start", "one", "two"],
                )

    found = marked.mapInArrow(windows, "key long, rank long, start int, one long, two long")
    shared = found.groupBy("one", "two").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).filter("first < last")
    return (
        found.join(shared, ["one", "two"])
        .filter("first < rank")
        .groupBy("key")
        .agg(F.collect_set("start").alias("starts"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``: each whole text without what an earlier document holds.

    A word goes if it lies in ``window`` neighbouring words (``EDGE`` at least)
    that also stand in a document with a smaller ``doc_id``, in the same order
    and unchanged. All windows are judged on the texts as they come in. ``kept``
    has the other words, joined by one space.

    Rows with one ``doc_id`` are one document in this: neither is earlier than
    the other. A null ``doc_id`` comes after all others. A null text has no
    words. Other columns stay, but earlier ones under the new names, or named
    ``key``, ``rank``, ``sure``, ``compare`` or ``starts``, are replaced or dropped.
    """
    if window < EDGE:
        raise ValueError(f"a window needs {EDGE} words at least")
    added = ("n_words", "n_removed", "kept")
    kept = [c for c in docs.columns if c.lower() not in (*added, "key", "rank", "sure", "compare", "starts")]
    keyed = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        F.xxhash64("doc_id", "text").alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("rank"),
    )

    def places(sure: Column) -> Column:
        return F.collect_set(F.when(sure, F.col("place")))

    marks = repeated_edges(keyed, window).groupBy("key").agg(
        places(F.col("sure")).alias("sure"), places(~F.col("sure")).alias("compare")
    )
    marked = keyed.join(marks, "key", "left")
    # Both uses of the marked texts read the same columns, so Spark moves the texts once.
    columns = [*[F.col(f"`{c}`") for c in kept], "key", "rank"]
    found = branch_windows(marked.filter(F.size("compare") > 0).select(*columns, "compare"), window)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                own = batch.slice(block.first, len(block))
                begins = [_marked_windows(block, own.column("sure").to_pylist(), window)[0]]
                for i, starts in enumerate(own.column("starts").to_pylist()):
                    if starts:
                        begins.append(np.asarray(starts, dtype=np.int64) + block.offsets[i])
                change = np.zeros(len(block.hashes) + 1, dtype=np.int64)
                begins = np.unique(np.concatenate(begins))
                change[begins] += 1
                np.subtract.at(change, begins + window, 1)
                gone = np.cumsum(change[:-1]) > 0
                cut = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.offsets])
                texts = []
                for i in range(len(block)):
                    words = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().split()
                    if cut[i]:
                        stays = np.flatnonzero(~gone[block.offsets[i] : block.offsets[i + 1]])
                        words = [words[j] for j in stays]
                    texts.append(b" ".join(words).decode())
                new = [pa.array(np.diff(block.offsets)), pa.array(cut), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays([*[own.column(c) for c in kept], *new], names=[*kept, *added])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return (
        marked.join(found, "key", "left")
        .select(*columns, "sure", "starts")
        .mapInArrow(removed, f"{fields}, n_words long, n_removed long, kept string")
    )


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many an earlier one holds in passages of 50 or more, and a digest of the rest."""
    docs = Tables(spark, root)["documents"].select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
