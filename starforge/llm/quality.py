"""Score the quality of texts with a factorisation machine.

A text's features are its hashed words, each weighing one over the number of
words, and figures about its structure: length, letter case, punctuation,
repetition and line lengths. Every feature has a weight and a short vector; the
product of two features' vectors weighs their occurring together. The sum over
all pairs is half the square of the sum less the sum of squares, so a text is
scored in one pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import Block, extended, word_blocks
from starforge.sources.tables import Tables

WORD_BUCKETS = 1 << 14
RANK = 6
#: Labelled rows that a model is fitted on: those with the lowest hashed ids.
TRAINING_ROWS = 6000
#: A text is good from this score on.
GOOD_SCORE = 0.7

_CLASSES = np.zeros((7, 256), dtype=bool)
_CLASSES[0, 65:91] = True  # capitals
_CLASSES[1, 48:58] = True  # digits
_CLASSES[2, [33, 63]] = True  # exclamation and question marks
_CLASSES[3, [44, 46, 58, 59]] = True  # plain punctuation
_CLASSES[4, [*range(34, 44), 45, 47, 60, 61, 62, 64, *range(91, 97), *range(123, 127)]] = True  # symbols
_CLASSES[5, 128:] = True  # letters beyond ASCII
_CLASSES[6, 10] = True  # line ends
FIGURES = len(_CLASSES) + 6


def structure(block: Block) -> np.ndarray:
    """Figures about each row's structure; all are 0 for a text without words."""
    size = np.maximum(np.diff(block.bounds), 1)
    words = np.diff(block.offsets)
    some = np.maximum(words, 1)
    shares = []
    for own in _CLASSES:
        places = np.flatnonzero(own[block.data])
        shares.append(np.diff(np.searchsorted(places, block.bounds)) / size)
    rows = block.rows()

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        keys = np.sort((of.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
        first = np.ones(len(keys), dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        return np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=len(block))

    pairs = block.hashes[:-1] * np.uint64(3) + block.hashes[1:]
    within = rows[:-1] == rows[1:]
    letters = np.bincount(rows, block.ends - block.starts, minlength=len(block))
    long = np.bincount(rows, (block.ends - block.starts) > 24, minlength=len(block))
    return np.column_stack(
        [
            *shares,
            np.log1p(words),
            letters / some / 10,
            long / some,
            distinct(block.hashes, rows) / some,
            distinct(pairs[within], rows[:-1][within]) / np.maximum(words - 1, 1),
            np.log1p(size / (np.round(shares[-1] * size) + 1)),
        ]
    ) * (words > 0)[:, None]


@dataclass
class FactorisationMachine:
    """Weights and vectors of the word buckets, then of the structure figures."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def figures(self, raw: np.ndarray) -> np.ndarray:
        return np.clip((raw - self.centre) / self.spread, -4, 4) / 4

    def logits(self, rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, figures: np.ndarray) -> np.ndarray:
        """``rows``, ``buckets``, ``shares``: one entry for each word; ``figures``: a row for each text."""
        count = len(figures)
        own, vectors = self.weights[WORD_BUCKETS:], self.vectors[WORD_BUCKETS:]
        out = self.bias + figures @ own + np.bincount(rows, shares * self.weights[buckets], minlength=count)
        sums = figures @ vectors
        squares = (figures**2) @ (vectors**2)
        for f in range(self.vectors.shape[1]):
            part = shares * self.vectors[buckets, f]
            sums[:, f] += np.bincount(rows, part, minlength=count)
            squares[:, f] += np.bincount(rows, part * part, minlength=count)
        return out + 0.5 * (sums**2 - squares).sum(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each whole text is good."""
        scores = [np.zeros(0)]
        for block in word_blocks(texts, lower=True):
            rows = block.rows()
            shares = 1.0 / np.diff(block.offsets)[rows]
            buckets = (block.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
            scores.append(1 / (1 + np.exp(-self.logits(rows, buckets, shares, self.figures(structure(block))))))
        return np.concatenate(scores)


def fit(labels: np.ndarray, words: list[np.ndarray], raw: np.ndarray, seed: int = 1, rounds: int = 12) -> FactorisationMachine:
    """Fit on texts given as arrays of word buckets, by Adam over small batches in a seeded order."""
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + FIGURES
    spread = raw.std(axis=0) if len(raw) else np.zeros(FIGURES)
    model = FactorisationMachine(
        0.0,
        np.zeros(size),
        rng.normal(0, 0.05, (size, RANK)),
        raw.mean(axis=0) if len(raw) else np.zeros(FIGURES),
        np.where(spread > 1e-9, spread, 1.0),
    )
    if not len(labels):
        model.vectors[:] = 0
        return model
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    figures, table = model.figures(raw), np.column_stack([model.weights, model.vectors])
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(rounds):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
            model.weights, model.vectors = table[:, 0], table[:, 1:]
            lengths = np.array([len(words[i]) for i in chosen])
            rows, buckets = np.repeat(np.arange(len(chosen)), lengths), np.concatenate([words[i] for i in chosen])
            shares, own = 1.0 / lengths[rows], figures[chosen]
            error = (1 / (1 + np.exp(-model.logits(rows, buckets, shares, own))) - labels[chosen]) / len(chosen)
            change, pull = np.zeros_like(table), error[rows] * shares
            change[:WORD_BUCKETS, 0] = np.bincount(buckets, pull, minlength=WORD_BUCKETS)
            change[WORD_BUCKETS:, 0] = error @ own
            for f in range(RANK):
                vector = model.vectors[buckets, f]
                total = own @ model.vectors[WORD_BUCKETS:, f] + np.bincount(rows, shares * vector, minlength=len(chosen))
                change[:WORD_BUCKETS, f + 1] = np.bincount(
                    buckets, pull * (total[rows] - shares * vector), minlength=WORD_BUCKETS
                )
                change[WORD_BUCKETS:, f + 1] = (error * total) @ own - (error @ own**2) * model.vectors[WORD_BUCKETS:, f]
            change += 1e-5 * table
            step += 1
            first += 0.1 * (change - first)
            second += 0.001 * (change**2 - second)
            table -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            model.bias -= 0.5 * float(error.sum())
    model.weights, model.vectors = table[:, 0].copy(), table[:, 1:].copy()
    return model


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on up to ``training_rows`` labelled documents outside the held-out quarter.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good. Rows without either
    are left out; a document labelled twice counts as its lower label. Without
    any labelled row the model scores every text alike.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in word_blocks(batch.column("text"), lower=True):
                label = batch.column("label").slice(done, len(block))
                done += len(block)
                buckets = (block.hashes % np.uint64(WORD_BUCKETS)).astype(np.int16)
                lists = pa.ListArray.from_arrays(pa.array(block.offsets, pa.int32()), pa.array(buckets))
                raw = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(block) + 1) * FIGURES, pa.int32()), pa.array(structure(block).ravel())
                )
                yield pa.RecordBatch.from_arrays([label, lists, raw], names=["label", "words", "figures"])

    # A bounded number of ids is sent to the documents, which stay where they are.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = sample.mapInArrow(features, "label double, words array<short>, figures array<double>").toArrow()
    order = np.lexsort([[len(w) for w in rows["words"].to_pylist()], rows["label"].to_numpy()]) if len(rows) else []
    words = rows["words"].combine_chunks()
    words = [np.asarray(words[int(i)].values, dtype=np.int64) for i in order]
    raw = np.array(rows["figures"].to_pylist(), dtype=float).reshape(-1, FIGURES)[np.asarray(order, dtype=int)]
    return fit(rows["label"].to_numpy()[np.asarray(order, dtype=int)], words, raw)


def score_quality(docs: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is good.

    A null text scores as an empty one. A column of that name is replaced, all
    others stay as they are, and so do repeated rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.drop(name)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array(sent.value.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, name])

    return source.mapInArrow(scored, extended(source.schema, **{name: "double"}))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones."""
    tables = Tables(spark, root)
    docs = tables["documents"].select("doc_id", "text")
    return score_quality(docs, train(docs, tables["labels"])).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
