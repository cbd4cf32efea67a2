"""Compare documents by quartile digests of their byte triplets.

Every byte triplet of a text falls into one of 256 buckets. A digest tells, in
two bits a bucket, the quartile in which the bucket's count lies among all, and
the length of the text on a logarithmic scale. Digests of texts that share much
differ little; the difference is bounded, so it gives a likeness from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.words import extended, flat_bytes, row_blocks
from starforge.sources.tables import Tables

BUCKETS = 256
#: Difference at which two texts count as wholly unlike; unrelated texts of one language come near it.
MOST_DIFFERENCE = 320
#: Step of the logarithmic length scale, and what a step of difference counts.
LENGTH_STEP, LENGTH_WEIGHT = 1.25, 2

_TRIPLET = np.random.default_rng(9).integers(0, BUCKETS, (3, 256), dtype=np.uint8)
_PLACES = np.array([0, 2, 4, 6], dtype=np.uint8)


def digests(texts: pa.Array) -> np.ndarray:
    """A row of bytes for each text: its length step, then four buckets a byte."""
    bounds, data = flat_bytes(texts)
    out = np.zeros((len(texts), 1 + BUCKETS // 4), dtype=np.uint8)
    for row, end in row_blocks(bounds, 1 << 19):
        lengths = np.diff(bounds[row : end + 1])
        counts = np.zeros((end - row) * BUCKETS, dtype=np.int64)
        # A long text is counted piece by piece; pieces overlap by two bytes.
        for begin in range(int(bounds[row]), int(bounds[end]), 1 << 20):
            own = data[begin : min(begin + (1 << 20) + 2, int(bounds[end]))]
            if len(own) < 3:
                continue
            kinds = _TRIPLET[0][own[:-2]] ^ _TRIPLET[1][own[1:-1]] ^ _TRIPLET[2][own[2:]]
            rows = np.repeat(np.arange(end - row), np.diff(np.clip(bounds[row : end + 1], begin, begin + len(kinds))))
            stays = np.ones(len(kinds), dtype=bool)
            closing = (bounds[row + 1 : end + 1, None] - np.array([1, 2]) - begin).ravel()
            stays[closing[(closing >= 0) & (closing < len(kinds))]] = False
            counts += np.bincount((rows * BUCKETS + kinds)[stays], minlength=len(counts))
        table = counts.reshape(-1, BUCKETS)
        cuts = np.sort(table, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        codes = (table[:, :, None] > cuts[:, None, :]).sum(axis=2, dtype=np.uint8).reshape(len(table), -1, 4)
        out[row:end, 1:] = (codes << _PLACES).sum(axis=2, dtype=np.uint8)
        out[row:end, 0] = np.minimum(np.round(np.log1p(lengths) / np.log(LENGTH_STEP)), 255)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for those that differ by ``MOST_DIFFERENCE`` or more.

    Each bucket counts the distance of its quartiles; lowest against highest counts twice.
    """
    gaps = np.abs(((one[:, 1:, None] >> _PLACES) & 3).astype(np.int64) - ((other[:, 1:, None] >> _PLACES) & 3))
    length = np.abs(one[:, 0].astype(np.int64) - other[:, 0])
    apart = (gaps + 3 * (gaps == 3)).sum(axis=(1, 2)) + LENGTH_WEIGHT * length
    return 1.0 - np.minimum(apart, MOST_DIFFERENCE) / MOST_DIFFERENCE


def _as_hex(rows: np.ndarray) -> pa.Array:
    text, width = rows.tobytes().hex(), 2 * rows.shape[1]
    return pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string())


def _from_hex(column: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), dtype=np.uint8).reshape(len(column), -1)


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the digest of each whole text as hexadecimal digits; a null is an empty text.

    A column that has the new name already is replaced.
    """
    source = docs.drop(name) if name != text else docs

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = _as_hex(digests(batch.column(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, name])

    return source.mapInArrow(added, extended(source.schema, **{name: "string"}))


def compare(pairs: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """Add the likeness of two fingerprint columns."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                new = pa.array(likeness(_from_hex(batch.column(one)), _from_hex(batch.column(other))), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns, new], names=[*batch.schema.names, name])

    return pairs.mapInArrow(added, extended(pairs.schema, **{name: "double"}))


def with_next(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows by ascending key; after the last comes the first.

    ``keys`` has the key column of ``rows`` alone, read before any costly step.
    Keys are cut into as many ranges as the session has shuffle partitions, and
    each range also gets the first row of the range after it, so no window
    spans the table. Rows with a null key come last; rows with one key stand in
    the order of a hash of ``columns``. A single row follows itself.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = keys.columns[0]
    at = F.coalesce(F.col(key).cast("double"), F.lit(float("nan")))
    inner = sorted(set(keys.select(at.alias("at")).approxQuantile("at", [i / parts for i in range(1, parts)], 0.25 / parts))) or [0.0]
    ranges = Bucketizer(
        splits=[float("-inf"), *inner, float("inf")], inputCol="at", outputCol="range", handleInvalid="keep"
    )
    here = F.struct(F.col("range").alias("of"), F.lit(False).alias("guest"))
    there = F.struct(F.col("guest_of").alias("of"), F.lit(True).alias("guest"))
    dealt = ranges.transform(keys.withColumn("at", at)).groupBy("range").agg(F.min(key).alias("first"))
    firsts = sorted(dealt.collect(), key=lambda r: r["range"])
    if not firsts:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    kind = keys.schema[key].dataType.simpleString()
    before = [(r["first"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    guests = rows.sparkSession.createDataFrame(before, f"first {kind}, guest_of double")
    # One row per range at most.
    placed = ranges.transform(rows.withColumn("at", at)).join(F.broadcast(guests), F.col(key).eqNullSafe(F.col("first")), "left").withColumn(
        "seat", F.explode(F.when(F.col("guest_of").isNull(), F.array(here)).otherwise(F.array(here, there)))
    )
    order = Window.partitionBy("seat.of").orderBy("seat.guest", F.col(key).asc_nulls_last(), F.xxhash64(*columns))
    return (
        placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .filter(~F.col("seat.guest"))
        .select(*rows.columns, *[f"next_{c}" for c in columns])
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same with its second half taken from the next document.

    The edited text has the last ``floor(n_chars / 2)`` code points replaced by
    the first as many, or all, of the next document by ascending ``doc_id``.
    Returns the texts' digests and likenesses, one row per input row. A null
    text is empty and equals any other empty text. Other columns are not read.
    """
    own = fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    joined = (
        with_next(own, docs.select("doc_id"), ["text", "fingerprint"])
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)
            ),
        )
        .select("doc_id", "n_chars", "edited", "fingerprint", "next_fingerprint")
    )
    both = compare(fingerprint(joined, "edited", "edited_fingerprint"), "fingerprint", "edited_fingerprint", "near_edited")
    return compare(both, "fingerprint", "next_fingerprint", "near_next")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likenesses."""
    return compare_edited(Tables(spark, root)["documents"]).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
