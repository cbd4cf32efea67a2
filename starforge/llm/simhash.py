"""Near-duplicate documents by SimHash fingerprints, found through shared bytes.

Each bit of a 64-bit fingerprint tells which value most of the document's
shingle hashes have there, so documents that share most shingles differ in few
bits. Two differing bits lie in two of the eight bytes at most: a linked pair
has six bytes or more in common, each at its own position.

An inverted index lists fingerprints by bytes and their positions. A single
byte would list every 256th document, so a posting joins two neighbouring pairs
of bytes out of four. Six such postings cover every choice of two bytes that may
differ. Pairs that meet in a list are counted for shared bytes, and those that
reach six are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from starforge.llm.components import components
from starforge.llm.words import extended
from starforge.operators.skew import frequent_keys, join_spread
from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root

SHINGLE, SEED = 3, 42
#: Differing bits up to which fingerprints are linked, and the bytes that such a pair shares at least.
MOST_BITS, SHARED_BYTES = 2, 6
#: From this length on, a list's pairs outnumber the 64 neighbours of each fingerprint in it.
LONG_LIST = 64
#: Bytes of text that are cut into words together.
PIECE_BYTES = 1 << 20


def shingle_hashes(text: bytes) -> Iterator[bytes]:
    """XXH64 of every run of three words, of all words if there are fewer, piece by piece.

    The last word of a piece may go on in the next, so it and the two before it are kept back.
    """
    text, kept = text.lower(), b""
    for begin in range(0, len(text), PIECE_BYTES):
        piece = kept + text[begin : begin + PIECE_BYTES]
        words, last = piece.split(), begin + PIECE_BYTES >= len(text)
        whole = words if last else words[:-1]
        if len(whole) >= SHINGLE:
            line = b" ".join(whole)
            ends = np.cumsum(np.fromiter(map(len, whole), dtype=np.int64, count=len(whole)) + 1)
            starts = np.append(0, ends[:-SHINGLE])
            yield b"".join([xxh64_digest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[SHINGLE - 1 :] - 1).tolist())])
        elif last and whole:
            yield xxh64_digest(b" ".join(whole), SEED)
        kept = b" ".join(words[-SHINGLE:]) + (b" " if piece[-1:].isspace() else b"")


def simhash(text: str | None) -> int:
    """The fingerprint as a signed number; zero for a text without words."""
    ones, count = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes((text or "").encode()):
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(bits)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a 64-bit number; a column of that name is replaced."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t.as_py()) for t in batch.column(text)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    source = docs.drop(name) if name != text else docs
    return source.mapInArrow(added, extended(source.schema, **{name: "long"}))


def postings(prints: DataFrame) -> DataFrame:
    """Each fingerprint in its six lists: ``list`` tells the positions, ``bytes`` what stands there."""
    pairs = [0xFFFF << shift for shift in (0, 16, 32, 48)]
    masks = [int.from_bytes((a | b).to_bytes(8, "big"), "big", signed=True) for a, b in combinations(pairs, 2)]
    places = [F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)]
    return prints.select("fingerprint", F.explode(F.array(*places)).alias("at")).select("fingerprint", "at.*")


def linked(prints: DataFrame) -> DataFrame:
    """Pairs ``one`` and ``other`` of distinct fingerprints whose components are those of all links.

    ``prints`` has the column ``fingerprint``, each value once. Lists of up to
    ``LONG_LIST`` members are joined with themselves. The fingerprints of longer
    lists are linked without pairing: each names the 64 fingerprints one bit
    away, and itself. Whoever names the same one differs in two bits at most,
    and all that differ so much or less name a common one.
    """
    places = postings(prints)
    sizes = places.groupBy("list", "bytes").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    held = places.join(sizes, ["list", "bytes"]).checkpoint()
    short = held.filter(F.col("members") <= LONG_LIST)
    one = short.select("list", "bytes", F.col("fingerprint").alias("one"))
    other = short.select("list", "bytes", F.col("fingerprint").alias("other"))
    apart = F.col("one").bitwiseXOR(F.col("other"))
    shared = sum((apart.bitwiseAND(F.lit(0xFF << s if s < 56 else -(1 << 56))) == 0).cast("int") for s in range(0, 64, 8))
    pairs = one.join(other, ["list", "bytes"]).filter(F.col("one") < F.col("other")).filter(shared >= SHARED_BYTES)
    pairs = pairs.filter(F.bit_count(apart) <= MOST_BITS).select("one", "other")

    bits = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    crowded = held.filter(F.col("members") > LONG_LIST).select("fingerprint").distinct()
    named = crowded.select("fingerprint", F.explode(bits).alias("bit"))
    named = named.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("named"))
    hubs = named.groupBy("named").agg(F.min("fingerprint").alias("other"), F.count(F.lit(1)).alias("by")).filter("by > 1")
    near = named.join(hubs, "named").filter("fingerprint != other").select(F.col("fingerprint").alias("one"), "other")
    return pairs.unionAll(near).distinct()


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` as a number and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in ``MOST_BITS`` bits or
    fewer; ``component_id`` is the smallest key that a document reaches by links,
    its own included. Texts that are null, empty or without words have
    fingerprint zero and are linked like any other. Equal fingerprints are
    joined as one, however many documents have them. Repeated rows and keys all
    stay. A null key is never the smallest; a class with no other has a null
    ``component_id``. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs.select(key, text), text).select(key, "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("least")).checkpoint()
    found = components(linked(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    classes = prints.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = join_spread(classes.drop("least"), least, "component", frequent_keys(classes, "component"), ["fingerprint"])
    return join_spread(rows, classes.drop("component"), "fingerprint", frequent_keys(rows, "fingerprint"), [key])


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the class of near duplicates it belongs to."""
    found = near_duplicate_classes(Tables(spark, root)["documents"])
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
