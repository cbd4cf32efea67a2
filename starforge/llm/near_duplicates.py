"""Link documents by the Jaccard similarity of their word shingles, with a grouped prefix join.

All sets are sorted in one order, rarest shingles first. Two sets that are
similar enough share one of their first shingles, so only those are joined.
Documents with the same first shingles and the same size form a group; groups
are joined and filtered, and the sets of the groups that remain are compared
whole. Each set also has a digest of few bits that tells most pairs apart, so
those never meet.

What is wanted are the classes of documents that links connect. So each list of
groups with a shingle in common is first compared with one of its own, its
leader; then only pairs that are in different classes still are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.components import components
from starforge.llm.tables import HashTable, freed_shuffles
from starforge.llm.words import Block, mix, sequences, word_blocks
from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root

SHINGLE = 5
#: Least similarity of a link, as a fraction in whole numbers.
SIMILAR, OF = 4, 5
#: Words and shingles from this share of all on are sent to the tasks to sort by: 2**20 of each at most.
FREQUENT_SHARE = 2.0**-20
#: Words that a task counts together, and how often an item must occur there to be handed on.
CHUNK_WORDS, CHUNK_TIMES = 1 << 21, 4
#: Up to so many rows, a table is sent to the texts instead of moving them.
SENT_ROWS = 400_000
#: Portions in which texts are moved to be compared, at least and at most.
PORTIONS, MOST_PORTIONS = 4, 16
#: Portions in which elements are gathered. Each reads the texts again, and all but shared elements are freed after it.
LIST_PORTIONS = 2
#: Sets that are compared with one leader in the same task.
SLOT_SETS = 256
#: Whole numbers of 64 bits in the digest of a set. A set with more elements than that many bits has a longer one besides.
DIGEST_LONGS = 16


def shingle_sets(block: Block, values: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The sorted set of each row, of shingle hashes or of ``values`` in their place.

    A row with fewer words than a shingle has one element, all its words; one
    without words has none.
    """
    hashes = sequences(block.hashes, SHINGLE)
    for begin, end in zip(block.offsets[:-1], block.offsets[1:], strict=True):
        if end - begin >= SHINGLE:
            yield np.unique((hashes if values is None else values)[begin : end - SHINGLE + 1])
        elif end > begin:
            yield mix(sequences(block.hashes[begin:end], int(end - begin)) + np.uint64(end - begin))
        else:
            yield np.zeros(0, dtype=np.uint64)


def digest(elements: np.ndarray, longs: int = DIGEST_LONGS) -> np.ndarray:
    """For each of the digest's bits, whether an odd number of the set's elements hash to it."""
    times = np.zeros(64 * longs, dtype=np.uint8)
    # A count that starts over at 256 is odd or even as before.
    np.add.at(times, (elements % np.uint64(64 * longs)).view(np.int64), np.uint8(1))
    return np.packbits(times & 1, bitorder="little").view(np.int64)


def long_digest(elements: np.ndarray) -> np.ndarray | None:
    """A digest with a bit or more for each element of a long set, None for others; its length is a power of two."""
    if len(elements) <= 64 * DIGEST_LONGS:
        return None
    return digest(elements, (1 << (len(elements) - 1).bit_length()) // 64)


def frequent_items(docs: DataFrame) -> tuple[HashTable, np.ndarray, HashTable, np.ndarray]:
    """Frequent words and frequent shingles, with a class from 1 to 63 that grows with how often they occur.

    They only sort the shingles: any order gives the same links, a better one
    fewer comparisons. So items that are rare in every task may go missing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for kind in (0, 1):
                items, times = np.unique(np.concatenate([h[kind] for h in held]), return_counts=True)
                often = times >= CHUNK_TIMES
                columns = [np.full(often.sum(), kind), items[often].view(np.int64), times[often]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["kind", "item", "times"])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, ([2], [0], [size]))), names=["kind", "item", "times"])

        held, size = [], 0
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True):
                held.append((block.hashes, sequences(block.hashes, SHINGLE)))
                size += len(block.hashes)
                if size >= CHUNK_WORDS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    sums = docs.select("text").mapInArrow(counted, "kind long, item long, times long")
    sums = sums.groupBy("kind", "item").agg(F.sum("times").alias("times")).checkpoint()
    total = sums.filter("kind = 2").agg(F.coalesce(F.sum("times"), F.lit(1))).first()[0]
    table = sums.filter((F.col("kind") < 2) & (F.col("times") >= FREQUENT_SHARE * total)).toArrow()
    kinds, items, times = (table[c].to_numpy() for c in ("kind", "item", "times"))
    out = []
    for kind in (0, 1):
        own = np.flatnonzero(kinds == kind)
        own = own[np.argsort(items[own].view(np.uint64))]
        classes = np.clip(np.log2(times[own] / (FREQUENT_SHARE * total)) * 3 + 1, 1, 63)
        out += [HashTable(items[own].view(np.uint64)), classes.astype(np.uint64)]
    return tuple(out)


def prefix_size(size: int) -> int:
    """How many first elements of a set any similar set shares one of."""
    return size - -(-SIMILAR * size // OF) + 1 if size else 0


def with_sets(docs: DataFrame, frequent: tuple, prefixes: bool) -> DataFrame:
    """Each row's group, set and digest, or the first shingles of each group.

    ``docs`` has ``text`` and, without ``prefixes``, ``doc_id`` and ``key``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, word_classes, shingles, shingle_classes = sent.value
        seen = set()
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True):
                hashes = sequences(block.hashes, SHINGLE)
                place, own = words.find(block.hashes), np.zeros(len(block.hashes), dtype=np.uint64)
                own[place >= 0] = word_classes[place[place >= 0]]
                # A shingle is as frequent as its words together suggest, unless it is known to be frequent itself.
                classes = np.zeros(len(hashes), dtype=np.uint64)
                for step in range(SHINGLE):
                    part = own[step : step + len(hashes)]
                    classes += np.where(part == 0, 0, part + np.uint64(12))
                classes = np.minimum(classes >> np.uint64(2), np.uint64(127))
                place = shingles.find(hashes)
                classes[place >= 0] = np.uint64(128) + shingle_classes[place[place >= 0]]
                sizes, groups, nodes, digests, long_digests, elements = [], [], [], [], [], []
                for found in shingle_sets(block, (classes << np.uint64(56)) | (hashes >> np.uint64(8))):
                    first = found[: prefix_size(len(found))]
                    size = np.uint64(len(found))
                    places = np.arange(1, len(first) + 1, dtype=np.uint64)
                    group = int(mix(np.array([(mix(first) * (places * np.uint64(2) + np.uint64(1))).sum() + size]))[0].view(np.int64))
                    if prefixes:
                        if len(found) and group not in seen:
                            seen.add(group)
                            elements.append(first)
                            groups.append(group)
                            sizes.append(len(found))
                    else:
                        sizes.append(len(found))
                        groups.append(group)
                        nodes.append(int(mix(np.array([mix(found).sum() + size]))[0].view(np.int64)))
                        digests.append(digest(found))
                        long_digests.append(long_digest(found))
                if prefixes:
                    lengths = [len(e) for e in elements]
                    columns = [
                        np.concatenate([np.zeros(0, np.uint64), *elements]).view(np.int64),
                        np.repeat(np.array(groups, dtype=np.int64), lengths),
                        np.repeat(np.array(sizes, dtype=np.int32), lengths),
                        np.concatenate([np.zeros(0, np.int32), *[np.arange(n, dtype=np.int32) for n in lengths]]),
                    ]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["element", "group", "size", "place"])
                else:
                    rows = batch.slice(block.first, len(block))
                    ends = pa.array(np.arange(len(digests) + 1) * DIGEST_LONGS, pa.int32())
                    columns = [
                        rows.column("doc_id"),
                        rows.column("key"),
                        *(pa.array(x, pa.int64()) for x in (sizes, groups, nodes)),
                        pa.ListArray.from_arrays(ends, pa.array(np.concatenate(digests))),
                        pa.array(long_digests, pa.list_(pa.int64())),
                    ]
                    names = ["doc_id", "key", "size", "group", "node", "digest", "long_digest"]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    if prefixes:
        return docs.select("text").mapInArrow(sets, "element long, group long, size int, place int")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sets, f"doc_id {kind}, key long, size long, group long, node long, digest array<long>, long_digest array<long>")


def possible(size: str, place: str, other_size: str, other_place: str) -> Column:
    """Whether two sets can be similar if these are the places of their first element in common."""
    a, b = F.col(size), F.col(other_size)
    most = F.least(a - F.col(place), b - F.col(other_place))
    return (SIMILAR * F.greatest(a, b) <= OF * F.least(a, b)) & ((OF + SIMILAR) * most >= SIMILAR * (a + b))


def alike(size: str, bits: str, other_size: str, other_bits: str) -> Column:
    """Whether two sets can be similar by their digests.

    Every bit in which these differ stands for an element that only one of the
    sets has, so there are no fewer such elements than bits.
    """
    apart = sum((F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(DIGEST_LONGS)), F.lit(0))
    return (OF + SIMILAR) * apart <= (OF - SIMILAR) * (F.col(size) + F.col(other_size))


def without_far(pairs: DataFrame, long_sets: DataFrame) -> DataFrame:
    """Drop the ``pairs`` (``leader``, ``node``) of long sets that cannot be similar by their long digests.

    ``long_sets`` has ``node``, ``size`` and ``long_digest``. The short digest
    has too few bits to tell such sets apart, and their texts are the longest to move.
    """
    leaders = long_sets.select(F.col("node").alias("leader"), F.col("size").alias("other_size"), F.col("long_digest").alias("other_digest"))
    bits, other = F.col("long_digest"), F.col("other_digest")
    length = F.least(F.size(bits), F.size(other))

    # Sets of similar size have digests of one length, or one twice as long, whose halves together make the shorter one.
    def folded(digest: Column, i: Column) -> Column:
        return F.when(F.size(digest) > length, digest[i].bitwiseXOR(digest[i + length])).otherwise(digest[i])

    apart = F.aggregate(
        F.sequence(F.lit(0), length - 1), F.lit(0), lambda sum_, i: sum_ + F.bit_count(folded(bits, i).bitwiseXOR(folded(other, i)))
    )
    near = (OF + SIMILAR) * apart <= (OF - SIMILAR) * (F.col("size") + F.col("other_size"))
    known = pairs.join(long_sets, "node", "left").join(leaders, "leader", "left")
    return known.filter(F.when(bits.isNotNull() & other.isNotNull(), near).otherwise(F.lit(True))).select("leader", "node")


def compare(docs: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the whole sets of all ``pairs`` (``leader``, ``node``) and return those that are similar enough.

    ``texts`` has the ``key`` of one row of ``docs`` for each node. A leader
    with many partners meets them in several tasks.
    """
    slots = pairs.groupBy("leader").agg(F.ceil(F.count("*") / SLOT_SETS).alias("slots"))
    members = pairs.join(slots, "leader").withColumn("slot", F.pmod(F.xxhash64("node"), "slots"))
    members = members.select("leader", "slot", "node")
    leaders = members.select("leader", "slot", F.col("leader").alias("node")).distinct()
    seats = members.unionAll(leaders).join(texts, "node").select("leader", "slot", "node", "key").checkpoint()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, held = None, None
        for batch in batches:
            found = []
            names, nodes = (batch.column(c).to_pylist() for c in ("leader", "node"))
            row = 0
            for block in word_blocks(batch.column("text"), lower=True):
                for own in shingle_sets(block):
                    if nodes[row] == names[row]:
                        leader, held = names[row], own
                    elif leader == names[row]:
                        place = np.minimum(np.searchsorted(held, own), len(held) - 1)
                        shared = int((held[place] == own).sum())
                        if OF * shared >= SIMILAR * (len(held) + len(own) - shared):
                            found.append((leader, nodes[row]))
                    row += 1
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), names=["leader", "node"])

    # Texts are moved in portions, each freed before the next, and only those that a pair names. Beyond so many
    # portions it costs less to sort all texts by key once.
    portions = max(PORTIONS, -(-seats.count() // (SENT_ROWS // 2)))
    portion = F.pmod(F.xxhash64("leader", "slot"), F.lit(portions))
    parts = [F.broadcast(seats.filter(portion == i)) for i in range(portions)] if portions <= MOST_PORTIONS else [seats]
    links = []
    for part in parts:
        placed = (
            docs.join(part, "key")
            .select("leader", "slot", "node", "text")
            .repartition("leader", "slot")
            .sortWithinPartitions("leader", "slot", F.col("node") != F.col("leader"))
        )
        links.append(placed.mapInArrow(compared, "leader long, node long").checkpoint())
    return reduce(DataFrame.unionAll, links)


def link_documents(docs: DataFrame) -> DataFrame:
    """Classes of documents that links connect.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id``, the
    smallest ``doc_id`` of the class, ``key``, ``xxhash64`` of ``doc_id`` and
    ``text``, and ``class``, a number for the class itself that is null for texts
    without words; one row per input row. Texts are
    lower-cased from A to Z. A text with fewer than five words has one element,
    all its words; a null text or one without words has none and is linked with
    nothing. Equal texts are linked, so repeated rows are in one class. A null
    ``doc_id`` names no class unless it is alone there. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    # Every step ends in a checkpoint, so nothing reads its shuffles again.
    with freed_shuffles(docs.sparkSession):
        return _linked(docs)


def _linked(docs: DataFrame) -> DataFrame:
    """The steps of :func:`link_documents`."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    frequent = frequent_items(docs)
    rows = with_sets(docs, frequent, prefixes=False).checkpoint()
    of_node = [F.first(c).alias(c) for c in ("size", "digest", "long_digest")]
    nodes = rows.filter("size > 0").groupBy("group", "node").agg(*of_node, F.min("key").alias("key")).checkpoint()
    texts = nodes.select("node", "key")
    long_sets = nodes.filter("long_digest is not null").select("node", "size", "long_digest")
    nodes = nodes.drop("long_digest")

    # Elements that the same groups hold are one list: its pairs meet once, at the first place of each group.
    by_element, hashed = Window.partitionBy("element"), F.xxhash64("group")
    lists = []
    for portion in range(LIST_PORTIONS):
        shared = (
            with_sets(docs, frequent, prefixes=True)
            .filter(F.pmod(F.xxhash64("element"), F.lit(LIST_PORTIONS)) == portion)
            .withColumn("least", F.min("group").over(by_element))
            .withColumn("most", F.max("group").over(by_element))
            .filter("least != most")
            .withColumn("high", F.sum(F.shiftright(hashed, 32)).over(by_element))
            .withColumn("low", F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))).over(by_element))
            .withColumn("element", F.xxhash64("least", "most", "high", "low"))
        )
        lists.append(shared.groupBy("element", "group", "size").agg(F.min("place").alias("place")).checkpoint())
    lists = (
        reduce(DataFrame.unionAll, lists)
        .groupBy("element", "group", "size")
        .agg(F.min("place").alias("place"))
        .withColumn("leader", F.min(F.struct("place", "size", "group")).over(by_element))
        .checkpoint()
    )
    # One set stands for its group; the others of the group are compared with it.
    least = F.min(F.struct("node", "size", "digest"))
    chief = nodes.groupBy("group").agg(least.alias("chief")).select(
        F.col("group").alias("other"), *[F.col(f"chief.{c}").alias(f"other_{c}") for c in ("node", "size", "digest")]
    )
    stars = (
        lists.filter(F.col("group") != F.col("leader.group"))
        .withColumns({"other_size": F.col("leader.size"), "other_place": F.col("leader.place"), "other": F.col("leader.group")})
        .filter(possible("size", "place", "other_size", "other_place"))
        .select("group", "other")
        .distinct()
    )
    inside = nodes.select("group", F.col("group").alias("other")).distinct()
    near = (
        stars.unionAll(inside)
        .join(nodes.drop("key"), "group")
        .join(chief, "other")
        .filter((F.col("node") != F.col("other_node")) & alike("size", "digest", "other_size", "other_digest"))
        .select(F.col("other_node").alias("leader"), "node")
        .distinct()
    )
    links = compare(docs, without_far(near, long_sets).checkpoint(), texts)
    classes = components(links)

    # What the leaders left apart: every pair of two classes that can be similar still.
    several = nodes.groupBy("group").agg(F.count("*").alias("sets")).filter("sets > 1")
    seats = lists.select("element", "group", "place").unionAll(several.select("group", "group", F.lit(0)))
    named = nodes.drop("key").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    seats = seats.join(named.drop("component"), "group")
    parts = seats.groupBy("element", "class").agg(F.count("*").alias("members"))
    main = parts.groupBy("element").agg(F.max_by("class", F.struct("members", "class")).alias("main"), F.count("*").alias("classes"))
    seats = seats.drop("group").join(main.filter("classes > 1").drop("classes"), "element").checkpoint()
    others = seats.filter(F.col("class") != F.col("main")).select(
        "element", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "class", "digest")]
    )
    rest = (
        others.join(seats, "element")
        .filter((F.col("class") != F.col("other_class")) & ((F.col("class") == F.col("main")) | (F.col("node") < F.col("other_node"))))
        .filter(possible("size", "place", "other_size", "other_place") & alike("size", "digest", "other_size", "other_digest"))
        .select(F.col("other_node").alias("leader"), "node")
        .distinct()
    )
    more = compare(docs, without_far(rest, long_sets).checkpoint(), texts)
    classes = components(links.unionAll(more))

    named = rows.join(classes, "node", "left").withColumn(
        "class", F.when(F.col("size") > 0, F.coalesce("component", "node"))
    )
    names = named.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "key", "class"
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each class of near duplicates, with all its columns.

    Texts without words are in no class and stay. Of rows that repeat a
    ``doc_id``, one that names the class stays; a null ``doc_id`` stays only in
    a class without any other.
    """
    linked = link_documents(docs)
    single = F.when(F.col("n_shingles") == 0, F.col("key"))
    order = Window.partitionBy(F.col("class"), single).orderBy(F.col("doc_id").asc_nulls_last(), "key")
    stays = linked.withColumn("turn", F.row_number().over(order)).filter("turn = 1").select("key")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    return keyed.join(stays, F.col("_key") == stays["key"], "left_semi").dropDuplicates(["_key"]).drop("_key")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return link_documents(Tables(spark, root)["documents"]).drop("key", "class")
