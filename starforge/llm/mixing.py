"""Mix sources to target weights by Sainte-Laguë apportionment of equal word blocks.

Each source is given a target in words. The targets are turned into whole
blocks by the highest quotients ``target / (2k - 1)``, and each source's blocks
are shared out among its shards in the same way. Within a shard the documents
stand in a seeded order, and evenly spaced blocks with a seeded start are taken.

Which blocks are taken is a formula of the block's place, so the work for a
document does not depend on its length or on the number of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root

#: Words of the block that is apportioned. Small, so that small sources come near their targets;
#: a small corpus has at least so many blocks, if it has the words.
BLOCK_WORDS, LEAST_BLOCKS = 16, 1000
#: Words of a shard. A source of any size is dealt out over as many shards as this takes.
SHARD_WORDS = 1 << 18
#: A run of anything but space, tab, newline, vertical tab, form feed or carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    take ``weights`` in turn by code point, null last, and share ``share``
    times all words. No target exceeds ``most_repeats`` times its source's
    size: what is above goes to the others by weight. These windows run over
    one row per source, never over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.lit(float(most_repeats)) * F.col("source_size")
    full_first = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = full_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level is the words per unit of weight if this source and all that fill later stay below their limits.
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.lit(float(share)) * F.col("all_words") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
            / F.sum("weight").over(onward),
        )
        .withColumn("water", F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("weight") * F.col("water"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def apportion(rows: DataFrame, votes: str, seats: str, groups: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Add ``quota``: each group's ``seats`` shared out by the highest Sainte-Laguë quotients.

    All but a few seats follow from a division. The last ones, about as many
    as the group has rows, go to the highest of the next quotients; equal
    quotients go by ``key``.
    """
    group = Window.partitionBy(*groups)
    part = F.when(F.sum(votes).over(group) > 0, F.col(votes) / F.sum(votes).over(group)).otherwise(F.lit(0.0))
    sized = (
        rows.withColumn("part", part)
        .withColumn("members", F.count(F.lit(1)).over(group))
        .withColumn("sure", F.greatest(F.floor(F.col("part") * (F.col(seats) - F.col("members")) - 0.5), F.lit(0)))
        .withColumn("open", F.col(seats) - F.sum("sure").over(group))
    )
    best = Window.partitionBy(*groups).orderBy(F.col("quotient").desc(), *key, "seat")
    last = F.col("sure") + F.ceil(F.col("part") * (2 * F.col("members") + 4)) + 2
    won = (
        sized.filter((F.col("part") > 0) & (F.col("open") > 0))
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, last)))
        .withColumn("quotient", F.col("part") / (2 * F.col("seat") - 1))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= F.col("open"))
        .groupBy(*[F.col(k).alias(f"won_{k}") for k in key])
        .agg(F.count(F.lit(1)).alias("won"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"won_{k}")) for k in key]
    return (
        sized.join(won, same, "left")
        .withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0)))
        .select(*rows.columns, "quota")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 7,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words a mixture takes from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source)
    and ``taken``, one row per input row. ``taken`` counts repeats and is at
    most ``most_repeats`` times ``size``. A source's ``taken`` adds up to its
    target, but for a block or two per shard. The same rows and seed give the
    same result in any partitioning.

    Null texts count no words. Documents without a source form one source.
    Rows that repeat a document stand side by side and count separately. An
    empty table gives an empty result. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    words = sized.agg(F.sum("size")).first()[0] or 0
    block_words = max(1, min(block_words, words // LEAST_BLOCKS))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    )
    sources = apportion(targets, "target", "blocks", [], ["source"]).select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.col("quota").alias("source_blocks"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).alias("shards"),
    )
    placed = (
        sized.join(sources, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("shard", F.pmod("place", "shards"))
    )
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")
    )
    quotas = apportion(shards, "shard_size", "source_blocks", ["source"], ["source", "shard"]).select(
        F.col("source").alias("of"), F.col("shard").alias("in_shard"), "shard_size", "quota"
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "place"), "doc_id", "size")
    blocks = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks"))

    def chosen(block: Column) -> Column:
        return F.floor((block * F.col("extra") + F.col("start")) / F.col("blocks"))

    def words_before(offset: Column) -> Column:
        block = F.floor(offset / block_words)
        return chosen(block) * block_words + (chosen(block + 1) - chosen(block)) * (offset - block * block_words)

    taken = F.col("rounds") * F.col("size") + words_before(F.col("end")) - words_before(F.col("end") - F.col("size"))
    return (
        placed.drop("of")
        .join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in_shard")), "left")
        .withColumn("blocks", blocks)
        .withColumn("quota", F.least("quota", most_repeats * F.col("blocks")))
        .withColumn("rounds", F.floor(F.col("quota") / F.col("blocks")))
        .withColumn("extra", F.col("quota") - F.col("rounds") * F.col("blocks"))
        .withColumn("start", start)
        .withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The documents of a mixture, whole, each as often as its share of taken words says.

    A part of a time is rounded up or down by a seeded hash of ``doc_id``, and
    for a null one of the text and source. A text without words stays once. Rows
    that repeat a ``doc_id`` are taken alike. Columns may have any names.
    """
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text", "source"))
    name = F.struct("doc_id", nameless.alias("nameless"))
    luck = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + luck)).otherwise(1)
    named = docs.select(name.alias("doc_id"), "source", "text")
    shares = mix_sources(named, seed=seed, **options).groupBy(F.xxhash64("doc_id").alias("key"), F.col("doc_id").alias("of")).agg(F.max(times).alias("times"))
    whole = docs.select(F.struct("*").alias("doc"), name.alias("name")).withColumn("hash", F.xxhash64("name"))
    return (
        whole.join(shares.filter("times > 0"), (F.col("hash") == F.col("key")) & F.col("name").eqNullSafe(F.col("of")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
        .select("doc.*")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words a mixture weighted 3, 1, 2 by source takes from each document."""
    return mix_sources(Tables(spark, root)["documents"])
