"""Compare two copies of a keyed table by content.

Equal row counts prove little. Here both sides are summed up per range of the
key by an order-free checksum, and only ranges whose sums differ are looked at
again, in smaller ranges, and at last row by row. As these ranges are plain
bounds on the key, Spark pushes them through joins and windows over the key
down to the scan; two copies that agree are never joined at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the key that a range spans, the widest ranges first.
RANGE_BITS = (20, 10)
#: Differing ranges up to which they are named in a filter; beyond, all rows looked at so far are compared.
NAMED_RANGES = 500


def _sums(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """Row count and checksum of each range; a null counts as a value of its column."""
    every = [F.xxhash64(*rows.columns), *[F.col(c).isNull() for c in rows.columns]]
    return rows.groupBy(F.shiftright(F.col(key).cast("long"), bits).alias("at")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*every)).alias("digest"))


def _within(key: str, places: Sequence[int | None], bits: int) -> Column:
    """Whether the key lies in one of some ranges; neighbouring ranges form one condition."""
    known, spans = sorted(p for p in places if p is not None), []
    for place in known:
        if spans and spans[-1][1] == place:
            spans[-1][1] = place + 1
        else:
            spans.append([place, place + 1])
    tests = [(F.col(key) >= low << bits) & (F.col(key) < high << bits) for low, high in spans]
    return reduce(lambda a, b: a | b, tests + ([F.col(key).isNull()] if None in places else []))


def differing_rows(source: DataFrame, copy: DataFrame, keys: Sequence[str], range_bits: Sequence[int] = RANGE_BITS) -> DataFrame:
    """Every key whose rows differ between ``source`` and ``copy``, which have the same columns.

    ``keys`` identify a row; the first is a whole number and forms the ranges.
    Returns the keys, ``status`` (``missing`` from the copy, ``surplus`` in it
    or ``changed``) and for changed rows ``changed_columns``, joined by commas.
    Values are compared exactly, and nulls are equal. Swapping the sides swaps
    missing and surplus.
    """
    copy, first = copy.select(source.columns), keys[0]
    for bits in range_bits:
        one, other = _sums(source, first, bits), _sums(copy, first, bits).toDF("copy_at", "copy_rows", "copy_digest")
        same = F.col("rows").eqNullSafe(F.col("copy_rows")) & F.col("digest").eqNullSafe(F.col("copy_digest"))
        apart = one.join(other, F.col("at").eqNullSafe(F.col("copy_at")), "full").filter(~same)
        places = [r[0] for r in apart.select(F.coalesce("at", "copy_at")).limit(NAMED_RANGES + 1).collect()]
        if len(places) > NAMED_RANGES:
            break
        kept = _within(first, places, bits) if places else F.lit(False)
        source, copy = source.filter(kept), copy.filter(kept)
        if not places:
            break
    one = source.withColumn("_here", F.lit(True)).alias("one")
    other = copy.withColumn("_here", F.lit(True)).alias("other")
    on = reduce(lambda a, b: a & b, [F.col(f"one.{k}").eqNullSafe(F.col(f"other.{k}")) for k in keys])
    differs = [
        F.when(~F.col(f"one.{c}").eqNullSafe(F.col(f"other.{c}")), F.lit(c)) for c in source.columns if c not in keys
    ]
    status = F.when(F.col("other._here").isNull(), "missing").when(F.col("one._here").isNull(), "surplus").otherwise("changed")
    found = one.join(other, on, "full").select(
        *[F.coalesce(f"one.{k}", f"other.{k}").alias(k) for k in keys], status.alias("status"), F.concat_ws(",", *differs).alias("changed_columns")
    )
    return found.filter((F.col("status") != "changed") | (F.col("changed_columns") != "")).withColumn(
        "changed_columns", F.when(F.col("status") == "changed", F.col("changed_columns"))
    )
