"""Table audits: row counts, declared-key checks, reference checks and reconciliation.

Parquet enforces no keys, so these jobs find what constraints would have
refused. Each audit pre-aggregates before it shuffles: repeated rows and
repeated references collapse in a map-side combine, so a key or a value
held by a third of all rows still reaches the reduce side as one row per
map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import key_text


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and stored row count, repeats and nulls included."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def audit_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values that repeat or have a null part.

    Columns: ``table_name``, ``key_text`` (parts as text joined by '|',
    null as ''), ``rows`` carrying the key, ``distinct_rows`` among them
    and ``has_null``. Rows are told apart by a SHA-256 digest of all their
    columns, so only keys and digests are moved, never whole rows. Copies of
    a row count together in a hash aggregate with map-side combine.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row = F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    copies = df.select(*keys, F.unhex(F.sha2(row, 256)).alias("_row")).groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where((F.col("rows") > 1) | has_null).select(
        F.lit(table_name).alias("table_name"), key_text(*keys).alias("key_text"),
        F.col("rows").cast("bigint").alias("rows"), "distinct_rows",
        has_null.alias("has_null"))


def audit_foreign_key(child: DataFrame, child_cols: Sequence[str], parent: DataFrame,
                      parent_cols: Sequence[str], reference: str) -> DataFrame:
    """Non-null child references with no parent row, with how many child rows carry each.

    References are counted per value first (map-side combine), then only
    the distinct values meet the parent's keys in an anti join.
    """
    cond_nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    refs = child.where(cond_nonnull).groupBy(*child_cols).agg(
        F.count(F.lit(1)).alias("child_rows"))
    keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(parent_cols)])
    cond = reduce(lambda a, b: a & b,
                  [refs[c] == keys[f"_pk{i}"] for i, c in enumerate(child_cols)])
    missing = refs.join(keys, cond, "left_anti")
    return missing.select(F.lit(reference).alias("reference"),
                          key_text(*child_cols).alias("missing_key"), "child_rows")


def distinct_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``n``: the number of distinct key values (a null part is a value)."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("n"))


def reconcile_counts(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare expected and loaded counts per name.

    Both inputs have ``name`` and a count (``expected`` / ``loaded``); a
    name missing on one side counts zero there. Adds ``difference`` =
    loaded − expected and ``ratio`` = loaded / expected (null when
    expected is zero).
    """
    joined = expected.join(loaded, "name", "full_outer").select(
        "name", F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"))
    return joined.select(
        "name", "expected", "loaded", (F.col("loaded") - F.col("expected")).alias("difference"),
        F.when(F.col("expected") != 0,
               F.col("loaded").cast("double") / F.col("expected").cast("double")).alias("ratio"))
