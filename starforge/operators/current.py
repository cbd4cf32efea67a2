"""Current order lines and catalogue offers.

Lines arrive in extraction batches: a fetch page may be landed twice
(exact repeated rows) and a line may be re-extracted later with corrected
quantity, price and discount. The *current* version of a line
``(l_orderkey, l_linenumber)`` is the copy with the latest ``loaded_at``;
ties go to the largest ``batch_id``, ``l_quantity``, ``l_extendedprice``
and then ``l_discount``, a null being the lowest value. Copies still tied
go to the one whose remaining columns are largest with nulls lowest, so a
copy that lost a value to a null never wins over a complete one.

The pick is one ``row_number() == 1`` window. Spark plans it as a partial
``WindowGroupLimit`` before the shuffle, so any number of copies of one
line collapse inside each map task and a hot group of copies never lands
whole in one reduce task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ("l_orderkey", "l_linenumber")

# Columns that decide which copy of a line is current, most significant first.
VERSION_ORDER = ("loaded_at", "batch_id", "l_quantity", "l_extendedprice", "l_discount")

# Remaining line columns, in the order that breaks any tie left after VERSION_ORDER.
TIE_BREAK_ORDER = (
    "l_partkey", "l_suppkey", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate",
    "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment",
)


def dedup_by_key(df: DataFrame, keys: Iterable[str],
                 order_by: Iterable[Column] | None = None) -> DataFrame:
    """One row per key value.

    Without ``order_by`` any one row per key survives (``dropDuplicates``,
    a hash aggregate with a map-side combine). With ``order_by`` the first
    row in that order survives, deterministically: a ``row_number() == 1``
    window that Spark plans with a partial limit in every map task before
    the shuffle and the final limit after it.
    """
    keys = list(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cols = df.columns
    ranked = df.select(*cols, F.row_number().over(window).alias("_dedup_rank"))
    return ranked.where(F.col("_dedup_rank") == 1).select(*cols)


def current_lines(lines: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per line key holding the line's current version.

    ``columns`` names the line columns the caller needs besides the key;
    only those, the version columns and the columns that break ties before
    them are read, so the scan prunes the rest. ``None`` keeps every column.
    """
    if columns is None:
        keep = [c for c in lines.columns if c not in LINE_KEY]
    else:
        keep = list(dict.fromkeys(c for c in columns if c not in LINE_KEY))
    # Ties are broken up to the last kept column, so every caller gets the same copy.
    last = max((TIE_BREAK_ORDER.index(c) for c in keep if c in TIE_BREAK_ORDER), default=-1)
    ties = [c for c in TIE_BREAK_ORDER[:last + 1] if c in lines.columns]
    needed = list(LINE_KEY) + list(dict.fromkeys(list(VERSION_ORDER) + ties + keep))
    order = [F.col(c).desc_nulls_last() for c in list(VERSION_ORDER) + ties]
    return dedup_by_key(lines.select(*needed), LINE_KEY, order).select(*LINE_KEY, *keep)


def offers(partsupp: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Distinct catalogue offers ``(ps_partkey, ps_suppkey)`` with ``columns``.

    Offers extracted twice are exact copies, so the distinct projection of
    the key and any columns equals the projection of the distinct rows.
    The distinct is a hash aggregate with a map-side combine.
    """
    cols = list(dict.fromkeys(["ps_partkey", "ps_suppkey", *columns]))
    return partsupp.select(*cols).distinct()


# DuckDB text of the same rule, used as the head of the reference SQL of
# every job that reads current lines.
CURRENT_LINES_SQL = """current_lines AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY l_orderkey, l_linenumber
      ORDER BY loaded_at DESC NULLS LAST, batch_id DESC NULLS LAST,
               l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST,
               l_discount DESC NULLS LAST, l_partkey DESC NULLS LAST,
               l_suppkey DESC NULLS LAST, l_tax DESC NULLS LAST,
               l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST,
               l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST,
               l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST,
               l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) AS version_rank
    FROM src_lineitem)
  WHERE version_rank = 1)"""

OFFERS_SQL = """offers AS (SELECT DISTINCT * FROM src_partsupp)"""
