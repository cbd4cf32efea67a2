"""Audit jobs over the source extracts and the landing table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.audit import (audit_foreign_key, audit_primary_key, distinct_key_count,
                                       reconcile_counts)
from starforge.operators.audit import row_counts as count_rows
from starforge.schemas import EXTRACTS, SOURCE_KEYS
from starforge.sources.landing import LANDINGS, blank, landed_dimension_sql, parsed_records
from starforge.sources.tables import Tables

# Declared references: (child table, child columns, parent table, parent columns).
REFERENCES = (
    ("src_lineitem", ("l_orderkey",), "src_orders", ("o_orderkey",)),
    ("src_lineitem", ("l_suppkey",), "src_supplier", ("s_suppkey",)),
    ("src_lineitem", ("l_partkey",), "src_part", ("p_partkey",)),
    ("src_lineitem", ("l_partkey", "l_suppkey"), "src_partsupp", ("ps_partkey", "ps_suppkey")),
    ("src_orders", ("o_custkey",), "src_customer", ("c_custkey",)),
    ("src_partsupp", ("ps_suppkey",), "src_supplier", ("s_suppkey",)),
    ("src_partsupp", ("ps_partkey",), "src_part", ("p_partkey",)),
    ("src_supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    ("src_customer", ("c_nationkey",), "nation", ("n_nationkey",)),
)


def reference_name(child: str, child_cols, parent: str) -> str:
    """'child.column->parent', pair columns joined by '+'."""
    return f"{child}.{'+'.join(child_cols)}->{parent}"


def row_counts_tables(t: Tables) -> DataFrame:
    return count_rows({name: t[name] for name in (*EXTRACTS, "landing_json")})


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts of every source extract and of the landing table."""
    return row_counts_tables(Tables(spark, root))


def audit_primary_keys_tables(t: Tables) -> DataFrame:
    frames = [audit_primary_key(t[name], SOURCE_KEYS[name], name) for name in EXTRACTS]
    return reduce(DataFrame.unionByName, frames)


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated declared keys in each source extract."""
    return audit_primary_keys_tables(Tables(spark, root))


def audit_foreign_keys_tables(t: Tables) -> DataFrame:
    frames = [audit_foreign_key(t[child], ccols, t[parent], pcols,
                                reference_name(child, ccols, parent))
              for child, ccols, parent, pcols in REFERENCES]
    return reduce(DataFrame.unionByName, frames)


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row, per reference and value."""
    return audit_foreign_keys_tables(Tables(spark, root))


def reconcile_load_counts_tables(t: Tables) -> DataFrame:
    """Expected (distinct keys) against loaded (stored rows) per extract and landing folder."""
    expected, loaded = [], []
    for name in EXTRACTS:
        expected.append(distinct_key_count(t[name], SOURCE_KEYS[name]).select(
            F.lit(name).alias("name"), F.col("n").alias("expected")))
        loaded.append(t[name].agg(F.count(F.lit(1)).alias("loaded")).select(
            F.lit(name).alias("name"), "loaded"))
    lines = t.landing_json
    for folder, landing in LANDINGS.items():
        name = f"landing_json/{folder}"
        recs = parsed_records(lines, landing)
        expected.append(recs.select(landing.key).distinct().agg(
            F.count(F.lit(1)).alias("expected")).select(F.lit(name).alias("name"), "expected"))
        loaded.append(lines.where((F.col("folder") == folder) & ~blank(F.col("line")))
                      .agg(F.count(F.lit(1)).alias("loaded"))
                      .select(F.lit(name).alias("name"), "loaded"))
    return reconcile_counts(reduce(DataFrame.unionByName, expected),
                            reduce(DataFrame.unionByName, loaded))


def reconcile_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Expected against loaded row counts per table and landing folder, with the gap."""
    return reconcile_load_counts_tables(Tables(spark, root))


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}"
    for n in (*EXTRACTS, "landing_json"))


def _key_text_sql(cols) -> str:
    return " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)


AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, {_key_text_sql(SOURCE_KEYS[name])} AS key_text,
       count(*) AS rows, count(DISTINCT t) AS distinct_rows,
       ({' OR '.join(f'{k} IS NULL' for k in SOURCE_KEYS[name])}) AS has_null
FROM {name} t
GROUP BY {', '.join(SOURCE_KEYS[name])}
HAVING count(*) > 1 OR ({' OR '.join(f'{k} IS NULL' for k in SOURCE_KEYS[name])})
""" for name in EXTRACTS)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{reference_name(child, ccols, parent)}' AS reference, {_key_text_sql(ccols)} AS missing_key,
       count(*) AS child_rows
FROM {child} c
WHERE {' AND '.join(f'c.{x} IS NOT NULL' for x in ccols)}
  AND NOT EXISTS (SELECT 1 FROM {parent} p
                  WHERE {' AND '.join(f'p.{p} = c.{x}' for x, p in zip(ccols, pcols))})
GROUP BY {', '.join(ccols)}
""" for child, ccols, parent, pcols in REFERENCES)

RECONCILE_LOAD_COUNTS_SQL = " UNION ALL ".join([f"""
SELECT '{name}' AS name, e.n AS expected, l.n AS loaded, l.n - e.n AS difference,
       CASE WHEN e.n <> 0 THEN CAST(l.n AS DOUBLE) / e.n END AS ratio
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {', '.join(SOURCE_KEYS[name])} FROM {name})) e,
     (SELECT count(*) AS n FROM {name}) l
""" for name in EXTRACTS] + [f"""
SELECT 'landing_json/{folder}' AS name, e.n, l.n, l.n - e.n,
       CASE WHEN e.n <> 0 THEN CAST(l.n AS DOUBLE) / e.n END
FROM (SELECT count(DISTINCT {landing.key}) AS n FROM ({landed_dimension_sql(folder)})) e,
     (SELECT count(*) AS n FROM landing_json
      WHERE folder = '{folder}' AND NOT regexp_matches(line, '^\\s*$')) l
""" for folder, landing in LANDINGS.items()])
