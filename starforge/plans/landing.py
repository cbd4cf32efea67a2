"""Jobs over the landed dimension files: convert, profile, quarantine and collapse.

The landing table holds the raw lines of every landed file with its file
name, line number and landing time. Repeated extraction runs re-land every
key, so the same key appears once per run; these jobs turn the lines into
typed tables, show how keys were re-landed and collapse them to the latest
version, which the migrated warehouse then queries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.measures import PRICING_SELECT_SQL, pricing_final, pricing_partials
from starforge.operators.current import CURRENT_LINES_SQL, current_lines
from starforge.sinks.writers import replace_parquet
from starforge.sources.landing import (LANDINGS, Landing, latest_records, landed_dimension_sql,
                                       parse_lines, parsed_records)
from starforge.sources.tables import Tables
from starforge.workspace import work_dir


def convert_landing(lines: DataFrame, out: str, folders=tuple(LANDINGS)) -> DataFrame:
    """Parse each folder's lines into its own Parquet table under ``out``.

    Writes ``out/<folder>`` (typed records with file name, line number and
    landing time, repeats kept) and ``out/<folder>_rejects`` (unparsable
    lines with where they came from). Each line is parsed once: the
    classified lines are staged under ``out/_staging/<folder>``, partitioned
    by status, and the table, the rejects and the totals are read from
    their own partitions. A folder without lines raises before anything of
    it is written, so its earlier output stays intact. Returns per folder:
    files, parsed rows, rejects and skipped empty lines.
    """
    spark = lines.sparkSession
    totals = []
    for folder in folders:
        landing = LANDINGS[folder]
        if lines.where(F.col("folder") == folder).limit(1).count() == 0:
            raise ValueError(f"landing folder {folder!r} has no lines; nothing was written")
        classified = parse_lines(lines, landing).withColumn(
            "line", F.when(F.col("status") == "rejected", F.col("line")))
        stage = f"{out}/_staging/{folder}"
        replace_parquet(classified, stage, partition_by=["status"])
        staged = spark.read.parquet(stage)
        replace_parquet(staged.where(F.col("status") == "parsed").drop("status", "line"),
                        f"{out}/{folder}")
        replace_parquet(staged.where(F.col("status") == "rejected")
                        .select("folder", "file_name", "line_no", "line", "landed_at",
                                F.lit("unparsable").alias("reason")),
                        f"{out}/{folder}_rejects")
        totals.append(staged.groupBy("folder").agg(
            F.count_distinct("file_name").alias("files"),
            F.count(F.when(F.col("status") == "parsed", 1)).alias("rows"),
            F.count(F.when(F.col("status") == "rejected", 1)).alias("rejects"),
            F.count(F.when(F.col("status") == "skipped", 1)).alias("skipped")))
    return reduce(DataFrame.unionByName, totals)


def convert_landing_json(spark: SparkSession, root: str) -> DataFrame:
    """Convert the landed dimension lines to one typed Parquet table per folder."""
    out = work_dir(spark, "landing")
    return convert_landing(Tables(spark, root).landing_json, out)


def _entity_view(recs: DataFrame, landing: Landing) -> DataFrame:
    return recs.select(
        "folder", F.col(landing.key).alias("entity_key"),
        F.col(landing.name).alias("name"), F.col("n_name").alias("nation_name"),
        F.col(landing.acctbal).alias("acctbal"), F.col(landing.phone).alias("phone"),
        "landings")


def dedup_landed(lines: DataFrame) -> DataFrame:
    """Both landed dimensions collapsed to their latest landed version per key."""
    frames = [_entity_view(latest_records(lines, landing), landing)
              for landing in LANDINGS.values()]
    return reduce(DataFrame.unionByName, frames)


def dedup_landed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed supplier or customer key, holding its latest landed version."""
    return dedup_landed(Tables(spark, root).landing_json)


def rerun_profile(lines: DataFrame) -> DataFrame:
    """Per landed key: landings, files, distinct balances and first and last landing."""
    frames = []
    for landing in LANDINGS.values():
        recs = parsed_records(lines, landing)
        frames.append(recs.groupBy("folder", F.col(landing.key).alias("entity_key")).agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct(landing.acctbal).alias("balances"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed")))
    return reduce(DataFrame.unionByName, frames)


def landing_rerun_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each landed key was re-landed and whether its balance drifted."""
    return rerun_profile(Tables(spark, root).landing_json)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every landed line that is not a usable dimension record, with the reason."""
    frames = []
    for landing in LANDINGS.values():
        c = parse_lines(lines, landing)
        reason = (F.when(F.col("status") == "rejected", F.lit("unparsable"))
                  .when((F.col("status") == "parsed") & F.col(landing.key).isNull(),
                        F.lit("missing key")))
        frames.append(c.select("folder", "file_name", "line_no", "line", reason.alias("reason"))
                      .where(F.col("reason").isNotNull()))
    return reduce(DataFrame.unionByName, frames)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Collect every landed line that cannot be read as a dimension record."""
    return bad_lines(Tables(spark, root).landing_json)


def landed_supplier_pricing_tables(t: Tables) -> DataFrame:
    """Supplier pricing report over the landed, collapsed dimensions."""
    lines = t.landing_json
    supp = latest_records(lines, LANDINGS["dim_supplier"]).select("supplier_key", "s_name",
                                                                  "n_name")
    cust = latest_records(lines, LANDINGS["dim_customer"]).select("customer_key")
    cur = current_lines(t.src_lineitem, ["l_suppkey", "l_quantity", "l_extendedprice",
                                         "l_discount", "l_tax"])
    orders = t.src_orders.select("o_orderkey", "o_custkey")
    orders = orders.join(cust, orders.o_custkey == cust.customer_key, "left_semi")
    fact = cur.join(orders, cur.l_orderkey == orders.o_orderkey, "left_semi")
    per_supplier = pricing_partials(fact, ["l_suppkey"])
    joined = per_supplier.join(supp, per_supplier.l_suppkey == supp.supplier_key, "inner")
    return pricing_final(joined, ["n_name", "s_name"])


def landed_supplier_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Supplier pricing report over dimensions taken from the landed files."""
    return landed_supplier_pricing_tables(Tables(spark, root))


def _latest_sql(folder: str) -> str:
    key = LANDINGS[folder].key
    return f"""(SELECT * EXCLUDE (rk) FROM (
      SELECT *, row_number() OVER (PARTITION BY {key}
        ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rk,
        count(*) OVER (PARTITION BY {key}) AS landings
      FROM ({landed_dimension_sql(folder)}) WHERE {key} IS NOT NULL) WHERE rk = 1)"""


DEDUP_LANDED_DIMENSIONS_SQL = f"""
SELECT folder, supplier_key AS entity_key, s_name AS name, n_name AS nation_name,
       s_acctbal AS acctbal, s_phone AS phone, landings
FROM {_latest_sql('dim_supplier')}
UNION ALL
SELECT folder, customer_key, c_name, n_name, c_acctbal, c_phone, landings
FROM {_latest_sql('dim_customer')}
"""

LANDING_RERUN_PROFILE_SQL = f"""
SELECT folder, supplier_key AS entity_key, count(*) AS landings,
       count(DISTINCT file_name) AS files, count(DISTINCT s_acctbal) AS balances,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM ({landed_dimension_sql('dim_supplier')}) WHERE supplier_key IS NOT NULL
GROUP BY folder, supplier_key
UNION ALL
SELECT folder, customer_key, count(*), count(DISTINCT file_name), count(DISTINCT c_acctbal),
       min(landed_at), max(landed_at)
FROM ({landed_dimension_sql('dim_customer')}) WHERE customer_key IS NOT NULL
GROUP BY folder, customer_key
"""

QUARANTINE_BAD_LINES_SQL = """
WITH c AS (
  SELECT folder, file_name, line_no, line,
         coalesce(json_valid(line), false) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'
           AS is_object
  FROM landing_json
  WHERE NOT regexp_matches(line, '^\\s*$')),
k AS (
  SELECT *, json_extract(CASE WHEN is_object THEN line END,
                         CASE WHEN folder = 'dim_supplier' THEN '$.supplier_key'
                              ELSE '$.customer_key' END) AS key_json
  FROM c)
SELECT folder, file_name, line_no, line,
       CASE WHEN NOT coalesce(is_object, false) THEN 'unparsable' ELSE 'missing key' END AS reason
FROM k
WHERE NOT coalesce(is_object, false) OR key_json IS NULL OR json_type(key_json) = 'NULL'
"""

CONVERT_LANDING_JSON_SQL = """
WITH c AS (
  SELECT folder, file_name, regexp_matches(line, '^\\s*$') AS is_blank,
         coalesce(json_valid(line), false)
           AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' AS is_object
  FROM landing_json)
SELECT folder, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE NOT is_blank AND is_object) AS rows,
       count(*) FILTER (WHERE NOT is_blank AND NOT is_object) AS rejects,
       count(*) FILTER (WHERE is_blank) AS skipped
FROM c
GROUP BY folder
"""

LANDED_SUPPLIER_PRICING_SQL = f"""
WITH {CURRENT_LINES_SQL},
ds AS (SELECT * FROM {_latest_sql('dim_supplier')}),
dc AS (SELECT * FROM {_latest_sql('dim_customer')}),
fact AS (SELECT l.*, o.o_custkey FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey)
SELECT ds.n_name, ds.s_name, {PRICING_SELECT_SQL}
FROM fact l
JOIN ds ON l.l_suppkey = ds.supplier_key
JOIN dc ON l.o_custkey = dc.customer_key
GROUP BY ds.n_name, ds.s_name
"""


def dimension_history(lines: DataFrame) -> DataFrame:
    """One row per version of each landed key, with the time it was valid.

    Landings of a key at one time collapse to the greatest (file, line)
    before the key's history is ordered. A landing that changes an
    attribute starts a version; balances drift with every run and do not.
    """
    attributes = ["name", "address", "phone", "segment", "nation_name"]
    frames = []
    for landing in LANDINGS.values():
        prefix = landing.name.removesuffix("name")
        named = {"name": landing.name, "address": f"{prefix}address", "phone": landing.phone,
                 "segment": f"{prefix}mktsegment", "nation_name": "n_name"}
        fields = [F.col(c).alias(a) if c in landing.schema.names else F.lit(None).cast("string").alias(a)
                  for a, c in named.items()]
        frames.append(parsed_records(lines, landing).select(
            "folder", F.col(landing.key).alias("entity_key"), "landed_at", "file_name", "line_no",
            F.struct(*fields).alias("state"), F.col(landing.acctbal).alias("acctbal")))
    landed = reduce(DataFrame.unionByName, frames).groupBy("folder", "entity_key", "landed_at").agg(
        F.max(F.struct("file_name", "line_no", "state", "acctbal")).alias("landing"))
    entity = Window.partitionBy("folder", "entity_key")
    in_time = entity.orderBy("landed_at")
    starts = ~F.col("landing.state").eqNullSafe(F.lag("landing.state").over(in_time))
    versions = (landed.withColumn("starts", starts.cast("int"))
                .withColumn("version", F.sum("starts").over(in_time))
                .groupBy("folder", "entity_key", "version").agg(
                    F.min("landed_at").alias("valid_from"),
                    F.max(F.struct("landed_at", "landing")).alias("last"),
                    F.count(F.lit(1)).alias("landings")))
    return versions.select(
        "folder", "entity_key", "valid_from",
        F.lead("valid_from").over(entity.orderBy("valid_from")).alias("valid_to"),
        *[F.col(f"last.landing.state.{a}").alias(a) for a in attributes],
        F.col("last.landing.acctbal").alias("acctbal"), "landings")


def landed_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Turn the repeated landings of suppliers and customers into a history of their versions."""
    return dimension_history(Tables(spark, root).landing_json)


LANDED_DIMENSION_HISTORY_SQL = f"""
WITH landed AS (
  SELECT folder, supplier_key AS entity_key, landed_at, file_name, line_no, s_acctbal AS acctbal,
         row(s_name, s_address, s_phone, NULL::VARCHAR, n_name) AS state
  FROM ({landed_dimension_sql("dim_supplier")})
  UNION ALL
  SELECT folder, customer_key, landed_at, file_name, line_no, c_acctbal,
         row(c_name, c_address, c_phone, c_mktsegment, n_name)
  FROM ({landed_dimension_sql("dim_customer")})),
counted AS (
  SELECT * FROM landed WHERE entity_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY folder, entity_key, landed_at
                             ORDER BY file_name DESC, line_no DESC) = 1),
steps AS (
  SELECT *, row_number() OVER in_time = 1 OR state IS DISTINCT FROM lag(state) OVER in_time AS starts
  FROM counted WINDOW in_time AS (PARTITION BY folder, entity_key ORDER BY landed_at)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (
    PARTITION BY folder, entity_key ORDER BY landed_at) AS version FROM steps),
versions AS (
  SELECT folder, entity_key, version, min(landed_at) AS valid_from, any_value(state) AS state,
         arg_max(row(acctbal), landed_at) AS last_balance, count(*) AS landings
  FROM numbered GROUP BY ALL)
SELECT folder, entity_key, valid_from,
       lead(valid_from) OVER (PARTITION BY folder, entity_key ORDER BY valid_from) AS valid_to,
       state[1], state[2], state[3], state[4], state[5], last_balance[1], landings
FROM versions
"""
