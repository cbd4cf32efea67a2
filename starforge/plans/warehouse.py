"""Build and publish the warehouse: conformed extracts, the star, reports and landing files.

Every job writes below a folder it is given (or a fresh one under the
session's shared checkpoint folder) and replaces earlier output, so a rerun
after a failure or a lost executor yields the same tables. Counts that the
jobs report are read back from what was written: Parquet answers them from
file footers, and they prove the write rather than the plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators import star
from starforge.operators.audit import audit_foreign_key, audit_primary_key, reconcile_counts
from starforge.operators.current import CURRENT_LINES_SQL, current_lines
from starforge.plans.pricing import supplier_pricing
from starforge.schemas import EXTRACTS, FACT_LINEITEM, SOURCE_KEYS, STAR_KEYS, STAR_SCHEMAS
from starforge.sinks.layouts import file_spans, store_along_curve, store_in_buckets
from starforge.sinks.writers import replace_parquet, write_csv_report, write_json_lines
from starforge.sources.files import avro_format, scan_avro
from starforge.sources.tables import Tables
from starforge.workspace import work_dir

STAR_TABLES = ("dim_supplier", "dim_customer", "dim_part", "dim_nation", "dim_date",
               "fact_lineitem")

# Fact columns that must find a dimension row: (fact column, dimension, its key).
FACT_REFERENCES = (
    ("supplier_key", "dim_supplier", "supplier_key"),
    ("customer_key", "dim_customer", "customer_key"),
    ("ship_date", "dim_date", "full_date"),
)


def _count(df: DataFrame, name: str, label: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(label)).select(F.lit(name).alias("table_name"), label)


def _write_observed(df: DataFrame, path: str, name: str) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the rows the plan produced."""
    obs = Observation(f"rows_{name}")
    replace_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def build_warehouse(t: Tables, out: str) -> DataFrame:
    """Build, publish and audit the star under ``out``; return the published row counts.

    Publishes ``out/<table>`` for the supplier, customer, part, nation and
    date dimensions and the line fact, replacing earlier output. Then it
    audits every table's key (``out/_audit/primary_keys``), the fact's
    references to its dimensions (``out/_audit/foreign_keys``) and the
    rows each plan produced against the rows read back
    (``out/_audit/reconcile``). Findings are written, never raised.
    """
    spark = t.spark
    built = {
        "dim_supplier": star.dim_supplier(t.src_supplier, t.nation),
        "dim_customer": star.dim_customer(t.src_customer, t.nation),
        "dim_part": star.dim_part(t.src_part),
        "dim_nation": star.dim_nation(t.nation, t.region),
        "fact_lineitem": star.fact_lineitem(t.src_lineitem, t.src_orders),
    }
    expected = {}
    for name, df in built.items():
        expected[name] = _write_observed(df, f"{out}/{name}", name)
    fact = spark.read.parquet(f"{out}/fact_lineitem")
    expected["dim_date"] = _write_observed(star.dim_date(fact, "ship_date"), f"{out}/dim_date",
                                           "dim_date")
    published = {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{out}/{name}")
                 for name in STAR_TABLES}

    pk = reduce(DataFrame.unionByName,
                [audit_primary_key(published[n], STAR_KEYS[n], n) for n in STAR_TABLES])
    replace_parquet(pk, f"{out}/_audit/primary_keys")
    fk = reduce(DataFrame.unionByName, [
        audit_foreign_key(published["fact_lineitem"], [col], published[dim], [key],
                          f"fact_lineitem.{col}->{dim}")
        for col, dim, key in FACT_REFERENCES])
    replace_parquet(fk, f"{out}/_audit/foreign_keys")
    written = reduce(DataFrame.unionByName,
                     [_count(published[n], n, "loaded") for n in STAR_TABLES])
    exp = spark.createDataFrame([(n, expected[n]) for n in STAR_TABLES],
                                "name string, expected bigint")
    replace_parquet(reconcile_counts(exp, written.withColumnRenamed("table_name", "name")),
                    f"{out}/_audit/reconcile")
    return reduce(DataFrame.unionByName, [_count(published[n], n) for n in STAR_TABLES])


def build_star_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star from the extracts under ``root``; report its row counts."""
    return build_warehouse(Tables(spark, root), work_dir(spark, "warehouse"))


def audit_findings(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The audit tables a warehouse build wrote under ``out``."""
    return {name: spark.read.parquet(f"{out}/_audit/{name}")
            for name in ("primary_keys", "foreign_keys", "reconcile")}


BUILD_STAR_WAREHOUSE_SQL = f"""
WITH {CURRENT_LINES_SQL},
fact AS (SELECT l.l_shipdate FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey)
SELECT 'dim_supplier' AS table_name, count(*) AS row_count
  FROM src_supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey
UNION ALL SELECT 'dim_customer', count(*)
  FROM src_customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
UNION ALL SELECT 'dim_part', count(*) FROM src_part
UNION ALL SELECT 'dim_nation', count(*) FROM nation n JOIN region r ON n.n_regionkey = r.r_regionkey
UNION ALL SELECT 'dim_date', coalesce(date_diff('day', min(l_shipdate), max(l_shipdate)) + 1, 0)
  FROM fact
UNION ALL SELECT 'fact_lineitem', count(*) FROM fact
"""


# ---------------------------------------------------------------- ingest
def ingest(t: Tables, out: str) -> DataFrame:
    """Conform the six extracts, quarantine bad rows and write one table per extract.

    Each extract is read with its declared schema. A row is rejected when a
    declared key part is null, and a line also when its order is missing.
    The keys of missing orders are found first, from keys alone, so whole
    rows move only once, where exact repeats collapse and lines keep their
    current version. Returns rows read, written and rejected per extract.
    """
    spark = t.spark
    missing = f"{out}/_missing_orders"
    orders = t.src_orders.select(F.col("o_orderkey").alias("l_orderkey"))
    replace_parquet(t.src_lineitem.select("l_orderkey").where("l_orderkey IS NOT NULL").distinct().join(orders, "l_orderkey", "left_anti"), missing)
    missing = spark.read.schema("l_orderkey long").parquet(missing)
    reports = []
    for name in EXTRACTS:
        df = t[name]
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in SOURCE_KEYS[name]])
        accepted, rejected = df.where(~null_key), df.where(null_key).withColumn("reject_reason", F.lit("null key"))
        if name == "src_lineitem":
            orphans = accepted.join(missing, "l_orderkey", "left_semi").withColumn("reject_reason", F.lit("no order"))
            rejected = rejected.unionByName(orphans)
            conformed = current_lines(accepted.join(missing, "l_orderkey", "left_anti"))
        else:
            conformed = accepted.distinct()
        replace_parquet(conformed.select(*df.columns), f"{out}/{name}")
        replace_parquet(rejected, f"{out}/_quarantine/{name}")
        reports.append((name, df.count(), spark.read.parquet(f"{out}/{name}").count(),
                        spark.read.parquet(f"{out}/_quarantine/{name}").count()))
    return spark.createDataFrame(
        reports, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def ingest_source_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Read, validate, quarantine and write the six source extracts; report the counts."""
    return ingest(Tables(spark, root), work_dir(spark, "ingest"))


def _ingest_sql(name: str) -> str:
    keys = SOURCE_KEYS[name]
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    if name == "src_lineitem":
        return f"""
SELECT 'src_lineitem' AS table_name, (SELECT count(*) FROM src_lineitem) AS rows_read,
       (SELECT count(*) FROM current_lines
         WHERE l_orderkey IN (SELECT o_orderkey FROM src_orders)
           AND l_linenumber IS NOT NULL) AS rows_written,
       (SELECT count(*) FROM src_lineitem
         WHERE {null_key} OR l_orderkey NOT IN (SELECT o_orderkey FROM src_orders
                                                WHERE o_orderkey IS NOT NULL)) AS rows_rejected"""
    return f"""
SELECT '{name}', (SELECT count(*) FROM {name}),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({null_key}))),
       (SELECT count(*) FROM {name} WHERE {null_key})"""


INGEST_SOURCE_EXTRACTS_SQL = f"WITH {CURRENT_LINES_SQL} " + " UNION ALL ".join(
    _ingest_sql(n) for n in EXTRACTS)


# ---------------------------------------------------------------- publish by ship year
def publish_fact_partitioned(fact: DataFrame, out: str) -> DataFrame:
    """Write the fact in one folder per ship year (nulls in their own); return rows per folder.

    Rows are not repartitioned by year: each task writes its rows into the
    year folders it holds, so no single task receives a whole year.
    """
    spark = fact.sparkSession
    with_year = fact.withColumn("ship_year", F.year("ship_date"))
    replace_parquet(with_year, out, partition_by=["ship_year"])
    return read_fact_by_year(spark, out).groupBy("ship_year").agg(
        F.count(F.lit(1)).alias("rows"))


def read_fact_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The year-partitioned fact; filters on ``ship_year`` prune folders."""
    schema = T.StructType(FACT_LINEITEM.fields + [T.StructField("ship_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


def publish_fact_by_ship_year(spark: SparkSession, root: str) -> DataFrame:
    """Publish the line fact partitioned by ship year; report rows per year folder."""
    t = Tables(spark, root)
    fact = star.fact_lineitem(t.src_lineitem, t.src_orders)
    return publish_fact_partitioned(fact, work_dir(spark, "fact_by_year"))


PUBLISH_FACT_BY_SHIP_YEAR_SQL = f"""
WITH {CURRENT_LINES_SQL}
SELECT CAST(year(l.l_shipdate) AS INTEGER) AS ship_year, count(*) AS rows
FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey
GROUP BY 1
"""


# ---------------------------------------------------------------- publish by order, date and supplier
def fact_from_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Store lines and orders in buckets of the order key and build the fact from them without a shuffle.

    A warehouse stores both once a load; every later build of the fact joins them where they lie.
    """
    t, out = Tables(spark, root), work_dir(spark, "buckets")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    suffix = out.rsplit("-", 1)[1]
    lines = store_in_buckets(t.src_lineitem, f"lines_{suffix}", f"{out}/lines", "l_orderkey", buckets)
    orders = store_in_buckets(t.src_orders.select("o_orderkey", "o_custkey"), f"orders_{suffix}", f"{out}/orders",
                              "o_orderkey", buckets)
    return star.fact_lineitem(lines, orders)


def publish_fact_by_date_and_supplier(spark: SparkSession, root: str, files: int = 64) -> DataFrame:
    """Publish the line fact so that filters on ship date or supplier read few files; report what each file spans."""
    t, out = Tables(spark, root), work_dir(spark, "fact_by_date_and_supplier")
    store_along_curve(star.fact_lineitem(t.src_lineitem, t.src_orders), out, ["ship_date", "supplier_key"], files)
    return file_spans(spark.read.schema(FACT_LINEITEM).parquet(out), ["ship_date", "supplier_key"])


# ---------------------------------------------------------------- CSV report
REPORT_SCHEMA = T.StructType([
    T.StructField("n_name", T.StringType()), T.StructField("s_name", T.StringType()),
    T.StructField("sum_qty", T.DecimalType(38, 2)),
    T.StructField("sum_base_price", T.DecimalType(38, 2)),
    T.StructField("sum_disc_price", T.DecimalType(38, 4)),
    T.StructField("sum_charge", T.DecimalType(38, 6)),
    T.StructField("avg_qty", T.DoubleType()), T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_disc", T.DoubleType()), T.StructField("count_order", T.LongType()),
])


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report written by :func:`write_csv_report`, typed by ``schema``."""
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def publish_report(report: DataFrame, out: str) -> DataFrame:
    """Write ``report`` as CSV with a header (replacing ``out``) and read it back typed."""
    write_csv_report(report, out)
    return read_csv_report(report.sparkSession, out, report.schema)


def publish_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the supplier pricing report as CSV and return it as read back."""
    report = supplier_pricing(Tables(spark, root))
    return publish_report(report, work_dir(spark, "report_csv"))


# ---------------------------------------------------------------- landing files
MAX_RECORDS_PER_FILE = 10_000


def land_star(t: Tables, out: str, max_records: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """Land the supplier and customer dimensions as JSON lines and the fact as Avro.

    Each table goes to its own folder under ``out`` (replacing its files)
    with at most ``max_records`` records per file, and is read back with
    its declared schema. Returns per table: files read back and rows.
    """
    spark = t.spark
    dims = {
        "dim_supplier": star.dim_supplier(t.src_supplier, t.nation),
        "dim_customer": star.dim_customer(t.src_customer, t.nation),
    }
    for name, df in dims.items():
        write_json_lines(df, f"{out}/{name}", max_records)
    fact = star.fact_lineitem(t.src_lineitem, t.src_orders)
    (fact.write.mode("overwrite").format(avro_format(spark))
     .option("maxRecordsPerFile", max_records).save(f"{out}/fact_lineitem"))
    frames = []
    for name in ("dim_supplier", "dim_customer", "fact_lineitem"):
        back = read_landed_star(spark, out, name)
        frames.append(back.select(F.col("_metadata.file_path").alias("_file"))
                      .agg(F.count_distinct("_file").alias("files"),
                               F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "files", "rows"))
    return reduce(DataFrame.unionByName, frames)


def read_landed_star(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read one landed star table back with its declared schema."""
    schema = STAR_SCHEMAS[name]
    if name == "fact_lineitem":
        return scan_avro(spark, f"{out}/{name}", schema)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(f"{out}/{name}")


def land_star_files(spark: SparkSession, root: str) -> DataFrame:
    """Land the star's dimensions as JSON lines and its fact as Avro, then read them back."""
    return land_star(Tables(spark, root), work_dir(spark, "landed_star"))


# ---------------------------------------------------------------- reports over the published star
def read_star(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The published star tables under ``out``, read with their declared schemas."""
    return {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{out}/{name}")
            for name in STAR_TABLES}


def warehouse_supplier_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star, then answer the supplier pricing report from the published files."""
    from starforge.plans.pricing import supplier_pricing_star

    out = work_dir(spark, "warehouse")
    build_warehouse(Tables(spark, root), out).collect()
    star_tables = read_star(spark, out)
    return supplier_pricing_star(star_tables["fact_lineitem"], star_tables["dim_supplier"],
                                 star_tables["dim_customer"])


def fact_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star and return the fact rows whose dimension reference is missing."""
    out = work_dir(spark, "warehouse")
    build_warehouse(Tables(spark, root), out).collect()
    return audit_findings(spark, out)["foreign_keys"]


FACT_REFERENCE_AUDIT_SQL = f"""
WITH {CURRENT_LINES_SQL},
fact AS (SELECT l.l_suppkey AS supplier_key, o.o_custkey AS customer_key, l.l_shipdate AS ship_date
         FROM current_lines l JOIN src_orders o ON l.l_orderkey = o.o_orderkey),
ds AS (SELECT s.s_suppkey FROM src_supplier s JOIN nation n ON s.s_nationkey = n.n_nationkey),
dc AS (SELECT c.c_custkey FROM src_customer c JOIN nation n ON c.c_nationkey = n.n_nationkey)
SELECT 'fact_lineitem.supplier_key->dim_supplier' AS reference,
       CAST(supplier_key AS VARCHAR) AS missing_key, count(*) AS child_rows
FROM fact WHERE supplier_key IS NOT NULL AND supplier_key NOT IN (SELECT s_suppkey FROM ds)
GROUP BY supplier_key
UNION ALL
SELECT 'fact_lineitem.customer_key->dim_customer', CAST(customer_key AS VARCHAR), count(*)
FROM fact WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT c_custkey FROM dc)
GROUP BY customer_key
"""
