"""Landed dimension files: raw JSON lines parsed into typed dimension rows.

Each landed line should be one JSON object. A line is *skipped* when it is
empty or white space only, *rejected* when it is not a single JSON object
(truncated, an array, a scalar, text around the object, or a value of the
wrong type), and *parsed* otherwise. Parsing is Spark's ``from_json`` in
permissive mode with a corrupt-record column, so it runs in the JVM on
every executor with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import one_json_object
from starforge.schemas import MONEY

LANDED_SUPPLIER = T.StructType([
    T.StructField("supplier_key", T.LongType()), T.StructField("s_name", T.StringType()),
    T.StructField("s_address", T.StringType()), T.StructField("s_phone", T.StringType()),
    T.StructField("s_acctbal", MONEY), T.StructField("n_name", T.StringType()),
    T.StructField("n_regionkey", T.IntegerType()),
])
LANDED_CUSTOMER = T.StructType([
    T.StructField("customer_key", T.LongType()), T.StructField("c_name", T.StringType()),
    T.StructField("c_address", T.StringType()), T.StructField("c_phone", T.StringType()),
    T.StructField("c_mktsegment", T.StringType()), T.StructField("n_name", T.StringType()),
    T.StructField("c_acctbal", MONEY),
])


class Landing:
    """How one landing folder's lines map to a dimension."""

    def __init__(self, folder: str, schema: T.StructType, key: str, name: str, acctbal: str,
                 phone: str):
        self.folder = folder
        self.schema = schema
        self.key = key
        self.name = name
        self.acctbal = acctbal
        self.phone = phone


# The two landed dimensions: folder, record schema, key and the columns that
# play the roles of name, balance and phone.
LANDINGS = {
    "dim_supplier": Landing("dim_supplier", LANDED_SUPPLIER, "supplier_key", "s_name",
                            "s_acctbal", "s_phone"),
    "dim_customer": Landing("dim_customer", LANDED_CUSTOMER, "customer_key", "c_name",
                            "c_acctbal", "c_phone"),
}



def blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(r"^\s*$")


def parse_lines(lines: DataFrame, landing: Landing) -> DataFrame:
    """Classify and parse the lines of one folder.

    Returns the lineage columns (``folder``, ``file_name``, ``line_no``,
    ``line``, ``landed_at``), a ``status`` of ``parsed``, ``rejected`` or
    ``skipped``, and the record's fields (null unless parsed).
    """
    rows = lines.where(F.col("folder") == landing.folder)
    # A field of another type than declared becomes null; the rest of its record stays.
    rec = F.from_json(F.col("line"), landing.schema, {"mode": "PERMISSIVE"})
    parsed = rows.withColumn("_rec", rec).withColumn(
        "status",
        F.when(blank(F.col("line")), F.lit("skipped"))
        .when(F.col("_rec").isNull() | ~one_json_object(F.col("line")), F.lit("rejected"))
        .otherwise(F.lit("parsed")),
    )
    fields = [F.when(F.col("status") == "parsed", F.col(f"_rec.{f.name}")).alias(f.name)
              for f in landing.schema.fields]
    return parsed.select("folder", "file_name", "line_no", "line", "landed_at", "status", *fields)


def parsed_records(lines: DataFrame, landing: Landing) -> DataFrame:
    """Parsed lines of one folder that carry a non-null key."""
    return (parse_lines(lines, landing)
            .where((F.col("status") == "parsed") & F.col(landing.key).isNotNull())
            .drop("status", "line"))


def latest_records(lines: DataFrame, landing: Landing) -> DataFrame:
    """One row per key: the record landed last, ties to the greatest (file_name, line_no).

    One aggregation: ``max`` over a struct led by the landing time picks
    the latest record, and the same pass counts the key's landings. The
    map-side combine folds any number of re-landings of a key per task.
    """
    recs = parsed_records(lines, landing)
    values = [f.name for f in landing.schema.fields if f.name != landing.key]
    latest = F.max(F.struct("landed_at", "file_name", "line_no", *values)).alias("_latest")
    agg = recs.groupBy("folder", landing.key).agg(latest, F.count(F.lit(1)).alias("landings"))
    return agg.select("folder", landing.key, *[F.col(f"_latest.{v}").alias(v) for v in values],
                      F.col("_latest.landed_at").alias("landed_at"), "landings")


def landed_dimension_sql(folder: str) -> str:
    """DuckDB text of the parsed, keyed records of one folder (used by reference SQL)."""
    landing = LANDINGS[folder]
    cols = []
    for f in landing.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(f"json_extract_string(line, '$.{f.name}') AS {f.name}")
        else:
            duck = {"bigint": "BIGINT", "int": "INTEGER"}.get(f.dataType.simpleString(),
                                                               "DECIMAL(10,2)")
            cols.append(f"CAST(json_extract(line, '$.{f.name}') AS {duck}) AS {f.name}")
    return (f"SELECT folder, file_name, line_no, landed_at, {', '.join(cols)} FROM landing_json "
            f"WHERE folder = '{folder}' AND NOT regexp_matches(line, '^\\s*$') "
            f"AND coalesce(json_valid(line), false) "
            f"AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT'")
