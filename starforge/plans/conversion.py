"""Format conversion jobs: Avro to JSON lines, delimited extracts, mixed landing folders.

Each job takes the location of files that another system produced and
does all of its reading, re-encoding and writing with Spark's file
sources, so the work splits by file and by block across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.schemas import SRC_CUSTOMER, SRC_LINEITEM, SRC_ORDERS
from starforge.sinks.writers import replace_parquet, write_json_lines
from starforge.sources.delimited import scan_delimited
from starforge.sources.files import list_files, scan_avro, scan_mixed_folder, scan_tolerant, scan_undeclared


def convert_avro_to_json(spark: SparkSession, src: str, out: str,
                         schema: T.StructType | None = None) -> DataFrame:
    """Re-encode the Avro records under ``src`` as JSON lines under ``out``.

    Nulls are written explicitly, dates as ``yyyy-MM-dd`` and decimals as
    exact numbers. Returns the JSON read back with ``schema`` (or the Avro
    schema), one row per record.
    """
    records = scan_avro(spark, src, schema)
    write_json_lines(records, out)
    return spark.read.schema(schema or records.schema).option("mode", "FAILFAST").json(out)


def orders_avro_to_json(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Order records landed as Avro, re-encoded as JSON lines and read back typed."""
    return convert_avro_to_json(spark, src, out, SRC_ORDERS)


def read_lineitem_extract(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Pipe-delimited order-line dump files read with the declared line schema."""
    return scan_delimited(spark, paths, SRC_LINEITEM, sep="|", trailing_delimiter=True)


def read_customer_landing(spark: SparkSession, folder: str) -> DataFrame:
    """A customer landing folder of mixed Avro and JSON files, read into the declared schema."""
    return scan_mixed_folder(spark, folder, SRC_CUSTOMER)


def compact_to_parquet(spark: SparkSession, folder: str, out: str,
                       schema: T.StructType) -> tuple[int, int]:
    """Merge a landing folder's many small files into one Parquet table at ``out``.

    Reads the folder by content (Avro, JSON arrays, JSON lines), rebalances
    the rows into evenly sized partitions and replaces ``out``. A folder
    with no records raises before anything is written, so earlier output
    stays. Returns (files read, rows written); the row total is observed
    during the write, not counted by a second pass.
    """
    files = [p for p, n in list_files(spark, folder) if n > 0]
    if not files:
        raise ValueError(f"no records found in {folder}; {out} left as it was")
    rows = scan_mixed_folder(spark, folder, schema).hint("rebalance")
    obs = Observation("compacted")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(out)
    return len(files), int(obs.get["rows"])


def load_orders_past_damage(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Every readable order of a landing folder; what could not be read goes to ``out/rejects``."""
    rows, rejects = scan_tolerant(spark, folder, SRC_ORDERS)
    replace_parquet(rejects, f"{out}/rejects")
    return rows


def compact_undeclared(spark: SparkSession, folder: str, out: str) -> list[tuple[str, int, int]]:
    """Merge a folder of mixed files into one Parquet table at ``out``, with a text column per field found.

    Unreadable records go to ``<out>_rejects``. A folder without records
    raises before anything is written. Returns each column's name, the
    table's rows and how many of them have a value there, all counted
    during the write.
    """
    # Field names that differ only in case are different columns.
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        records, typed, rejects = scan_undeclared(spark, folder)
        found = {r.name for r in records.select(F.explode(F.map_keys("record")).alias("name")).distinct().collect()}
        if typed is not None and not typed.isEmpty():
            found |= set(typed.columns)
        names = sorted(found)
        if not names:
            raise ValueError(f"no records found in {folder}; {out} left as it was")
        rows = records.select(*[F.col("record")[name].alias(name) for name in names])
        if typed is not None:
            rows = rows.unionByName(typed, allowMissingColumns=True)
        quoted = [f"`{name.replace('`', '``')}`" for name in names]
        counts = [F.count(name).alias(f"filled_{i}") for i, name in enumerate(quoted)]
        seen = Observation("compacted")
        replace_parquet(rows.hint("rebalance").observe(seen, F.count(F.lit(1)).alias("rows"), *counts).select(*quoted), out)
    finally:
        spark.conf.set(setting, before)
    replace_parquet(rejects, f"{out}_rejects")
    return [(name, seen.get["rows"], seen.get[f"filled_{i}"]) for i, name in enumerate(names)]


def compact_folders(spark: SparkSession, root: str, folders: list[str], out: str) -> DataFrame:
    """Compact each of the ``folders`` under ``root`` into a table under ``out``; report what the tables hold.

    ``out/_totals`` keeps the number of files and rows per folder.
    """
    columns, totals = [], []
    for folder in folders:
        held = compact_undeclared(spark, f"{root}/{folder}", f"{out}/{folder}")
        totals.append((folder, len(list_files(spark, f"{root}/{folder}")), held[0][1]))
        columns += [(folder, name, rows, filled) for name, rows, filled in held if filled]
    replace_parquet(spark.createDataFrame(totals, "table_name string, files long, rows long"), f"{out}/_totals")
    return spark.createDataFrame(columns, "table_name string, column_name string, rows long, filled long")
