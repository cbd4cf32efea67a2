"""File sources: Avro, JSON arrays, JSON lines, mixed landing folders.

A landing folder may mix record-container (Avro) files, pretty-printed
JSON arrays and JSON-lines files, with no extensions. The folder is
listed through Hadoop's file system API and each file is classified by its
first bytes (up to the first that is not white space; only names, sizes and these
heads reach the Spark driver). Each class is then read by Spark's own
distributed reader and the results are unioned by column name, so files
that lack a column contribute nulls for it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import one_json_object
from starforge.schemas import conform

AVRO_MAGIC = b"Obj\x01"
#: Bytes read at a time to find where a file's content begins.
READ_BYTES = 4096
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

_avro_format_cache: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The data source name that reads Avro in this deployment.

    The short name ``avro`` needs the external module registered; the file
    format class ships with Spark SQL itself, so fall back to it.
    """
    key = id(spark)
    if key not in _avro_format_cache:
        try:
            spark.read.format("avro").schema("x int").load([]).limit(0).collect()
            _avro_format_cache[key] = "avro"
        except Exception as err:
            if "Failed to find data source" not in str(err):
                raise
            _avro_format_cache[key] = AVRO_CLASS
    return _avro_format_cache[key]


def scan_avro(spark: SparkSession, paths: list[str] | str,
              schema: T.StructType | None = None) -> DataFrame:
    """Read every record of Avro container files, whatever their names."""
    reader = spark.read.format(avro_format(spark)).option("ignoreExtension", "true")
    df = reader.load(paths)
    return conform(df, schema) if schema is not None else df


def scan_json_array(spark: SparkSession, paths: list[str] | str,
                    schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array: one row per element."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(
        paths)


def scan_json_lines(spark: SparkSession, paths: list[str] | str,
                    schema: T.StructType) -> DataFrame:
    """One JSON object per line; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(paths)


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, length) of the plain files directly in ``folder`` (not recursive).

    Hidden and bookkeeping files (``_``- or ``.``-prefixed) are left out.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append((status.getPath().toString(), status.getLen()))
    return sorted(out)


def _head(spark: SparkSession, path: str, n: int = READ_BYTES) -> bytes:
    """A file's first bytes, up to and including its first part that is not all white space."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        head = part = bytes(stream.readNBytes(n))
        while part and not head.lstrip(b"\xef\xbb\xbf \t\r\n"):
            # Nothing but white space so far: only the mark at the start is worth keeping.
            part = bytes(stream.readNBytes(n))
            head = head[:3] + part
        return head
    finally:
        stream.close()


def classify(head: bytes) -> str:
    """'avro', 'json_array', 'json_lines' or 'empty' from a file's first bytes."""
    if head.startswith(AVRO_MAGIC):
        return "avro"
    text = head.lstrip(b"\xef\xbb\xbf").lstrip(b" \t\r\n")
    if not text:
        return "empty"
    return "json_array" if text.startswith(b"[") else "json_lines"


def classify_folder(spark: SparkSession, folder: str,
                    readers: int = 32) -> dict[str, list[str]]:
    """Group the files of ``folder`` by detected format.

    File heads are read concurrently (``readers`` at a time), since each
    read is a round trip to the file system and folders hold many files.
    """
    groups: dict[str, list[str]] = {"avro": [], "json_array": [], "json_lines": [], "empty": []}
    files = list_files(spark, folder)

    def kind(entry: tuple[str, int]) -> str:
        path, length = entry
        return "empty" if length == 0 else classify(_head(spark, path))

    with ThreadPoolExecutor(max_workers=max(1, min(readers, len(files)))) as pool:
        for (path, _), k in zip(files, pool.map(kind, files)):
            groups[k].append(path)
    return groups


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate record batches by column name, keeping duplicates (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_mixed_folder(spark: SparkSession, folder: str, schema: T.StructType,
                      fmt: str | None = None) -> DataFrame:
    """Read a folder mixing Avro, JSON-array and JSON-lines files into ``schema``.

    ``fmt`` ('avro', 'json_array' or 'json_lines') skips detection and reads
    every file in that format. Empty files contribute nothing.
    """
    if fmt is not None:
        groups = {fmt: [p for p, n in list_files(spark, folder) if n > 0]}
    else:
        groups = classify_folder(spark, folder)
    frames = []
    if groups.get("avro"):
        frames.append(scan_avro(spark, groups["avro"], schema))
    if groups.get("json_array"):
        frames.append(scan_json_array(spark, groups["json_array"], schema))
    if groups.get("json_lines"):
        frames.append(scan_json_lines(spark, groups["json_lines"], schema))
    if not frames:
        raise ValueError(f"no records found in {folder}")
    return conform(union_batches(frames), schema)


CORRUPT = "_corrupt_record"
REJECTS = "file_name string, reason string, record string"


def avro_is_whole(spark: SparkSession, path: str, length: int) -> bool:
    """Whether an Avro file ends as one must: with the marker that closes its header and every block.

    Only the header and the last bytes are read. This finds files that were
    cut short; damage inside a block still fails the read.
    """
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)

    def number() -> int:
        value = shift = 0
        while (byte := stream.read()) >= 128:
            value, shift = value | (byte & 127) << shift, shift + 7
        value |= byte << shift
        return (value >> 1) ^ -(value & 1)

    try:
        stream.seek(len(AVRO_MAGIC))
        while entries := number():
            if entries < 0:
                number()
            for _ in range(2 * abs(entries)):
                size = number()
                if not 0 <= size <= length - stream.getPos():
                    return False
                stream.seek(stream.getPos() + size)
        marker = bytes(stream.readNBytes(16))
        if len(marker) < 16:
            return False
        stream.seek(length - 16)
        return bytes(stream.readNBytes(16)) == marker
    finally:
        stream.close()


def json_texts(spark: SparkSession, groups: dict[str, list[str]]) -> DataFrame:
    """The text of every JSON record with its file; a damaged array is one row without text."""
    frames = [spark.createDataFrame([], "file_name string, text string")]
    name = F.col("_metadata.file_path").alias("file_name")
    if groups["json_lines"]:
        lines = spark.read.text(groups["json_lines"]).select(name, F.col("value").alias("text"))
        frames.append(lines.where(F.col("text").rlike(r"\S")))
    if groups["json_array"]:
        whole = spark.read.text(groups["json_array"], wholetext=True).select(
            name, F.from_json("value", "array<variant>", {"mode": "PERMISSIVE"}).alias("elements"))
        # Variants keep the digits of numbers, which strings would lose to doubles.
        damaged = F.col("elements").isNull().alias("damaged")
        elements = whole.select("file_name", damaged, F.explode_outer("elements").alias("element"))
        frames.append(elements.where(F.col("damaged") | F.col("element").isNotNull()).select(
            "file_name", F.to_json("element").alias("text")))
    return union_batches(frames)


def split_whole_avro(spark: SparkSession, folder: str, groups: dict[str, list[str]]) -> tuple[list[str], DataFrame]:
    """The Avro files that are whole, and a reject for each that is not."""
    lengths = dict(list_files(spark, folder))
    with ThreadPoolExecutor(max_workers=32) as pool:
        whole = list(pool.map(lambda path: avro_is_whole(spark, path, lengths[path]), groups["avro"]))
    cut = [(path, "truncated Avro file", None) for path, ok in zip(groups["avro"], whole) if not ok]
    return [path for path, ok in zip(groups["avro"], whole) if ok], spark.createDataFrame(cut, REJECTS)


def json_rejects(texts: DataFrame, good: Column) -> DataFrame:
    """File, reason and text of the JSON records that are not ``good``."""
    reason = F.when(F.col("text").isNull(), "damaged JSON array").otherwise("unreadable record")
    return texts.where(~F.coalesce(good, F.lit(False))).select("file_name", reason.alias("reason"), F.col("text").alias("record"))


def scan_tolerant(spark: SparkSession, folder: str,
                  schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read a landing folder past damaged files and lines: (rows, rejects).

    A JSON record that is not one object, or has a field of another type
    than declared, costs only itself; a JSON array or Avro file that was cut
    short is lost whole. ``rejects`` names each one's file and the reason.
    """
    groups = classify_folder(spark, folder)
    avro, rejects = split_whole_avro(spark, folder, groups)
    typed = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    # With options given, Spark parses every declared field whatever columns are asked for.
    record = F.from_json("text", typed, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    texts = json_texts(spark, groups).withColumn("parsed", record)
    good = one_json_object(F.col("text")) & F.col(f"parsed.{CORRUPT}").isNull()
    rows = conform(texts.where(good).select("parsed.*"), schema)
    if avro:
        rows = rows.unionByName(scan_avro(spark, avro, schema))
    return rows, rejects.unionByName(json_rejects(texts, good))


def value_text(name: str, kind: T.DataType) -> Column:
    """An Avro field's value as the text that the same value has in a JSON record."""
    value = F.col(f"`{name.replace('`', '``')}`")
    if isinstance(kind, T.StringType | T.IntegerType | T.LongType | T.BooleanType | T.DateType):
        return value.cast("string")
    if isinstance(kind, T.DecimalType):
        return value.cast("variant").cast("string")
    return F.parse_json(F.to_json(F.struct(value.alias("value")))).cast("map<string,string>")["value"]


def scan_undeclared(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Read a landing folder without a declared schema: (JSON records, Avro records, rejects).

    ``record`` maps every field's exact name of a JSON record to its value as
    text, so fields of differing types lose nothing. The Avro files of a folder
    share one schema, so their records have a column per field, with the same
    texts; None without such files. Rejects are as in :func:`scan_tolerant`.
    """
    groups = classify_folder(spark, folder)
    avro, rejects = split_whole_avro(spark, folder, groups)
    texts = json_texts(spark, groups)
    good = one_json_object(F.col("text"))
    records = texts.where(good).select(F.parse_json("text").cast("map<string,string>").alias("record"))
    typed = scan_avro(spark, avro) if avro else None
    if typed is not None:
        typed = typed.select(*[value_text(f.name, f.dataType).alias(f.name) for f in typed.schema])
    return records, typed, rejects.unionByName(json_rejects(texts, good))
