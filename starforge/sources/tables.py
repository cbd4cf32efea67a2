"""Named Parquet tables under one root folder.

Every job reads its inputs through :class:`Tables`, which reads
``<root>/<name>.parquet`` lazily and conforms known extracts to their
declared schema. Reads are plain ``spark.read.parquet`` so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import SOURCE_SCHEMAS


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table or folder, with ``schema`` when it is known.

    A declared schema spares Spark the job that reads file footers to
    infer one, which on small tables costs more than the query itself.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables stored as ``<root>/<name>.parquet`` (or ``<root>/<name>``).

    ``tables.src_lineitem`` or ``tables["src_lineitem"]`` returns the table
    conformed to its declared schema; unknown names are read as stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """``<root>/<name>.parquet``, or the folder ``<root>/<name>`` when only that exists.

        The second form is what the ingest and warehouse jobs write, so any
        job can run over their conformed output as well as over raw extracts.
        """
        plain = f"{self.root}/{name}.parquet"
        folder = f"{self.root}/{name}"
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(plain)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(p) and fs.exists(jvm.org.apache.hadoop.fs.Path(folder)):
            return folder
        return plain

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = SOURCE_SCHEMAS.get(name)
            self._cache[name] = scan_parquet(self.spark, self.path(name), schema)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
