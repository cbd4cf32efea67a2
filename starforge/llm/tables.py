"""Tables of 64-bit hashes that are sent to the tasks, and tables that a job writes between its steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starforge.workspace import work_dir

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that starts and ends within.

    Otherwise they stay until the driver collects its garbage. No result changes;
    a query that runs again reads its input again.
    """
    before = spark.conf.get(_FREE)
    spark.conf.set(_FREE, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE, before)


class StepTables:
    """Compressed tables between the steps of a job, in a new folder below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, work_dir(spark, job)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and read it back, which cuts its lineage; what it shuffled is deleted."""
        with freed_shuffles(self.spark):
            table.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def delete(self, *names: str) -> None:
        """Delete tables that this object wrote and no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class HashTable:
    """Places of hashed keys. Keys are spread evenly, so their first bits find each within a few steps."""

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct and ascending; the place of a key is its index."""
        self.keys = keys
        self.bits = max(1, len(keys).bit_length() + 1)
        edges = np.arange((1 << self.bits) + 1, dtype=object) << (64 - self.bits)
        inner = np.array(edges[:-1], dtype=np.uint64)
        self.first = np.append(np.searchsorted(keys, inner), len(keys)).astype(np.int32)
        self.steps = int(np.diff(self.first).max())

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        out = np.full(len(hashes), -1, dtype=np.int32)
        if not len(self.keys):
            return out
        at = self.first[(hashes >> np.uint64(64 - self.bits)).astype(np.int64)]
        for step in range(self.steps):
            place = np.minimum(at + step, len(self.keys) - 1)
            hit = self.keys[place] == hashes
            out[hit] = place[hit]
        return out
