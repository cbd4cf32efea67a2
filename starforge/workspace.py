"""Where jobs keep the files they write and the lineage cuts they take.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs write
their tables, stream checkpoints and published outputs below it so that
any executor can read them back after a loss. Only a local-mode session
without that setting gets a fresh private folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when unset locally."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "jobs write their tables and checkpoints below it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once below the shared checkpoint root, for a job that reads them several times."""
    path = f"{work_dir(rows.sparkSession, job)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
