"""Writers: replace-on-rerun Parquet, CSV reports and landing folders.

Reruns replace their output (``mode("overwrite")``) rather than append,
since appending on rerun is what duplicated the landed dimensions in the
first place. ``append`` is available where a job must add to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    max_records_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def sink_rerun(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``; reruns replace by default, ``mode="append"`` adds."""
    df.write.mode(mode).format(fmt).save(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with one header line, replacing earlier output.

    Fields holding a comma, a quote or a line break are quoted, quotes are
    doubled, nulls are written as empty fields, and leading or trailing
    spaces are kept as data.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_json_lines(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as JSON lines, nulls kept as explicit nulls, replacing the folder."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", False)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.json(path)


def sink_landing(tables: dict[str, DataFrame], root: str, fmt: str,
                 max_records_per_file: int | None = None) -> None:
    """Write each table to ``root/<name>`` in ``fmt`` (a Spark source name), replacing it.

    ``max_records_per_file`` caps records per file, so readers downstream
    see files of a bounded size whatever the table's size.
    """
    for name, df in tables.items():
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "json":
            writer = writer.option("ignoreNullFields", False)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.save(f"{root}/{name}")
