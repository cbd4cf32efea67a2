"""Headerless delimited extracts (database dumps with one record per line).

Dump files end every line with the delimiter and do not quote: a '"' is
ordinary data. Lines are read as text and cut at the delimiter, and a line is
accepted only if it has the declared number of fields and each fits its type
exactly. Nothing is coerced: a third decimal place is not rounded away.
Whether a line is accepted does not depend on the columns a query selects.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fits(text: Column, kind: T.DataType) -> Column:
    """Whether a field's text is a value of ``kind``, with nothing lost."""
    fits = text.try_cast(kind).isNotNull()
    if isinstance(kind, T.DecimalType):
        places = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*\s*$", 1))
        return fits & (places <= kind.scale) & ~text.rlike("[eE]")
    if isinstance(kind, T.IntegralType):
        return fits & text.rlike(r"^\s*[+-]?[0-9]+\s*$")
    return fits


def scan_delimited_with_rejects(spark: SparkSession, paths: list[str] | str,
                                schema: T.StructType, sep: str = "|",
                                trailing_delimiter: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read delimited text into ``schema``: (rows, rejected raw lines).

    A line is rejected when a field does not fit its declared type or the line
    has the wrong number of fields. Empty fields read as null, and empty lines
    are skipped.
    """
    count = len(schema.fields) + trailing_delimiter
    # Exploded, each line is cut once; as a plain column it would be cut anew for every field and every check.
    parts = F.explode(F.array(F.split("line", re.escape(sep), -1)))
    raw = (spark.read.text(paths).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))
           .where(F.col("line") != "").select("*", parts.alias("parts")))
    fields = {f.name: F.nullif(F.get("parts", F.lit(i)), F.lit("")) for i, f in enumerate(schema.fields)}
    ok = F.size("parts") == count
    if trailing_delimiter:
        ok = ok & (F.get("parts", F.lit(count - 1)) == "")
    for f in schema.fields:
        ok = ok & (fields[f.name].isNull() | _fits(fields[f.name], f.dataType))
    rows = raw.where(ok).select(*[fields[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return rows, raw.where(~ok).select("file_name", "line")


def scan_delimited(spark: SparkSession, paths: list[str] | str, schema: T.StructType,
                   sep: str = "|", trailing_delimiter: bool = True) -> DataFrame:
    """Typed rows of headerless delimited files; lines failing the types are left out."""
    return scan_delimited_with_rejects(spark, paths, schema, sep, trailing_delimiter)[0]
