"""Text predicates and key rendering shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _like_escape(word: str) -> str:
    return word.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_in_order(col: Column, *words: str) -> Column:
    """True when ``col`` contains each word, each after the previous one (case-sensitive).

    Compiles to ``LIKE '%w1%w2%'``, which Spark evaluates in generated code
    and which spans line breaks; a null text yields null.
    """
    pattern = "%" + "%".join(_like_escape(w) for w in words) + "%"
    return col.like(pattern)


def key_text(*cols: str) -> Column:
    """Key parts as decimal text joined by '|', a null part as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def one_json_object(text: Column) -> Column:
    """True when ``text`` is a single JSON object and nothing else; never null for a text.

    Text after an object would still parse; inside brackets and as a field's value it cannot.
    """
    wrapped = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"r":', "}"))]
    return text.rlike(r"^\s*\{") & wrapped[0] & wrapped[1]
