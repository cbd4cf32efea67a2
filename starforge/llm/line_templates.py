"""Drop lines that follow a template which recurs across documents.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their leading words. A word with a digit is a variable field, unless the line
has more such words than fixed ones with letters: rows of numbers or dates say
what they say by their digits, so they are compared by their exact words. Within
a leaf, lines with the same words around their fields follow one template, and
so do longer lines that differ within one quarter of their other words only:
such a quarter is left out as a field of its own, if fixed words with letters
prevail in the rest.

A template recurs once two different texts hold it, wherever in them its lines
stand. Copies of a whole text count as one: they are left for the comparison of
whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import Block, extended, mix, word_blocks
from starforge.sources.tables import Tables
from starforge.workspace import checkpoint_root

#: Leading words that lines of a template share.
LEADING = 3
#: Parts of the other words, of which one may vary, and the least words of a line for that.
PARTS, PARTED_WORDS = 4, 12
#: Recurring templates that are sent to the lines; more are joined.
SENT_TEMPLATES = 1 << 20

_LAST = (1 << 63) - 1
_FIELD = np.uint64(0x632BE59BD9B4E019)
_STEP = np.uint64(0x9FB21C651E98DF25)


def holds(block: Block, marked: np.ndarray) -> np.ndarray:
    """Whether each word of a block has one of the marked bytes."""
    places = np.flatnonzero(marked)
    return np.searchsorted(places, block.ends) > np.searchsorted(places, block.starts)


def line_templates(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Templates of all lines of a block.

    Returns each line's row and place in it, and a table with a column for the
    whole template and one for each part left out (0 where there is none).
    Lines without words have templates 0.
    """
    ends = np.flatnonzero(block.data == 10)
    begins = np.unique(np.concatenate([block.bounds[:-1][np.diff(block.bounds) > 0], ends + 1]))
    begins = begins[begins < len(block.data)]
    rows = np.searchsorted(block.bounds, begins, side="right") - 1
    # A text that ends in a line end has no line after it; one that begins another row is that row's.
    places = np.arange(len(begins)) - np.searchsorted(rows, rows)
    edges = np.searchsorted(block.starts, np.append(begins, len(block.data)))
    counts = np.diff(edges)
    is_digit = (block.data >= 48) & (block.data <= 57)
    lower = block.data | 32
    fields, lettered = (holds(block, marked) for marked in (is_digit, ((lower >= 97) & (lower <= 122)) | (block.data >= 128)))
    line = np.repeat(np.arange(len(begins)), counts)
    at = np.arange(len(line)) - edges[:-1][line]
    steps = np.multiply.accumulate(np.full(int(counts.max(initial=0)) + 1, _STEP))
    part = np.where(at < LEADING, 0, 1 + np.maximum(at - LEADING, 0) * PARTS // np.maximum(counts[line] - LEADING, 1))
    cuts = np.searchsorted(line * (PARTS + 1) + part, np.arange(len(begins) * (PARTS + 1) + 1))

    def by_part(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(-1, PARTS + 1)

    # How many more fixed words with letters than fields there are.
    surplus = by_part(np.where(fields, -1, lettered.astype(np.int64)))
    fixed = surplus.sum(axis=1)
    sums = by_part(np.where(fields & (fixed >= 0)[line], _FIELD, block.hashes) * steps[at])
    whole = sums.sum(axis=1, dtype=np.uint64)
    templates = np.zeros((len(begins), PARTS + 1), dtype=np.uint64)
    for left_out in range(PARTS + 1):
        rest = whole - sums[:, left_out] if left_out else whole
        use = (counts >= PARTED_WORDS) & (fixed >= 0) & (fixed > surplus[:, left_out]) if left_out else counts > 0
        templates[use, left_out] = mix(rest + counts.astype(np.uint64) * _FIELD + np.uint64(left_out))[use]
    return rows, places, templates


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Take recurring lines out of ``text`` and add ``n_lines`` and ``n_dropped``.

    A recurring template's lines stay in the document with the smallest
    ``doc_id`` that has one; elsewhere they go with their line ends. Rows with
    one ``doc_id`` are one document, and a null ``doc_id`` comes last. Blank
    lines stay. A null text stays null and has no lines; a text may become
    empty, and its row stays. Other columns stay; earlier ones named
    ``n_lines``, ``n_dropped``, ``key``, ``rank`` or ``gone`` are replaced or dropped.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped", "key", "rank", "gone")]
    keyed = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        F.xxhash64("doc_id", "text").alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("rank"),
    )

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True):
                rows, places, templates = line_templates(block)
                line, kind = np.nonzero(templates)
                own = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [
                        *[own.column(c).take(pa.array(rows[line])) for c in ("key", "rank", "copy")],
                        pa.array(places[line], pa.int32()),
                        pa.array(templates[line, kind].view(np.int64)),
                    ],
                    names=["key", "rank", "copy", "line", "template"],
                )

    texts = keyed.select("key", "rank", F.xxhash64("text").alias("copy"), "text")
    found = texts.mapInArrow(lines, "key long, rank long, copy long, line int, template long")
    recurring = (
        found.groupBy("template")
        .agg(F.min("rank").alias("first"), F.min("copy").alias("one"), F.max("copy").alias("other"))
        .filter("one != other")
        .select("template", "first")
        .checkpoint()
    )
    if recurring.count() <= SENT_TEMPLATES:
        recurring = F.broadcast(recurring)
    gone = found.join(recurring, "template").filter("first < rank").groupBy("key").agg(F.collect_set("line").alias("gone"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
                own = text.split("\n") if text else []
                totals.append(len(own) - (bool(own) and not own[-1]))
                dropped.append(len(places or ()))
                if places:
                    places = set(places)
                    text = "\n".join(x for i, x in enumerate(own) if i not in places)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], names=[*kept, "n_lines", "n_dropped"]
            )

    schema = extended(keyed.select(*[F.col(f"`{c}`") for c in kept]).schema, n_lines="long", n_dropped="long")
    return (
        keyed.join(gone, "key", "left").select(*[F.col(f"`{c}`") for c in kept], "gone").mapInArrow(cleaned, schema)
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that follow a template recurring across documents."""
    return drop_recurring_lines(Tables(spark, root)["documents"].select("doc_id", "text"))
