"""Removal of repeated passages against a comparison of every window."""

import random
import re

import numpy as np
import pytest

from starforge.llm.passages import least_places, remove_repeated_passages
from starforge.sources.tables import Tables


def plain(rows, window):
    """Words left of each (id, text), by looking up every window."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        rank = float("inf") if i is None else i
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            first[key] = min(first.get(key, rank), rank)
    out = []
    for i, w in words:
        rank, gone = float("inf") if i is None else i, set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s : s + window])] < rank:
                gone.update(range(s, s + window))
        out.append((str(i), len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def got(docs, window=50):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, window).collect())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_documents(spark, request, scale):
    docs = Tables(spark, request.getfixturevalue(scale))["documents"]
    want = plain([(r.doc_id, r.text) for r in docs.collect()], 50)
    assert got(docs) == want
    assert any(r[2] for r in want)


def test_edited_copies_and_mixed_passages(spark):
    rng = random.Random(5)
    base, rows = [f"w{rng.randrange(30)}" for _ in range(400)], []
    for i in range(60):
        words = list(base[rng.randrange(100) : rng.randrange(200, 400)])
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(4)}"
        if i % 3 == 0:
            words += base[40:90] * rng.randrange(3)
        rows.append((rng.choice([i, i // 2, None]), "\n".join(words), "kept"))
    rows += [(5, None, "a"), (6, "", "b"), (7, " \t ", "c"), (8, "same " * 130, "d"), (9, "same " * 70, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string")
    for window in (12, 20, 50):
        assert got(docs, window) == plain([r[:2] for r in rows], window)
    assert got(docs.limit(0)) == []


def test_least_places():
    values = np.random.default_rng(1).integers(0, 9, 200).astype(np.uint64)
    for width in (1, 2, 3, 7, 8, 39):
        want = [i + int(np.argmin(values[i : i + width])) for i in range(200 - width + 1)]
        assert least_places(values, width).tolist() == want
