"""Digests and the text of the next document, against plain Python."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.fingerprints import BUCKETS, _TRIPLET, compare_edited, digests, document_fingerprints, likeness
from starforge.sources.tables import Tables


def plain_codes(text):
    """Quartile codes of one text, triplet by triplet."""
    counts = [0] * BUCKETS
    data = text.encode()
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[_TRIPLET[0][a] ^ _TRIPLET[1][b] ^ _TRIPLET[2][c]] += 1
    cuts = [sorted(counts)[i * BUCKETS // 4 - 1] for i in (1, 2, 3)]
    return [sum(n > cut for cut in cuts) for n in counts]


def test_digests_follow_the_counts():
    texts = ["", "a", "ab", "abc", "the cat sat on the mat " * 40, "é" * 900_000, None, "abcabc"]
    got = digests(pa.array(texts))
    for row, text in zip(got, texts):
        assert [(int(b) >> s) & 3 for b in row[1:] for s in (0, 2, 4, 6)] == plain_codes(text or "")


def test_likeness_is_bounded_and_1_only_for_equal_texts():
    rows = digests(pa.array(["one two three " * 30, "one two three " * 29 + "four", "ZZZ@@@9" * 999, ""]))
    near = likeness(np.repeat(rows, 4, axis=0), np.tile(rows, (4, 1))).reshape(4, 4)
    assert (near.diagonal() == 1).all() and (near == near.T).all() and near.min() >= 0 and near.max() <= 1
    assert near[0, 1] > near[0, 2]


@pytest.mark.parametrize("texts", [[], ["only one"], ["", None, "é" * 7, "abc def", "x" * 5000], [f"text number {i} " * (i % 9) for i in range(90)]])
def test_edited_text_takes_from_the_next_document(spark, texts):
    ids = [3 * i * (-1) ** i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in zip(ids, texts)], "doc_id long, text string, n_chars string")
    ordered = [t or "" for _, t in sorted(zip(ids, texts), key=lambda x: x[0])]
    want = {}
    for place, i in enumerate(sorted(ids)):
        own, after = ordered[place], ordered[(place + 1) % len(ids)]
        half = len(own) // 2
        want[i] = own[: len(own) - half] + after[:half]
    got = compare_edited(docs).collect()
    assert {r.doc_id: r.edited for r in got} == want
    assert len(got) == len(ids)


def test_repeated_and_missing_ids_keep_every_row(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "last one"), (2, "two"), (None, None)]
    got = compare_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in got) == [("1", 5), ("1", 5), ("2", 3), ("None", 0), ("None", 8)]


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in Tables(spark, sf0001)["documents"].collect()}
    ids = sorted(texts)
    rows = {r.doc_id: r for r in document_fingerprints(spark, sf0001).collect()}
    assert sorted(rows) == ids
    for place, i in enumerate(ids):
        own, after = texts[i], texts[ids[(place + 1) % len(ids)]]
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    nearer = [r.near_edited > r.near_next for r in rows.values() if r.n_chars > 300]
    assert sum(nearer) > 0.95 * len(nearer)
