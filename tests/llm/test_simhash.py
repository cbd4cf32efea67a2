"""Fingerprints and classes against plain Python over all pairs."""

import os
import random
import re

import pytest
from xxhash import xxh64_intdigest

from starforge.llm import simhash
from starforge.llm.simhash import document_classes, linked, near_duplicate_classes


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The least node of each fingerprint's component, by repeated relabelling over all pairs."""
    label = {p: p for p in prints}
    pairs = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_classes(rows):
    """(key, fingerprint, component) of (key, text) rows."""
    prints = [plain_print(t) for _, t in rows]
    label, least = plain_components(set(prints)), {}
    for (key, _), p in zip(rows, prints):
        if key is not None:
            least[label[p]] = min(key, least.get(label[p], key))
    return sorted(((k, f"{p:016x}", least.get(label[p])) for (k, _), p in zip(rows, prints)), key=str)


def test_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    got = document_classes(spark, sf0001)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_classes(rows)


@pytest.mark.parametrize("text", ["", " \n", "One", "one  TWO", "a b c", "É x y z \x1c w " * 40, "a" * 50 + " b c d", " a b c d e f g " * 9])
@pytest.mark.parametrize("piece", [1, 2, 7, 1 << 20])
def test_texts_cut_in_pieces(monkeypatch, text, piece):
    monkeypatch.setattr(simhash, "PIECE_BYTES", piece)
    assert simhash.simhash(text) % 2**64 == plain_print(text)


def near_prints(count, seed):
    """Random fingerprints, each followed by some that differ from it in few bits."""
    rng, out = random.Random(seed), set()
    while len(out) < count:
        base = rng.getrandbits(64)
        out |= {base, *(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(6))}
    return out


@pytest.mark.parametrize("long_list", [0, 3, 64])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    prints = near_prints(300, 5) | {0, 1, 3, 7, 2**64 - 1, 2**63, 2**63 + 2**62 + 2**61}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = [(r.one % 2**64, r.other % 2**64) for r in linked(spark.createDataFrame(signed, "fingerprint long")).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components(prints)


def test_odd_documents(spark):
    rows = [(5, "a b c"), (5, "A b  c"), (None, "a b c"), (None, "only here once"), (9, None), (7, ""), (8, "\t"), (1, "x " * 3000), (2, "X " * 3000)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, fingerprint string, component int")
    assert sorted(map(tuple, near_duplicate_classes(docs).selectExpr("doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id").collect()), key=str) == plain_classes(rows)
    assert near_duplicate_classes(docs.limit(0)).count() == 0
