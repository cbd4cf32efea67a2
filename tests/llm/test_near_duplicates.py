"""Classes of near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from starforge.llm import near_duplicates
from starforge.llm.components import components
from starforge.llm.near_duplicates import link_documents, one_of_each_class
from starforge.sources.tables import Tables


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows):
    """Class of each (id, text), comparing every pair of different sets."""
    sets = [frozenset(shingles(t)) for _, t in rows]
    distinct = sorted(set(sets) - {frozenset()}, key=len)
    parent = {s: s for s in distinct}

    def top(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if 5 * len(a) < 4 * len(b):
                break
            if 100 * len(a & b) >= 80 * len(a | b):
                parent[top(a)] = top(b)
    least = {}
    for (i, _), s in zip(rows, sets):
        if s and i is not None:
            least[top(s)] = min(least.get(top(s), i), i)
    return sorted((str(i), len(s), str(least.get(top(s), i) if s else i)) for (i, _), s in zip(rows, sets))


def got(docs):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in link_documents(docs).collect())


@pytest.mark.parametrize("scale", ["odd"])
def test_documents(spark, request, scale):
    docs = Tables(spark, request.getfixturevalue(scale))["documents"]
    assert got(docs) == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_chains_of_edited_copies(spark):
    rng, rows = random.Random(2), []
    for start in range(6):
        words = [f"w{rng.randrange(50)}" for _ in range(rng.choice([6, 30, 150]))]
        for _ in range(40):
            rows.append((len(rows), " ".join(words), "x"))
            base = list(words)
            for _ in range(rng.randrange(4)):
                base[rng.randrange(len(base))] = f"w{rng.randrange(50)}"
            if rng.random() < 0.6:
                words = base
            else:
                rows.append((len(rows), " ".join(base).upper(), "y"))
    rows += [(900, None, ""), (901, "", ""), (902, " ", ""), (903, "a b", ""), (904, "A  b", ""), (905, "a", ""), (905, "a", ""), (None, "a b", ""), (None, "alone here", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    assert got(docs) == plain([r[:2] for r in rows])
    assert got(docs.limit(0)) == []


def test_long_texts_that_share_a_part_are_not_moved_to_be_compared(spark, monkeypatch):
    words = [f"w{i}" for i in range(4050)]
    longer = words + [f"x{i}" for i in range(200)]
    half = words[:2000] + [f"y{i}" for i in range(2100)]
    rows = [(1, " ".join(words)), (2, " ".join(longer)), (3, " ".join(half)), (3, " ".join(half)), (4, None), (None, " ".join(half[::-1]))]
    compared, compare = [], near_duplicates.compare
    monkeypatch.setattr(near_duplicates, "compare", lambda docs, pairs, texts: compared.append(pairs.count()) or compare(docs, pairs, texts))
    assert got(spark.createDataFrame(rows, "doc_id long, text string")) == plain(rows)
    # Only the first two are near copies. Their digests differ in length.
    assert sum(compared) == 1


def test_one_document_of_each_class_stays_without_ids(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(9)) for i in range(5)]
    rows = [(None, t, "x") for t in texts] + [(None, texts[0].upper(), "y"), (7, texts[1], "z"), (None, None, "x"), (8, "", "x")]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.text or "").lower() for r in kept) == sorted(["", "", *texts])
    assert {r.doc_id for r in kept} == {None, 7, 8}


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1200)}
