"""Targets, quotas and taken words against plain Python."""

import re

import pytest

from starforge.llm.mixing import apportion, mix_sources, mixed_documents
from starforge.sources.tables import Tables


def targets(sizes):
    """Share 150 % by weight; what exceeds twice a source's size goes to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit >= 2 * sizes[s]}
        for s in full or free:
            out[s] = 2 * sizes[s] if full else weight[s] * unit
        free, left = (free - full, left - sum(2 * sizes[s] for s in full)) if full else (set(), 0)
    return out


def check(docs, taken, slack):
    words = [(d.doc_id, d.source, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in docs]
    sizes = {}
    for _, source, n in words:
        sizes[source] = sizes.get(source, 0) + n
    want, of = targets(sizes), {i: (s, n) for i, s, n in words}
    assert sorted(str(r.doc_id) for r in taken) == sorted(str(i) for i, *_ in words)
    sums = dict.fromkeys(sizes, 0)
    for r in taken:
        source, size = of[r.doc_id]
        assert (r.size, r.source_size, r.target) == (size, sizes[source], pytest.approx(want[source]))
        assert 0 <= r.taken <= 2 * size
        sums[source] += r.taken
    for source, target in want.items():
        assert abs(sums[source] - target) <= slack, source


def test_documents(spark, sf0001):
    docs = Tables(spark, sf0001)["documents"]
    once = mix_sources(docs).collect()
    check(docs.collect(), once, 32)
    assert sorted(map(tuple, once)) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()))


def test_many_shards_keep_to_the_target(spark, sf0001):
    docs = Tables(spark, sf0001)["documents"]
    check(docs.collect(), mix_sources(docs, block_words=4, shard_words=1000).collect(), 8 * 12)


def test_odd_rows(spark):
    rows = [(1, "a b c", None, 1), (2, None, "x", 1), (3, "", "y", 1), (4, "w " * 500, "é", 1), (None, "w " * 90, "é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    check(docs.collect(), mix_sources(docs).collect(), 32)
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(docs.filter("doc_id = 2")).collect()] == [0]
    repeated = docs.filter("doc_id = 4").unionAll(docs.filter("doc_id = 4"))
    assert sum(r.taken for r in mix_sources(repeated).collect()) == pytest.approx(1500, abs=16)


def test_mixed_documents_of_any_names_without_ids_and_of_two_words(spark):
    rows = [(None, f"w{i} " * 20, "x", i, i) for i in range(100)] + [(7, None, "x", 0, 0), (8, "a b", "x", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, of int, times int")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert words == pytest.approx(3000, rel=0.15)
    assert {r.text for r in mixed_documents(docs.filter("doc_id = 8")).collect()} == {"a b"}


@pytest.mark.parametrize("votes, seats", [([53, 24, 23], 7), ([1, 1, 1], 2), ([1000, 1, 1], 50), ([0, 5], 3), ([7, 7], 0), (list(range(1, 40)), 333)])
def test_quotas_are_the_highest_quotients(spark, votes, seats):
    rows = spark.createDataFrame([(i, float(v), seats) for i, v in enumerate(votes)], "name int, votes double, seats long")
    got = {r.name: r.quota for r in apportion(rows, "votes", "seats", [], ["name"]).collect()}
    want = dict.fromkeys(range(len(votes)), 0)
    for _ in range(seats):
        want[max(want, key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
    assert got == want
