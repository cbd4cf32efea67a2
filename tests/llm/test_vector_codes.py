"""Codes against assigning every part to every entry anew in each round, in plain whole numbers."""

import hashlib
import math
import os

import numpy as np
import pytest

from starforge.llm.vector_codes import compress, embedding_codes, nearest, reassign


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes and errors in the order of the (id, vector) rows, and the codebooks."""
    width = -(-max(len(v) for _, v in vectors) // parts) * parts
    whole = [(i, [math.floor(scale * x) for x in v] + [0] * (width - len(v))) for i, v in vectors]
    cut = [(i, [v[p : p + width // parts] for p in range(0, width, width // parts)]) for i, v in whole]
    books = [[v[p] for _, v in sorted(cut)[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v in cut:
                own[best(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(x) for x in zip(*vs)] if vs else e for vs, e in zip(own, book)]
    return [[best(v[p], books[p])[::-1] for p in range(parts)] for _, v in cut], books


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_embeddings(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    usable = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, books = plain_codes([(r.vec_id, r.embedding) for r in usable], 8, 16, 6, 4096)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    lost = {}
    for r, found in zip(usable, codes):
        lost[r.label] = lost.get(r.label, 0) + sum(e for _, e in found)
    want = [(r.vec_id, "".join(f"{c:02x}" for c, _ in found), sum(e for _, e in found), lost[r.label], digest) for r, found in zip(usable, codes)]
    assert sorted(map(tuple, embedding_codes(spark, folder).collect())) == sorted(want)


def test_parts_whose_entry_rests_meet_moved_entries_only():
    rng = np.random.default_rng(2)
    parts, book = rng.integers(-3, 4, (800, 2)), rng.integers(-3, 4, (12, 2))
    codes, errors = nearest(parts, book)
    for _ in range(30):
        moved = rng.random(12) < 0.3
        book = np.where(moved[:, None], rng.integers(-3, 4, (12, 2)), book)
        reassign(parts, codes, errors, book, moved)
        assert all(np.array_equal(a, b) for a, b in zip((codes, errors), nearest(parts, book)))


def test_odd_vectors_and_other_columns(spark):
    rows = [(1, [0.5, 0.25, 1.0]), (1, [0.5, 0.25, 1.0]), (0, []), (None, [9.0]), (2, None), (3, [None]), (5, [float("nan")]), (6, [1e30, -1e30])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "id long, v array<double>, row string, errors int")
    coded, books = compress(vectors, "id", "v", ["row"], parts=2, entries=3, rounds=2, scale=4)
    assert coded.columns == ["id", "row", "codes", "errors"] and books.shape == (2, 3, 2)
    assert sorted(str(r.id) for r in coded.collect()) == ["0", "1", "1", "6", "None"]


def test_no_vectors(spark):
    coded, books = compress(spark.createDataFrame([(1, None)], "id long, v array<double>"), "id", "v")
    assert coded.count() == 0 and books.size == 0
