"""Held-out accuracy of the classifier, and its sum over pairs against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm.quality import FIGURES, RANK, WORD_BUCKETS, FactorisationMachine, document_quality, score_quality, structure, train
from starforge.llm.words import word_blocks
from starforge.sources.tables import Tables


@pytest.fixture(scope="module")
def random_model():
    rng = np.random.default_rng(0)
    size = WORD_BUCKETS + FIGURES
    return FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, RANK)), np.zeros(FIGURES), np.ones(FIGURES))


def test_score_is_the_sum_over_all_pairs(random_model):
    text = "One two, two THREE 4 four\nfive"
    block = next(word_blocks(pa.array([text]), lower=True))
    parts = [(int(h % np.uint64(WORD_BUCKETS)), 1 / len(block.hashes)) for h in block.hashes]
    parts += [(WORD_BUCKETS + i, x) for i, x in enumerate(random_model.figures(structure(block))[0])]
    total = 0.3 + sum(random_model.weights[i] * x for i, x in parts)
    for a, (i, x) in enumerate(parts):
        total += sum(random_model.vectors[i] @ random_model.vectors[j] * x * y for j, y in parts[a + 1 :])
    assert random_model.score(pa.array([text]))[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = {r.doc_id: r.quality for r in Tables(spark, sf001)["labels"].collect()}
    rows = document_quality(spark, sf001).collect()
    assert len(rows) == Tables(spark, sf001)["documents"].count()
    unseen = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    good, bad = ([r.score for r in unseen if labels[r.doc_id] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_odd_rows(spark, random_model):
    docs = spark.createDataFrame([(1, None, 2), (1, "", 2), (None, "é " * 90_000, 2)], "doc_id long, text string, score int")
    rows = score_quality(docs, random_model).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert score_quality(docs.filter(F.lit(False)), random_model).count() == 0
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert len({r.score for r in score_quality(docs, train(docs, labels)).collect()}) == 1
