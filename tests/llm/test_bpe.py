"""Encoding by fragments gives what the tokenizer library gives for whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from starforge.llm.bpe import FragmentEncoder, default_vocabulary, encode_documents

# Made up for the test, some of it deliberately odd.
TEXTS = [
    "", " ", "Hello, World! It's they'll 'star' don't", "a\tb\n\nc\r\n d", "x" * 3000, "ÉCOLE élève ß Straße İstanbul",
    "<|endoftext|>", "one<|startoftext|>Two <|endoftext|> 3", "<|endoftext|", "12345 6.7e-8 $$$ *** !!!",
    "日本語 テキスト", "é combining", "ΑΣ ΟΔΟΣ", "a\x1cb\x1fc", "no break \u0085 line em", "\x00 \x7f",
    "🙂🙃 emoji👩‍👩‍👧", "ﬁ ligature Ⅷ ½ ²", "qzxjvq zzxqj", "🇩🇪🇫🇷", "т'м 'LL 'Ve", "﻿bom",
]


@pytest.fixture(scope="module")
def pair():
    with open(default_vocabulary(), encoding="utf-8") as file:
        return FragmentEncoder(file.read()), Tokenizer.from_file(default_vocabulary())


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_decoded_text_equal_the_library(pair, text):
    ours, library = pair
    ids = library.encode(text, add_special_tokens=False).ids
    assert ours.encode(text) == " ".join(map(str, ids))
    assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_some_words_are_cut_and_no_cut_changes_the_ids(pair):
    ours, library = pair
    assert len(ours.fragments("qzxjvq")) > 1
    assert "".join(ours.fragments("qzxjvqthe")) == "qzxjvqthe"


def test_real_documents(pair, spark, sf0001):
    ours, library = pair
    for row in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect():
        assert ours.encode(row.text) == " ".join(map(str, library.encode(row.text, add_special_tokens=False).ids))


def test_nulls_repeats_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (2, "the the", "z"), (2, "the the", "z")], "doc_id long, text string, ids string")
    out = encode_documents(docs).orderBy("doc_id", "n_tokens").collect()
    assert [(r.doc_id, r.n_tokens) for r in out] == [(1, 0), (1, 0), (2, 2), (2, 2)]
    assert out[0].ids == "" and out[0].decoded == "" and out[2].decoded == "the</w> the</w>"
    assert encode_documents(docs.limit(0)).count() == 0


def test_texts_are_decoded_only_when_asked(spark):
    docs = spark.createDataFrame([(1, "the cat", "kept")], "doc_id long, text string, decoded string")
    plain = encode_documents(docs, decode=False)
    assert plain.columns == ["doc_id", "text", "decoded", "n_tokens", "ids"] and plain.first().decoded == "kept"


def test_long_runs_are_encoded_but_not_kept(pair):
    ours, library = pair
    run = "qzx" * 50
    assert ours.encode(run) == " ".join(map(str, library.encode(run, add_special_tokens=False).ids))
    assert run not in ours and all(len(fragment) <= 64 for fragment, _ in ours._fragments)
