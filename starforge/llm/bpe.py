"""Encode texts with a byte-pair vocabulary, cut first where no merge can reach.

Two neighbouring bytes that stand together inside no token of the vocabulary
can never be merged, so a word may be cut between them and each fragment
encoded for itself; the ids follow one another unchanged. White space is such a
cut for every text. Fragments repeat far more often than words or texts do, and
each is encoded once per worker for as long as it stays in the worker's table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from operator import add

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from starforge.llm.words import extended
from starforge.sources.tables import Tables

VOCABULARY_FILE = "word_bpe_49k.json"
#: Entries of a worker's table of encoded runs and of fragments; a full table starts anew.
TABLE_ENTRIES = 300_000
#: Longer runs and fragments hardly repeat and are not kept, so a table's size is bounded in bytes too.
LONGEST_KEPT = 64
#: Rows encoded before their ids are handed on, which bounds a worker's memory.
ROWS_AT_ONCE = 256

#: Letters beyond Latin, which the vocabulary's own normalizer handles, and four
#: separators that Python takes for white space and the vocabulary does not.
_UNUSUAL = re.compile("[\x1c-\x1fɐ-\U0010ffff]")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class FragmentEncoder(dict):
    """Ids, as decimal numbers joined by a space, of each run without white space.

    It follows a tokenizer file with a regular-expression split, byte-level
    letters and a mark on the last letter of a word. A missing run is encoded
    when it is first asked for.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        whole = Tokenizer.from_str(definition)
        self._normalize = whole.normalizer.normalize_str
        self._pieces = whole.pre_tokenizer.pre_tokenize_str
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._ending = models.BPE(model["vocab"], merges, end_of_word_suffix=self._suffix, cache_capacity=0)
        self._inner = models.BPE(model["vocab"], merges, cache_capacity=0)
        joined = {t.removesuffix(self._suffix)[i : i + 2] for t in model["vocab"] for i in range(len(t) - 1)}
        self._joined = {pair for pair in joined if len(pair) == 2}
        self._letters = dict(enumerate(self._byte_letters()))
        self._fragments: dict[tuple[str, bool], str] = {}
        self._special = {t["content"]: str(t["id"]) for t in spec["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self.tokens = {str(i): t for t, i in model["vocab"].items()} | {i: t for t, i in self._special.items()}

    @staticmethod
    def _byte_letters() -> Iterator[str]:
        """The printable letter that stands for each byte: itself, or the next free one from 256."""
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spare = 256
        for byte in range(256):
            if byte in printable:
                yield chr(byte)
            else:
                yield chr(spare)
                spare += 1

    def fragments(self, piece: str) -> list[str]:
        """Cut a piece, in byte letters, between every two letters that no token joins."""
        if self._joined.issuperset(map(add, piece, piece[1:])):
            return [piece]
        cuts = [i for i in range(1, len(piece)) if piece[i - 1 : i + 1] not in self._joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)], strict=True)]

    def _encode(self, fragment: str, last: bool) -> str:
        ids = self._fragments.get((fragment, last))
        if ids is None:
            ids = " ".join([str(t.id) for t in (self._ending if last else self._inner).tokenize(fragment)])
            if len(fragment) <= LONGEST_KEPT:
                if len(self._fragments) >= TABLE_ENTRIES:
                    self._fragments.clear()
                self._fragments[fragment, last] = ids
        return ids

    def __missing__(self, run: str) -> str:
        if _UNUSUAL.search(run):
            pieces = [piece for piece, _ in self._pieces(run)]
        else:
            pieces = self._pattern.findall(run)
            # A printable letter of ASCII stands for its own byte.
            if not (run.isascii() and run.isprintable()):
                pieces = ["".join(map(self._letters.__getitem__, p.encode())) for p in pieces]
        ids = []
        for piece in pieces:
            *inner, last = self.fragments(piece)
            ids += [self._encode(part, False) for part in inner]
            ids.append(self._encode(last, True))
        joined = " ".join(ids)
        if len(run) <= LONGEST_KEPT:
            if len(self) >= TABLE_ENTRIES:
                self.clear()
            self[run] = joined
        return joined

    def _plain(self, text: str) -> str:
        if _UNUSUAL.search(text):
            runs = [run for run in self._normalize(text).split(" ") if run]
        else:
            runs = text.lower().split()
        return " ".join(map(self.__getitem__, runs))

    def encode(self, text: str) -> str:
        """The ids of a whole text; special tokens in it are found as they stand."""
        if self._split is None or not any(t in text for t in self._special):
            return self._plain(text)
        parts = (self._special.get(p) or self._plain(p) for p in self._split.split(text))
        return " ".join(part for part in parts if part)

    def decode(self, ids: str) -> str:
        """The tokens of some ids, joined by a space: the vocabulary names no other way to join them."""
        return " ".join(map(self.tokens.__getitem__, ids.split(" "))) if ids else ""


_ENCODERS: dict[int, FragmentEncoder] = {}


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", decode: bool = True) -> DataFrame:
    """Add ``n_tokens``, ``ids`` and, with ``decode``, ``decoded`` to every row, from its whole text.

    ``ids`` holds decimal ids joined by a space, ``decoded`` the text that
    they decode to. Both are empty for a null or empty text. All other columns
    stay, but earlier ones under the new names are replaced. Repeated rows
    are encoded each; an empty table gives an empty result.

    ``vocabulary`` is a file that the Spark driver can read; its content goes to the tasks.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    added = {"n_tokens": "long", "ids": "string"} | ({"decoded": "string"} if decode else {})
    kept = [c for c in docs.columns if c.lower() not in added or c == text]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = FragmentEncoder(definition.value)
        encoder = _ENCODERS[key]
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(begin, ROWS_AT_ONCE)
                ids = [encoder.encode(t) if t else "" for t in rows.column(text).to_pylist()]
                new = [pa.array([i.count(" ") + 1 if i else 0 for i in ids], pa.int64()), pa.array(ids, pa.string())]
                if decode:
                    new.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *added])

    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(encoded, extended(source.schema, **added))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = Tables(spark, root)["documents"].select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
