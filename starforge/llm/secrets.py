"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns name assignments of credentials, access keys and long hexadecimal
runs. The field learns from the patterns' own finds what a secret looks like
and where it stands, and tags every token of a text as the begin of a secret,
inside one, or outside. All tokens are weighed as arrays. Those that are
outside whatever their neighbours are split a text into short runs, so only
these are left to decode step by step, with the same result as the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.words import extended, flat_bytes, row_blocks
from starforge.sources.tables import Tables

#: Kind, pattern, the group whose length counts, and its least length.
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
LEARNED = "learned"
KINDS = (*(kind for kind, *_ in BASE), LEARNED)

#: Documents that the field learns from: those with the lowest hashed ids.
TRAINING_DOCUMENTS = 20_000
#: Tokens after which a text is cut to learn from it, at the next token outside a secret.
PIECE_TOKENS = 32
#: Of the pieces without a secret, one in so many is learned from and counts as often.
PLAIN_SHARE = 32
BEGIN, INSIDE, OUTSIDE = range(3)
#: What a move adds that no path takes.
FORBIDDEN = -1e6


def _bytes(*ranges: str) -> np.ndarray:
    """Which bytes are in ranges such as "az"."""
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[ord(low) : ord(high) + 1] = True
    return out


_LOWER, _UPPER, _DIGIT, _SIGN = _bytes("az"), _bytes("AZ"), _bytes("09"), _bytes("++", "//", "__", "..", "@@", "--")
_HEX = _DIGIT | _bytes("af")
_LETTER = _LOWER | _UPPER
#: A token is a run of these, or any other single character but white space.
_RUN = _LETTER | _DIGIT | _SIGN
_SPACE = _bytes("\t\r", "  ")
_CLASS = _LOWER + 2 * _UPPER + 3 * _DIGIT + 4 * _SIGN
#: A bit for each letter and digit and two for the signs, to tell which of them a token holds.
_BIT = np.zeros(256, dtype=np.uint64)
_BIT[np.flatnonzero(_LETTER | _DIGIT)] = np.uint64(1) << np.arange(62, dtype=np.uint64)
_BIT[_SIGN] = np.uint64(1 << 62)
_BIT[[ord("/"), ord("+")]] = np.uint64(1 << 63)
#: Bytes of a character by its first.
_WIDTH = np.ones(256, dtype=np.int64)
_WIDTH[0xC0:], _WIDTH[0xE0:], _WIDTH[0xF0:] = 2, 3, 4
#: Two steps for each doubling of the length.
_LENGTH = np.array([min(2 * n.bit_length() + (n >= 3 << max(0, n.bit_length() - 2)), 15) for n in range(256)])

#: The features of a token and how many values each has.
_VALUES = {
    "length": 16, "kinds": 16, "changes": 16, "spread": 5, "digits": 6, "length, kinds": 256, "length, changes": 256,
    "changes, digits": 96, "length, digits": 96, "length, hexadecimal": 32, "start": 4096, "before": 256, "after": 256,
    "word": 4096, "file": 64,
}
_FIRST = dict(zip(_VALUES, np.cumsum([0, *_VALUES.values()])))
FEATURES = sum(_VALUES.values())

Span = tuple[int, int, str]


def base_spans(text: str, hexadecimal: bool = True) -> list[Span]:
    """Spans of the fixed patterns, left to right for each kind; too short finds are dropped."""
    found = []
    for kind, pattern, group, least in BASE:
        if kind == "assign" and "=" not in text and ":" not in text or kind == "access" and "AKIA" not in text:
            continue
        if kind == "hex" and not hexadecimal:
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


@dataclass
class Tokens:
    """All tokens of some texts: their bytes, the first token of each text, and each token's features."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def tokens(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Tokens of the texts ``data[bounds[i]:bounds[i + 1]]``; nothing of a text is passed over."""
    run = _RUN[data]
    opens, closes = run.copy(), run.copy()
    opens[1:] &= ~run[:-1]
    closes[:-1] &= ~run[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts], closes[cuts - 1] = run[cuts], run[cuts - 1]
    starts = np.flatnonzero(opens | ~run & ~_SPACE[data] & (data & 0xC0 != 0x80))
    ends, whole = starts + _WIDTH[data[starts]], run[starts]
    ends[whole] = np.flatnonzero(closes) + 1
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return Tokens(starts, ends, offsets, np.zeros((0, len(_VALUES)), dtype=np.int32))

    size, last = ends - starts, ends - 1
    length = _LENGTH[np.minimum(size, 255)]
    edges = np.stack([starts, ends], axis=1).ravel()
    held = np.bitwise_or.reduceat(np.append(_BIT[data], np.uint64(0)), edges)[::2]
    kinds = sum((held & np.bitwise_or.reduce(_BIT[own]) > 0) << i for i, own in enumerate((_LOWER, _UPPER, _DIGIT, _SIGN)))
    kind = _CLASS[data]
    changes = np.cumsum(np.append(0, kind[1:] != kind[:-1]))
    digits = np.cumsum(np.append(0, _DIGIT[data]))
    second = np.where(size > 1, data[np.minimum(starts + 1, len(data) - 1)], 0)
    # What stands in the same line: the single characters beside a token, and the letters that end the word before it.
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(offsets))
    line = np.cumsum(data == 10)[starts] + texts
    beside = np.where(whole, 1, data[starts])
    follows = line[1:] == line[:-1]
    letters, inside = np.zeros(len(starts), dtype=np.int64), whole.copy()
    for back in range(6):
        at = np.maximum(last - back, 0)
        inside &= (last - back >= starts) & _LETTER[data[at]]
        letters = np.where(inside, letters * 31 + (data[at] | 32), letters)
    word = np.append(-1, np.maximum.accumulate(np.where(whole, np.arange(len(starts)), -1))[:-1])
    word = np.where((word >= 0) & (line[word] == line), letters[word] % _VALUES["word"], 0)
    equals = np.append(0, np.cumsum(data == ord("=")))
    file = np.minimum(np.log2(np.diff(bounds) + 1).astype(np.int64), 15) * 4 + np.minimum(np.diff(equals[bounds]), 3)
    changes = np.minimum(changes[last] - changes[starts], 15)
    digits = (digits[ends] - digits[starts]) * 5 // size
    columns = {
        "length": length,
        "kinds": kinds,
        "changes": changes,
        "spread": np.bitwise_count(held) * 4 // size,
        "digits": digits,
        "length, kinds": length * 16 + kinds,
        "length, changes": length * 16 + changes,
        "changes, digits": changes * 6 + digits,
        "length, digits": length * 6 + digits,
        "length, hexadecimal": length * 2 + (whole & (held & ~np.bitwise_or.reduce(_BIT[_HEX]) == 0)),
        "start": (data[starts] * np.int64(67) + second) % _VALUES["start"],
        "before": np.append(0, beside[:-1] * follows),
        "after": np.append(beside[1:] * follows, 0),
        "word": word,
        "file": file[texts],
    }
    features = np.empty((len(starts), len(_VALUES)), dtype=np.int32)
    for i, name in enumerate(_VALUES):
        features[:, i] = columns[name] + _FIRST[name]
    return Tokens(starts, ends, offsets, features)


@dataclass
class TagField:
    """Weights of each feature for each tag, and of each tag after another; before and after a text stands OUTSIDE."""

    weights: np.ndarray
    moves: np.ndarray

    def emitted(self, features: np.ndarray) -> np.ndarray:
        """What the features of each token add for each tag."""
        out = np.zeros((len(features), 3))
        for column in np.asarray(features).T:
            out += self.weights[column]
        return out

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest tags of neighbouring tokens, by Viterbi."""
        return self._decoded(self.emitted(features))

    def _decoded(self, emitted: np.ndarray) -> list[int]:
        best, came = self.moves[OUTSIDE] + emitted[0], []
        for own in emitted[1:]:
            paths = best[:, None] + self.moves
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def _most_gained(self) -> float:
        """The most that the moves around a token can add when it is not OUTSIDE.

        If the next token is INSIDE, it becomes a BEGIN when this one is OUTSIDE.
        """
        m = self.moves
        return max(
            m[p, t] + m[t, q] + m[q, r] - m[p, OUTSIDE] - m[OUTSIDE, BEGIN if q == INSIDE else q] - m[BEGIN if q == INSIDE else q, r]
            for p, t, q, r in product(range(3), (BEGIN, INSIDE), range(3), range(3))
            if min(m[p, t], m[t, q], m[q, r]) > FORBIDDEN
        )

    def secrets(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, first byte and end of each secret that the field tags in some texts."""
        found = tokens(data, bounds)
        emitted = self.emitted(found.features)
        turned = np.append(np.maximum(emitted[1:, INSIDE] - emitted[1:, BEGIN], 0), 0)
        open_ = emitted[:, OUTSIDE] - emitted[:, :OUTSIDE].max(axis=1) <= turned + self._most_gained()
        left = np.flatnonzero(open_)
        if not len(left):
            return
        texts = np.searchsorted(found.offsets, left, side="right") - 1
        cuts = np.flatnonzero((np.diff(left) > 1) | (np.diff(texts) > 0)) + 1
        for first, end in zip([0, *cuts], [*cuts, len(left)], strict=True):
            low, begin = left[first], None
            for i, tag in enumerate([*self._decoded(emitted[low : low + end - first]), OUTSIDE]):
                if begin is not None and tag != INSIDE:
                    yield int(texts[first]), int(found.starts[low + begin]), int(found.ends[low + i - 1])
                    begin = None
                if tag == BEGIN:
                    begin = i

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Spans of the secrets that the field tags in a whole text."""
        raw = text.encode()
        for _, begin, end in self.secrets(np.frombuffer(raw, np.uint8), np.array([0, len(raw)])):
            start = len(raw[:begin].decode())
            yield start, start + len(raw[begin:end].decode())


def fit(examples: list[tuple[np.ndarray, np.ndarray]], rounds: int = 15, seed: int = 3) -> TagField:
    """Maximise the likelihood of tagged pieces; without examples, all is tagged OUTSIDE.

    A piece without a secret counts ``PLAIN_SHARE`` times.
    """
    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = FORBIDDEN
    weights[:, OUTSIDE] = 1e-3
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    rng = np.random.default_rng(seed)
    by_length: dict[int, list[int]] = {}
    for i, (features, _) in enumerate(examples):
        by_length.setdefault(len(features), []).append(i)
    arrays = {n: (np.array([examples[i][0] for i in own]), np.array([examples[i][1] for i in own])) for n, own in by_length.items()}
    for _ in range(rounds):
        dealt = [(n, np.array_split(rng.permutation(len(own)), min(max(1, len(own) // 64), 48))) for n, own in by_length.items()]
        batches = [(n, part) for n, parts in dealt for part in parts]
        for at in rng.permutation(len(batches)):
            length, part = batches[at]
            features, tags = arrays[length][0][part], arrays[length][1][part]
            emitted = sum(weights[features[:, :, i]] for i in range(features.shape[2]))
            rows = np.arange(len(part))
            counted = np.where((tags == OUTSIDE).all(axis=1), PLAIN_SHARE, 1.0)
            ahead, behind = np.zeros((length, len(part), 3)), np.zeros((length, len(part), 3))
            ahead[0], behind[-1] = moves[OUTSIDE] + emitted[:, 0], moves[:, OUTSIDE]
            for i in range(1, length):
                ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, :, None] + moves, axis=1) + emitted[:, i]
            for i in range(length - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(moves + (behind[i + 1] + emitted[:, i + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[-1] + behind[-1], axis=1)
            change, move_change, missed = np.empty_like(weights), np.zeros_like(moves), np.empty((len(part), length, 3))
            for i in range(length):
                likely = np.exp(ahead[i] + behind[i] - total[:, None])
                if i:
                    pairs = ahead[i - 1][:, :, None] + moves + (emitted[:, i] + behind[i])[:, None, :]
                    move_change += (np.exp(pairs - total[:, None, None]) * counted[:, None, None]).sum(axis=0)
                    np.add.at(move_change, (tags[:, i - 1], tags[:, i]), -counted)
                else:
                    move_change[OUTSIDE] += counted @ likely
                    np.add.at(move_change[OUTSIDE], tags[:, 0], -counted)
                if i == length - 1:
                    move_change[:, OUTSIDE] += counted @ likely
                    np.add.at(move_change[:, OUTSIDE], tags[:, i], -counted)
                likely[rows, tags[:, i]] -= 1
                missed[:, i] = likely * counted[:, None]
            for tag in range(3):
                change[:, tag] = np.bincount(features.ravel(), np.repeat(missed[:, :, tag].ravel(), features.shape[2]), FEATURES)
            change += 1e-4 * weights
            squares += change**2
            move_squares += move_change**2
            weights -= 0.2 * change / np.sqrt(squares)
            moves -= 0.2 * move_change / np.sqrt(move_squares)
            moves[OUTSIDE, INSIDE] = FORBIDDEN
    return TagField(weights, moves)


def tagged_runs(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All tokens of a text in pieces, with the tags that the fixed patterns imply, to learn from."""
    raw = text.encode()
    found = tokens(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    tags = np.full(len(found.starts), OUTSIDE)
    # Of an assignment, only what is assigned is the secret.
    base = sorted(m.span(group) for _, pattern, group, least in BASE for m in pattern.finditer(text) if len(m[group]) >= least)
    for span in base:
        begin, end = span if text.isascii() else (len(text[:at].encode()) for at in span)
        first, last = np.searchsorted(found.ends, begin, side="right"), np.searchsorted(found.starts, end)
        new = first + np.flatnonzero(tags[first:last] == OUTSIDE)
        tags[new] = INSIDE
        if len(new) and new[0] == first:
            tags[first] = BEGIN
    start = 0
    while start < len(tags):
        end = min(start + PIECE_TOKENS, len(tags))
        while end < len(tags) and tags[end - 1] != OUTSIDE:
            end += 1
        yield found.features[start:end], tags[start:end]
        start = end


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> TagField:
    """Learn from the patterns' finds in up to ``training_documents`` documents with the lowest hashed ids.

    All their pieces with a secret are used, and one in ``PLAIN_SHARE`` of the
    others, by a checksum of its features.
    """
    ids = docs.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(f.tobytes(), t) for text in batch.column("text").to_pylist() if text for f, t in tagged_runs(text)]
            used = [(f, t.astype(np.int8).tobytes()) for f, t in found if (t != OUTSIDE).any() or crc32(f) % PLAIN_SHARE == 0]
            columns = [pa.array([own[i] for own in used], pa.binary()) for i in range(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["features", "tags"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
    rows = sample.mapInArrow(examples, "features binary, tags binary")
    # Alike pieces count once, so copies of a document do not outweigh the rest.
    pieces = sorted((bytes(r.features), bytes(r.tags)) for r in rows.distinct().collect())
    return fit([(np.frombuffer(f, np.int32).reshape(-1, len(_VALUES)), np.frombuffer(t, np.int8)) for f, t in pieces])


def find_secrets(docs: DataFrame, field: TagField) -> DataFrame:
    """Add ``secrets``: the spans of all secrets in each whole text, by start and then by kind.

    A span has ``kind``, ``start`` and ``end``, in code points, end exclusive.
    A learned span is added where it touches no span of a pattern. Null and
    empty texts have none. Other columns and repeated rows stay; a column
    named ``secrets`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)
    source = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans(text: str, hexadecimal: bool, learned: list[tuple[int, int]]) -> list[dict]:
        base = base_spans(text, hexadecimal)
        found = base + [(a, b, LEARNED) for a, b in learned if not any(s < b and a < e for s, e, _ in base)]
        found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        return [{"kind": k, "start": a, "end": b} for a, b, k in found]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, out = batch.column("text"), []
            bounds, data = flat_bytes(texts)
            for row, end in row_blocks(bounds, 1 << 20):
                own, cuts = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
                # Rows that a long enough run of hexadecimal digits touches; the pattern then decides.
                others = np.concatenate([[-1], np.flatnonzero(~_HEX[own]), [len(own)]])
                long = others[:-1][np.diff(others) > 16] + 1
                touched = np.zeros(end - row + 1, dtype=bool)
                for begin, stop in zip(long, others[1:][np.diff(others) > 16], strict=True):
                    touched[np.searchsorted(cuts, begin, side="right") - 1 : np.searchsorted(cuts, stop)] = True
                learned: list[list[tuple[int, int]]] = [[] for _ in range(end - row)]
                # Places in bytes become places in code points.
                points = np.append(0, np.cumsum(own & 0xC0 != 0x80))
                for i, begin, stop in sent.value.secrets(own, cuts):
                    learned[i].append((int(points[begin] - points[cuts[i]]), int(points[stop] - points[cuts[i]])))
                out += [
                    spans(text, bool(touched[i]), learned[i]) if text else []
                    for i, text in enumerate(texts.slice(row, end - row).to_pylist())
                ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], names=[*batch.schema.names, "secrets"])

    return source.mapInArrow(added, extended(source.schema, secrets="array<struct<kind:string,start:long,end:long>>"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and all spans."""
    docs = Tables(spark, root)["documents"].select("doc_id", "text")
    found = find_secrets(docs, train(docs))

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k, *_ in BASE],
        F.expr(f"sha2({joined(f'filter(secrets, s -> s.kind != {LEARNED!r})')}, 256)").alias("base_sha256"),
        F.expr(joined("secrets")).alias("spans"),
    )
