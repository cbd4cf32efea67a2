"""Words of whole texts as arrays: where they lie, and a 64-bit hash of each.

A word is a run of bytes other than space and the control characters tab to
carriage return. Those are single bytes in UTF-8 that never occur inside
another character, so words are found in the encoded text without decoding it.

Hashes are polynomials over the bytes modulo 2**64 with a random value per
byte, mixed at the end. They do not change between runs, processes or batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Bytes of text that are looked at together; one longer text forms a block of its own.
BLOCK_BYTES = 1 << 21
#: Bytes whose powers are held in a table; longer blocks are hashed piece by piece.
PIECE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE_BYTES + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64))
_PIECE_POWER = int(_POWERS[PIECE_BYTES])
_PIECE_INVERSE = int(_INVERSES[PIECE_BYTES])
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some neighbouring rows of a batch and the words of their texts.

    ``first`` is the first row's place in the batch. Words ``offsets[i]`` to
    ``offsets[i + 1]`` belong to row ``first + i``; word ``j`` is
    ``data[starts[j]:ends[j]]``, and row ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """

    first: int
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """The row, counted from ``first``, of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return bounds, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def row_blocks(bounds: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold up to ``block_bytes`` together, or one longer row."""
    row, last = 0, len(bounds) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
        yield row, min(end, last)
        row = min(end, last)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash ``data[starts[j]:ends[j]]`` for all j from running sums, one piece after another."""
    at_start, at_end, inverse = (np.zeros(len(starts), dtype=np.uint64) for _ in range(3))
    carry, power, shrink = 0, 1, 1
    for begin in range(0, len(data), PIECE_BYTES):
        piece = data[begin : begin + PIECE_BYTES]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * _POWERS[: len(piece)], out=sums[1:])
        sums = sums * np.uint64(power) + np.uint64(carry)
        own = slice(*np.searchsorted(starts, [begin, begin + len(piece)]))
        at = starts[own] - begin
        at_start[own], inverse[own] = sums[at], _INVERSES[at] * np.uint64(shrink)
        own = slice(*np.searchsorted(ends, [begin + 1, begin + len(piece) + 1]))
        at_end[own] = sums[ends[own] - begin]
        carry = int(sums[-1])
        power, shrink = power * _PIECE_POWER & _MASK, shrink * _PIECE_INVERSE & _MASK
    return mix((at_end - at_start) * inverse)


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of rows with the words of their whole texts.

    With ``lower``, words that differ only in the case of A to Z have the same
    hash. A null or empty text has no words.
    """
    bounds, buffer = flat_bytes(texts)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    for row, end in row_blocks(bounds, block_bytes):
        own = bounds[row : end + 1] - bounds[row]
        data = buffer[bounds[row] : bounds[end]]
        inside = _IS_WORD[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = own[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Block(row, own, np.searchsorted(starts, own), starts, ends, data, _hash_words(data, starts, ends, values))


def sequences(hashes: np.ndarray, length: int, multiplier: int = 0xD1342543DE82EF95) -> np.ndarray:
    """A hash of every ``length`` neighbouring words, by the place of the first."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        out *= np.uint64(multiplier)
        out += hashes[step : step + count]
    return mix(out)


def extended(schema: StructType, **kinds: str) -> StructType:
    """A schema with further nullable fields, named with their SQL types."""
    return StructType([*schema.fields, *(StructField(name, _parse_datatype_string(kind)) for name, kind in kinds.items())])
