"""Words of whole texts as hashes, worked out for many texts at once.

A word is a run of ASCII letters, digits and characters outside ASCII; A-Z count as a-z.
Texts arrive as Arrow string columns, whose bytes numpy reads in place, so no Python
object is made per text or word. Work goes in pieces of bounded size; only a text longer
than a piece needs memory in proportion to its own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Which bytes belong to words, and a random 64-bit value for each byte, equal for both letter cases.
_IN_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IN_WORD[_first : _last + 1] = True
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_VALUE[0x41:0x5B] = _VALUE[0x61:0x7B]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Piece(NamedTuple):
    """Some consecutive texts of a column and their words, in order."""

    first_row: int
    data: np.ndarray  # the bytes of all texts
    text_starts: np.ndarray  # where each text starts in data; one more entry holds the end
    hashes: np.ndarray  # a 64-bit hash of each word
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray  # and where the byte after it is
    word_starts: np.ndarray  # the first word of each text; one more entry holds the number of words


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts (with the end last); null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column between texts: first row, bytes and text starts of each piece."""
    data, at = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        last = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[at[row] : at[last]], at[row : last + 1] - at[row]
        row = last


def words(column: pa.Array) -> Iterator[Piece]:
    """The words of every text of a column."""
    for row, data, at in pieces(column):
        inside = _IN_WORD[data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = at[at < len(data)]
        before[edges] = False
        after[edges - 1] = False  # for the first edge this is the last byte, which ends a word in any case
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Piece(row, data, at, _hashes(data, starts, ends), starts, ends, np.searchsorted(starts, at))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges, from differences of one running sum."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data), PIECE_BYTES) + 1
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64), dtype=np.uint64)])
            for b in (_BASE, _INVERSE)
        )
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])
