"""Splitting and hashing the words of whole Arrow batches with numpy.

The texts of a batch lie in one byte buffer. Finding word borders and hashing words or
runs of words there costs a few passes over the buffer instead of a Python step per word.
Batches are cut into pieces of whole texts so that the temporary arrays stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21

#: The six ASCII characters that separate words: tab, line feed, vertical tab, form feed,
#: carriage return and space.
WHITE_SPACE = b"\t\n\v\f\r "

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_RUN_BASE = np.uint64(0xD1342543DE82EF95)
_RUN_INVERSE = np.uint64(pow(int(_RUN_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE_BYTES + (1 << 16)), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= PIECE_BYTES + (1 << 16):
            _powers[int(base)] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Piece:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of about ``limit`` bytes; null counts as empty.

    A text is never split: one that is longer than ``limit`` is a piece by itself.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, raw_offsets, raw_data = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw_data, dtype=np.uint8) if raw_data is not None and raw_data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Piece(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Word borders in a piece's bytes; ``row`` is the text, counted from the piece's first."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def split_words(piece: Piece, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which the 256-entry table ``is_word`` holds."""
    size = len(piece.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = is_word[piece.data]
    border = np.zeros(size + 1, dtype=bool)
    border[piece.offsets] = True
    opens = inside & border[:-1]
    opens[1:] |= inside[1:] & ~inside[:-1]
    closes = inside & border[1:]
    closes[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(piece.offsets, starts, side="right") - 1)


def word_table(separators: bytes) -> np.ndarray:
    """The ``is_word`` table of words that end at any byte of ``separators``."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def hash_words(piece: Piece, words: Words, fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` maps bytes first (such as to lower case)."""
    values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
    size = len(piece.data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values[piece.data] * _powers_of(_BASE, size), out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _powers_of(_BASE_INVERSE, size + 1)[words.starts])


def hash_runs(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, and which runs stay within one text.

    Both arrays have one entry for each word at which a run can start.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers_of(_RUN_BASE, len(hashes)), out=sums[1:])
    runs = (sums[length:] - sums[:n]) * _powers_of(_RUN_INVERSE, n)
    return mix(runs), row[:n] == row[length - 1 :]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
