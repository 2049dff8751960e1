"""Words, windows and their hashes for many texts at once.

The texts of an Arrow column are taken as one run of UTF-8 bytes with offsets,
so that finding words and hashing them are a few numpy passes over the bytes.
A "document" below is one row of the column; no word or window crosses from one
document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 256 << 10

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Everything but ASCII white space belongs to a word.
BETWEEN_SPACES = ~_SPACE
# Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz"
                         for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Texts(NamedTuple):
    """Rows ``rows`` of a batch: their bytes and each row's start, plus the end."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range of each word and the number of words before each document."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The column in runs of about ``chunk_bytes``; a longer text is a run of its own.

    A null is an empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(slice(row, end), data[offsets[row]:offsets[end]],
                    offsets[row:end + 1] - offsets[row])
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Longest runs of the bytes that ``in_word`` marks, within each document."""
    inside = in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _byte_codes(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE + np.uint64(seed))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        n = max(n + 1, 2 * len(_powers))
        _powers = np.full(n, _BASE)
        _inverses = np.full(n, _INVERSE)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)


def _ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of ``codes``, from differences of one running sum."""
    _grow(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * _inverses[starts]
               + (ends - starts).astype(np.uint64))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes have equal hashes anywhere.

    The ranges are in order and don't overlap.  They are hashed some at a time, so
    that memory stays bounded however long a text is.
    """
    codes, out, k = _byte_codes(seed), np.zeros(len(starts), np.uint64), 0
    while k < len(starts):
        stop = max(k + 1, int(np.searchsorted(ends, starts[k] + CHUNK_BYTES, side="right")))
        low = starts[k]
        out[k:stop] = _ranges(codes[data[low:ends[stop - 1]]], starts[k:stop] - low, ends[k:stop] - low)
        k = stop
    return out


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries, by the position of the first."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(hashes) - size + 1)
    return _ranges(hashes, starts, starts + size)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Positions at which ``size`` words of one document start."""
    document = words.document
    if len(document) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(document[:len(document) - size + 1] == document[size - 1:])


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions that lie in any of the ranges."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
