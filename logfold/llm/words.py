"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return or, on request, of ASCII letters and
digits and all other characters, so that punctuation is ignored.  Each word
gets a 64-bit hash of its bytes with A-Z lower-cased, computed for a whole
Arrow batch at a time instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes handled at once; bounds the memory of a task, except that one
# longer text is handled whole.
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (murmur finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_values() -> np.ndarray:
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    return mix(byte + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_VALUES = _byte_values()
_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, 2 * _BLOCK)
_INVERSES = _powers(_INVERSE, 2 * _BLOCK)


class Words(NamedTuple):
    """Words of a batch of texts; ``first[i]:first[i + 1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``max_bytes`` of text each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, wherever it stands; spans are in order and not empty."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(int(np.searchsorted(end, base + _BLOCK, "right")), i + 1)
        size = int(end[j - 1] - base)
        forward, back = _POWERS, _INVERSES
        if size > len(forward):
            forward, back = _powers(_BASE, size), _powers(_INVERSE, size)
        terms = np.zeros(size + 1, np.uint64)
        np.multiply(_VALUES[data[base:base + size]], forward[:size], out=terms[:size])
        edges = np.empty(2 * (j - i), np.int64)
        edges[::2], edges[1::2] = start[i:j] - base, end[i:j] - base
        out[i:j] = np.add.reduceat(terms, edges)[::2] * back[edges[::2]]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def hash_words(column: pa.Array, punctuation: bool = True) -> Words:
    """Find and hash the words of every text; without ``punctuation`` it separates words."""
    data, offsets = text_bytes(column)
    inside = ~(_SPACE if punctuation else _PUNCTUATION)[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False          # a text's first byte follows no word
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False           # nor does its last byte precede one
    end = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, first, hash_spans(data, start, end))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and each text's offsets.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    h, first = words.hash, words.first
    count = np.diff(first)
    shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    text = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(offsets[-1]) - offsets[text] + first[text]
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < first[text + 1]
        word = h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else out
        out = np.where(there, mix(out * np.uint64(31) + word + np.uint64(k + 1)), out)
    return out, offsets


def distinct_sorted(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct values in ascending order."""
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
