"""Splitting the texts of an Arrow batch into words with array operations, without a Python object per word.

A word is a run of bytes that are no separators. Each word gets a 64-bit fingerprint of its bytes;
equal words have equal fingerprints in every task and run. Two different words share one with a
chance of about 2**-64, which the operators accept where they compare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Bytes that end a word: white space only, or all ASCII characters but letters and digits.
WHITE_SPACE = _byte_set((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some texts, in order: fingerprints, byte ranges and where each text's words begin."""

    data: np.ndarray  # bytes of all texts, lower-cased if asked for
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray  # uint64 fingerprints
    first: np.ndarray  # words of text i are first[i]:first[i + 1]
    sums: np.ndarray  # running sums of the polynomial behind the fingerprints

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def range_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of any byte ranges of ``data``."""
        return mixed((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; distinct inputs stay distinct."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """The words of each text; nulls are empty. ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # No word runs on from one text into the next.
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # A polynomial of the bytes, taken from running sums and shifted back to power 0.
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_MULTIPLIER, n)[:n], out=sums[1:])
    words = Words(data, offsets, start, end, np.zeros(0, dtype=np.uint64), np.searchsorted(start, offsets), sums)
    words.key = words.range_keys(start, end)
    return words


def windows(words: Words, size: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each run of ``size`` words within a text, and the index of its first word.

    With ``whole_short``, a text with fewer words (but any) has one run of all its words.
    """
    n = len(words.key)
    last = np.repeat(words.first[1:], words.counts)
    at = np.flatnonzero(np.arange(n) + size <= last)
    key = np.full(len(at), size, dtype=np.uint64)
    for i in range(size):
        key = mixed(key * np.uint64(_MULTIPLIER) + words.key[at + i])
    if whole_short:
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        extra = words.counts[short].astype(np.uint64)
        for i in range(size - 1):
            more = words.counts[short] > i
            extra[more] = mixed(extra[more] * np.uint64(_MULTIPLIER) + words.key[words.first[short[more]] + i])
        at = np.concatenate([at, words.first[short]])
        order = np.argsort(at, kind="stable")
        at, key = at[order], np.concatenate([key, extra])[order]
    return key, at


def in_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``limit`` bytes; a longer text comes alone and whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    begin = 0
    while begin < len(sizes):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
