"""Counts over texts, lines and words of an Arrow column, shared by the quality operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gymcast.llm.words import WHITE_SPACE, Words, mixed, split_words, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 5


@dataclass
class Lines:
    """The lines of some texts, split at line feeds: byte ranges, the text of each, and its words."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray


def totals(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive ``bounds``; empty stretches sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def between(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` from each ``start`` up to its ``end``."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[end] - sums[start]


def split_lines(words: Words) -> Lines:
    """All lines, also empty ones; a text without a line feed is one line."""
    feeds = np.flatnonzero(words.data == 0x0A)
    start = np.sort(np.concatenate([words.offsets[:-1], feeds + 1]), kind="stable")
    text = np.searchsorted(words.offsets[1:-1], feeds, side="right")
    text = np.sort(np.concatenate([np.arange(len(words.offsets) - 1), text]), kind="stable")
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    end = np.where(last, words.offsets[text + 1], np.append(start[1:], 0)[: len(text)] - 1)
    first_word = np.searchsorted(words.start, start)
    return Lines(start, end, text, first_word, np.searchsorted(words.start, end) - first_word)


def repeated(key: np.ndarray, text: np.ndarray, first_too: bool) -> np.ndarray:
    """Marks the keys that occur again in the same text; ``first_too`` marks the first occurrence as well."""
    both = mixed(key ^ mixed(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    marks = np.zeros(len(key), dtype=bool)
    marks[order[1:][same]] = True
    if first_too:
        marks[order[:-1][same]] = True
    return marks


def repeated_lines(words: Words, lines: Lines) -> np.ndarray:
    """Marks lines with a word that equal an earlier line of their text, byte by byte."""
    return repeated(words.range_keys(lines.start, lines.end), lines.text, False) & (lines.n_words > 0)


def repeated_words(words: Words) -> np.ndarray:
    """Marks words in a run of five words that its text holds twice or more."""
    key, at = windows(words, REPEAT_WINDOW)
    at = at[repeated(key, words.text[at], True)]
    marks = np.zeros(len(words.key), dtype=bool)
    for i in range(REPEAT_WINDOW):
        marks[at + i] = True
    return marks


def base_counts(words: Words, lines: Lines) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated runs."""
    leads = (words.data & 0xC0) != 0x80
    return {
        "n_words": words.counts,
        "word_chars": totals(leads & ~WHITE_SPACE[words.data], words.offsets),
        "n_symbols": totals(SYMBOLS[words.data], words.offsets),
        "n_dup_lines": np.bincount(lines.text[repeated_lines(words, lines)], minlength=len(words.first) - 1),
        "n_repeat_words": totals(repeated_words(words), words.first),
    }


FEATURES = (
    "log_words", "word_length", "symbols", "repeated_words", "repeated_lines", "distinct_words", "capitals", "digits",
    "exclamations", "stops", "commas", "bars", "words_per_line", "short_words",
)


def features(column: pa.Array) -> np.ndarray:
    """One row of figures per text, in the order of ``FEATURES``. Empty texts have zeros."""
    words = split_words(column, lower=False)
    lines = split_lines(words)
    base = base_counts(words, lines)
    n = np.maximum(base["n_words"], 1).astype(float)
    chars = np.maximum(base["word_chars"], 1).astype(float)
    of = lambda *codes: totals(np.isin(words.data, codes), words.offsets) / n
    letters = (words.data >= ord("A")) & (words.data <= ord("Z"))
    with_word = np.bincount(lines.text[lines.n_words > 0], minlength=len(words.first) - 1)
    again = np.bincount(words.text[repeated(words.key, words.text, False)], minlength=len(words.first) - 1)
    return np.column_stack([
        np.log1p(base["n_words"]), base["word_chars"] / n, base["n_symbols"] / chars, base["n_repeat_words"] / n,
        base["n_dup_lines"] / np.maximum(with_word, 1), 1 - again / n, totals(letters, words.offsets) / chars,
        totals((words.data >= 0x30) & (words.data <= 0x39), words.offsets) / chars,
        of(0x21), of(0x2E, 0x3F), of(0x2C, 0x3B), of(0x7C), base["n_words"] / np.maximum(with_word, 1),
        totals(words.end - words.start <= 3, words.first) / n,
    ])
