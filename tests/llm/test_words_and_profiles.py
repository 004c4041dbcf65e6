"""Word splitting and counts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gymcast.llm.profiles import base_counts, split_lines
from gymcast.llm.words import NOT_ALPHANUMERIC, in_chunks, split_words, windows

# Made-up texts with odd white space, no words, nulls and characters of several bytes.
TEXTS = [
    "Hello World\x0bfoo", "", None, "x", "y z ", "É\xa0a b\x1cc", "a b a b c", "\n\n a\n a\n\n a \n", "ß-ü 漢字 #x| <b>",
    "one two three four five\none two three four five six", " ", "😀😀 😀",
]


def random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("ab é\n.#\t") for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("texts", [TEXTS, random_texts(1, 200), []])
def test_words(texts):
    words = split_words(pa.array(texts, pa.string()))
    found = [bytes(words.data[a:b]) for a, b in zip(words.start, words.end)]
    want = [(t or "").encode().lower().split() for t in texts]
    assert found == [w for ws in want for w in ws]
    assert words.counts.tolist() == [len(w) for w in want]
    assert len(set(words.key.tolist())) == len(set(found))
    assert len({(k, w) for k, w in zip(words.key.tolist(), found)}) == len(set(found))
    other = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    assert other.counts.tolist() == [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))) for t in texts]


def test_slices_keep_their_texts():
    column = pa.array(TEXTS, pa.string())
    assert split_words(column.slice(3, 4)).counts.tolist() == split_words(column).counts[3:7].tolist()
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), column], names=["id", "text"])
    parts = list(in_chunks(batch, "text", limit=10))
    assert [i for p in parts for i in p.column("id").to_pylist()] == list(range(len(TEXTS)))
    assert len(parts) > 3


def test_windows():
    words = split_words(pa.array(TEXTS, pa.string()))
    key, at = windows(words, 2, whole_short=True)
    plain = []
    for t in TEXTS:
        w = (t or "").encode().lower().split()
        plain += [tuple(w[i : i + 2]) for i in range(max(len(w) - 1, min(len(w), 1)))]
    assert len(key) == len(plain) and len(set(key.tolist())) == len(set(plain))
    assert np.all(np.diff(at) > 0)


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("texts", [TEXTS, random_texts(2, 300)])
def test_base_counts(texts):
    words = split_words(pa.array(texts, pa.string()), lower=False)
    lines = split_lines(words)
    assert [sum(lines.text == i) for i in range(len(texts))] == [(t or "").count("\n") + 1 for t in texts]
    found = zip(*(x.tolist() for x in base_counts(words, lines).values()))
    assert list(found) == [plain_counts(t) for t in texts]
