"""Line-first cleaning: judge each line, drop the lines that fail, then reject texts that lost too much.

A line with words fails if

* punctuation: more than ``symbol_share`` of its words carry one of ``# * $ % & | < >``, or more than
  ``shout_share`` of them end in a doubled exclamation mark;
* navigation: it repeats an earlier line of its text, or is a short run of menu items between bars;
* boilerplate: phrases of site furniture make up more than ``notice_share`` of its words.

Lines without words neither fail nor count. A text is kept unless the failed lines hold more than
``lost_share`` of its words or it breaks one of the base limits (too few words, too many words in
runs that it repeats). Null and empty texts have no words and are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gymcast.llm.profiles import SYMBOLS, base_counts, between, repeated_lines, split_lines
from gymcast.llm.words import Words, in_chunks, split_words

NOTICES = (
    "accept all cookies", "accept cookies", "all rights reserved", "click here", "enable javascript", "follow us on",
    "log in", "privacy policy", "read more", "share this", "sign in", "sign up", "skip to content", "subscribe to our newsletter",
    "terms of service", "terms of use", "use of cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of words."""

    min_words: int = 10
    repeat_share: float = 0.2
    symbol_share: float = 0.3
    shout_share: float = 0.3
    menu_words: int = 12
    notice_share: float = 0.4
    lost_share: float = 0.3
    notices: tuple[str, ...] = NOTICES


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _in_notices(words: Words, notices: tuple[str, ...]) -> np.ndarray:
    """Marks the words that belong to one of the phrases, which count as whole words only."""
    phrases = "|".join(map(re.escape, sorted(notices, key=len, reverse=True))).encode()
    pattern = re.compile(rb"(?<![0-9A-Za-z\x80-\xFF])(?:" + phrases + rb")(?![0-9A-Za-z\x80-\xFF])", re.IGNORECASE)
    data, offsets = words.data.tobytes(), words.offsets.tolist()
    spans = [(a + m.start(), a + m.end()) for a, b in zip(offsets, offsets[1:]) for m in pattern.finditer(data[a:b])]
    start, end = np.array(spans, dtype=np.int64).reshape(-1, 2).T
    n = len(words.start) + 1
    first, last = np.searchsorted(words.end, start, side="right"), np.searchsorted(words.start, end)
    return np.cumsum(np.bincount(first, minlength=n) - np.bincount(last, minlength=n))[:-1] > 0


def _judge(column: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], list[str]]:
    words = split_words(column, lower=False)
    lines = split_lines(words)
    n_texts = len(column)
    out = base_counts(words, lines)
    out["base_failed"] = (out["n_words"] < rules.min_words) | (out["n_repeat_words"] > rules.repeat_share * out["n_words"])

    of_line = lambda marks: between(marks, lines.first_word, lines.first_word + lines.n_words)
    symbols = between(SYMBOLS[words.data], words.start, words.end) > 0
    two_back = words.data[np.maximum(words.end - 2, 0)]
    shouts = (words.end - words.start > 2) & (words.data[words.end - 1] == 0x21) & (two_back == 0x21)
    bars = (words.end - words.start == 1) & (words.data[words.start] == 0x7C)
    fails = (of_line(symbols) > rules.symbol_share * lines.n_words) | (of_line(shouts) > rules.shout_share * lines.n_words)
    fails |= repeated_lines(words, lines)
    fails |= (lines.n_words <= rules.menu_words) & (of_line(bars) >= 2)
    fails |= of_line(_in_notices(words, rules.notices)) > rules.notice_share * lines.n_words
    fails &= lines.n_words > 0

    lost = np.bincount(lines.text, weights=np.where(fails, lines.n_words, 0), minlength=n_texts).astype(np.int64)
    out["n_failed_lines"] = np.bincount(lines.text[fails], minlength=n_texts)
    out["n_lost_words"] = lost
    out["kept"] = ~out["base_failed"] & (lost <= rules.lost_share * out["n_words"])

    texts = column.to_pylist()
    for i in np.flatnonzero(out["n_failed_lines"]):
        a, b = np.searchsorted(lines.text, [i, i + 1])
        texts[i] = "\n".join(line for line, bad in zip(texts[i].split("\n"), fails[a:b]) if not bad)
    return out, texts


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of ``documents``: its columns in ``_row``, the verdict and ``clean_text``.

    The verdict has the counts of ``COUNTS``, ``base_failed``, ``kept``, ``n_failed_lines`` and
    ``n_lost_words``. ``clean_text`` is the text without its failed lines; null stays null.
    """
    numbers = [*COUNTS, "n_failed_lines", "n_lost_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                out, texts = _judge(chunk.column("text"), rules)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("_row"), *[pa.array(out[c].astype(np.int64)) for c in numbers], pa.array(out["base_failed"]),
                     pa.array(out["kept"]), pa.array(texts, pa.string())],
                    names=["_row", *numbers, "base_failed", "kept", "clean_text"],
                )

    packed = documents.selectExpr("struct(*) AS _row", "text")
    kind = packed.schema["_row"].dataType.simpleString()
    schema = f"_row {kind}, {', '.join(f'{c} long' for c in numbers)}, base_failed boolean, kept boolean, clean_text string"
    return packed.mapInArrow(run, schema)


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdicts of the line rules for all documents."""
    judged = clean_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return judged.select("_row.doc_id", *COUNTS, "base_failed", "kept", "n_failed_lines", "n_lost_words")
