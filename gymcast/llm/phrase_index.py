"""Finding test passages in training texts with positional inverted indexes.

The index is a table of segments, partitioned by document: each row holds, for some texts, the posting
list (places) of every word in them. To find a phrase, a task takes the posting list of the phrase's
rarest word, shifts it by the word's offset in the phrase, and intersects it with the shifted lists
of the other words, the next rarest first. What is left are the places where the whole phrase
stands. The training texts are neither shuffled nor collected, so frequent words, passages that many
texts share and large sources weigh on no single task.

``build_index`` makes the segments, to be stored and searched for any benchmark with ``search_index``.
``find_passages`` is for texts that are searched once: it makes the posting lists of the test
passages' words as it reads the texts, and stores none.

The test passages are sent to the tasks in blocks of ``BLOCK_WORDS`` words; the texts are searched
once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.storage import stored
from gymcast.llm.words import NOT_ALPHANUMERIC, Words, in_chunks, split_words

BLOCK_WORDS = 1 << 21
PHRASE_WORDS = 10
GROUP_SEGMENTS = 8  # segments of a stored index that a task holds at once


@dataclass
class Phrases:
    """A block of phrases: word numbers by place, -1 beyond a short phrase's end."""

    vocabulary: np.ndarray  # sorted word fingerprints; a word's number is its index
    terms: np.ndarray  # [phrase, place]
    length: np.ndarray
    item: np.ndarray  # index into ids
    ids: np.ndarray
    anchor: np.ndarray  # place of the word that is rarest among the test passages


def _phrases(ids: list[int], words: Words, size: int) -> Phrases:
    """All runs of ``size`` words of each passage; a shorter passage is one phrase."""
    vocabulary, number, uses = np.unique(words.key, return_inverse=True, return_counts=True)
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(ids)), runs)
    start = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + words.first[item]
    length = np.minimum(counts[item], size)
    place = start[:, None] + np.arange(size)
    inside = np.arange(size) < length[:, None]
    terms = np.where(inside, number[np.minimum(place, max(len(number) - 1, 0))], -1) if len(item) else np.zeros((0, size), dtype=int)
    rare = np.where(inside, np.append(uses, 0)[terms], np.iinfo(np.int64).max)
    return Phrases(vocabulary, terms, length, item, np.array(ids, dtype=np.int64), rare.argmin(1) if len(item) else length)


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Phrases]:
    """Passages with an id, in blocks; one block at a time is on the driver."""
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "") // 4
        if held > BLOCK_WORDS:
            yield _phrases(ids, split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC), size)
            ids, texts, held = [], [], 0
    yield _phrases(ids, split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC), size)


def _numbers(keys: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number in the vocabulary, and whether it is in there."""
    at = np.minimum(np.searchsorted(vocabulary, keys), max(len(vocabulary) - 1, 0))
    return at, vocabulary[at] == keys if len(vocabulary) else np.zeros(len(keys), dtype=bool)


class Postings:
    """Places of the phrases' words in some texts."""

    def __init__(self, word: np.ndarray, first: np.ndarray, places: np.ndarray, count: np.ndarray) -> None:
        self.word = word  # by place: number in the vocabulary or -1
        self.first = first  # words of text i are at the places first[i]:first[i + 1]
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.places = places  # one list after the other, by number of the word
        self.count = count
        self.begin = np.cumsum(count) - count

    @classmethod
    def of_texts(cls, words: Words, vocabulary: np.ndarray) -> Postings:
        at, known = _numbers(words.key, vocabulary)
        word = np.where(known, at, -1).astype(np.int32)
        places = np.flatnonzero(known)
        return cls(word, words.first, places[np.argsort(word[places], kind="stable")], np.bincount(word[places], minlength=len(vocabulary)))

    @classmethod
    def of_segment(cls, n_words: np.ndarray, terms: np.ndarray, uses: np.ndarray, gaps: np.ndarray, vocabulary: np.ndarray) -> Postings:
        """The lists of a segment's words that are in the vocabulary; both are in the order of fingerprints."""
        at, known = _numbers(terms, vocabulary)
        lists = np.cumsum(uses) - uses
        sums = np.cumsum(gaps, dtype=np.int64)
        places = (sums - np.repeat(sums[lists] - gaps[lists], uses))[np.repeat(known, uses)]
        word = np.full(len(gaps), -1, dtype=np.int32)
        word[places] = np.repeat(at[known], uses[known])
        count = np.zeros(len(vocabulary), dtype=np.int64)
        count[at[known]] = uses[known]
        return cls(word, np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)]), places, count)

    def shifted(self, phrases: Phrases, which: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases ``which``: the postings of their word at ``place``, moved back to the phrase's begin."""
        term = phrases.terms[which, place]
        n = self.count[term]
        phrase, back = np.repeat(which, n), np.repeat(place, n)
        index = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.begin[term], n)
        start = self.places[index] - back
        end = start + phrases.length[phrase] - 1
        inside = (start >= 0) & (end < len(self.word))
        phrase, start, end = phrase[inside], start[inside], end[inside]
        together = self.text[start] == self.text[end]
        return phrase[together], start[together]


def _exact(index: Postings, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and begin of every place where all words of a phrase stand in order."""
    size = phrases.terms.shape[1]
    sizes = np.where(phrases.terms >= 0, np.append(index.count, 0)[phrases.terms], np.iinfo(np.int64).max)
    order = np.argsort(sizes, axis=1, kind="stable")
    which = np.flatnonzero(sizes.min(1) > 0) if len(sizes) else np.zeros(0, dtype=int)
    phrase, start = index.shifted(phrases, which, order[which, 0])
    for rank in range(1, size):
        place = order[phrase, rank]
        term = phrases.terms[phrase, place]
        held = term < 0
        held |= index.word[np.where(held, start, start + place)] == term
        phrase, start = phrase[held], start[held]
    return phrase, start


def _near(index: Postings, phrases: Phrases, slack: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and text where a whole-length phrase's rarest word stands and ``least`` words in all lie near their places."""
    size = phrases.terms.shape[1]
    which = np.flatnonzero(phrases.length == size)
    phrase, start = index.shifted(phrases, which, phrases.anchor[which])
    found = np.zeros(len(start), dtype=np.int64)
    for place in range(size):
        hit = np.zeros(len(start), dtype=bool)
        for move in range(-slack, slack + 1):
            at = np.clip(start + place + move, 0, max(len(index.word) - 1, 0))
            hit |= (index.word[at] == phrases.terms[phrase, place]) & (index.text[at] == index.text[start])
        found += hit
        ahead = found + (size - 1 - place) >= least
        phrase, start, found = phrase[ahead], start[ahead], found[ahead]
    return phrase, index.text[start]


def _pairs(text: np.ndarray, item: np.ndarray, n_texts: int, ids: np.ndarray, before: list) -> pa.ListArray:
    """Sorted distinct ids per text, together with those found ``before``."""
    both = np.unique(np.column_stack([text, ids[item]]), axis=0) if len(text) else np.zeros((0, 2), dtype=np.int64)
    lists = np.split(both[:, 1], np.searchsorted(both[:, 0], np.arange(1, n_texts)))
    if before is not None:
        lists = [np.union1d(a, np.array(b, dtype=np.int64)) for a, b in zip(lists, before)]
    lengths = np.array([len(x) for x in lists[:n_texts]], dtype=np.int64)
    flat = np.concatenate(lists).astype(np.int64) if len(lists) else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat)


FOUND = ("spans", "items", "near_items")


def _search(index: Postings, phrases: Phrases, slack: int, least: int, earlier: dict[str, list | None]) -> dict[str, pa.ListArray]:
    """The columns ``FOUND`` of the indexed texts, together with what was found ``earlier``."""
    first, size = index.first, len(index.word)
    phrase, start = _exact(index, phrases)
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + phrases.length[phrase], minlength=size + 1)
    for text, spans in enumerate(earlier["spans"] or []):
        np.add.at(change, first[text] + np.array(spans[::2], dtype=np.int64), 1)
        np.add.at(change, first[text] + np.array(spans[1::2], dtype=np.int64), -1)
    covered = np.cumsum(change)[:-1] > 0
    new_text = np.zeros(size + 1, dtype=bool)
    new_text[first] = True
    before = np.concatenate([[False], covered[:-1]]) & ~new_text[:-1] if size else covered
    after = np.concatenate([covered[1:], [False]]) & ~new_text[1:] if size else covered
    begins, ends = np.flatnonzero(covered & ~before), np.flatnonzero(covered & ~after) + 1
    base = first[index.text[begins]] if len(begins) else begins
    flat = np.column_stack([begins - base, ends - base]).ravel().astype(np.int32)
    n = len(first) - 1
    near, near_text = _near(index, phrases, slack, least)
    return {
        "spans": pa.ListArray.from_arrays((2 * np.searchsorted(begins, first)).astype(np.int32), flat),
        "items": _pairs(index.text[start], phrases.item[phrase], n, phrases.ids, earlier["items"]),
        "near_items": _pairs(near_text, phrases.item[near], n, phrases.ids, earlier["near_items"]),
    }


def find_passages(
    documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, slack: int = 2, least: int = 8
) -> DataFrame:
    """One row per row of ``documents``: its columns in ``_row``, and which passages its ``text`` holds.

    ``n_words`` counts its words; ``spans`` are the begin and end (exclusive) of each stretch of words
    inside any phrase, one after the other; ``items`` are the ids of passages with a phrase in the
    text; ``near_items`` those with a phrase in proximity: its rarest word, and ``least`` of its words
    in all, each at most ``slack`` places from where the phrase has them. Texts without words hold
    nothing; passages without words or id are not searched for.
    """
    spark = documents.sparkSession
    kind = documents.select(F.struct("*").alias("r")).schema["r"].dataType.simpleString()
    schema = f"_row {kind}, text string, n_words long, spans array<int>, items array<long>, near_items array<long>"
    found = documents.select(F.struct("*").alias("_row"), "text")

    for block in _blocks(benchmark, size):
        shipped = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            phrases = shipped.value
            for batch in batches:
                for chunk in in_chunks(batch, "text"):
                    words = split_words(chunk.column("text"), NOT_ALPHANUMERIC)
                    earlier = {c: chunk.column(c).to_pylist() if c in chunk.schema.names else None for c in FOUND}
                    lists = _search(Postings.of_texts(words, phrases.vocabulary), phrases, slack, least, earlier)
                    yield pa.RecordBatch.from_arrays(
                        [chunk.column("_row"), chunk.column("text"), pa.array(words.counts.astype(np.int64)), *lists.values()],
                        names=["_row", "text", "n_words", *lists],
                    )

        found = found.mapInArrow(run, schema)
    return found.drop("text")


def build_index(documents: DataFrame) -> DataFrame:
    """Segments of a positional index over ``text``: one row for about two megabytes of texts, or one longer text.

    ``rows`` are the other columns of the texts' rows and ``n_words`` their numbers of words. ``terms`` are
    the fingerprints of all words in them, in order, and ``uses`` the lengths of their posting lists, which
    stand one after the other in ``gaps``: places counted through all texts of the segment, each as its
    distance from the one before in its list. Null texts have no words; repeated rows are indexed each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                words = split_words(chunk.column("text"), NOT_ALPHANUMERIC)
                places = np.argsort(words.key, kind="stable")
                terms, lists, uses = np.unique(words.key[places], return_index=True, return_counts=True)
                gaps = np.diff(places, prepend=0)
                gaps[lists] = places[lists]
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                small = (one(pa.array(x.astype(np.int32))) for x in (uses, gaps))
                yield pa.RecordBatch.from_arrays(
                    [one(chunk.column("_row")), one(pa.array(words.counts.astype(np.int32))), one(pa.array(terms.view(np.int64))), *small],
                    names=["rows", "n_words", "terms", "uses", "gaps"],
                )

    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "text"]
    packed = documents.select(F.struct(*rest).alias("_row"), "text")
    kind = packed.schema["_row"].dataType.simpleString()
    return packed.mapInArrow(run, f"rows array<{kind}>, n_words array<int>, terms array<long>, uses array<int>, gaps array<int>")


def search_index(index: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, slack: int = 2, least: int = 8) -> DataFrame:
    """The result of ``find_passages`` for the texts of an index; ``_row`` has their columns without ``text``."""
    blocks = [index.sparkSession.sparkContext.broadcast(block) for block in _blocks(benchmark, size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, n_words, *lists = (batch.column(c)[i].values for c in ("rows", "n_words", "terms", "uses", "gaps"))
                terms, uses, gaps = (x.to_numpy(zero_copy_only=False) for x in lists)
                found: dict[str, pa.ListArray] = {}
                for block in blocks:
                    phrases = block.value
                    postings = Postings.of_segment(n_words.to_numpy(zero_copy_only=False), terms.view(np.uint64), uses, gaps, phrases.vocabulary)
                    earlier = {c: found[c].to_pylist() if found else None for c in FOUND}
                    found = _search(postings, phrases, slack, least, earlier)
                yield pa.RecordBatch.from_arrays([rows, n_words.cast(pa.int64()), *found.values()], names=["_row", "n_words", *found])

    kind = index.schema["rows"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"_row {kind}, n_words long, spans array<int>, items array<long>, near_items array<long>")


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which words of each document stand in a run of ten words of a benchmark item."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    index = stored(build_index(documents), "passage-index", GROUP_SEGMENTS)
    found = search_index(index, spark.read.parquet(f"{tables}/benchmark.parquet"))
    ends, begins = (F.expr(f"aggregate(filter(spans, (x, i) -> i % 2 = {i}), 0L, (a, x) -> a + x)") for i in (1, 0))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "_row.doc_id", "n_words", (ends - begins).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
