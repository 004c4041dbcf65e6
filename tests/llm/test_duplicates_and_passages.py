"""Near-duplicates, benchmark passages and licence notices against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gymcast.llm import license_index, near_duplicates, phrase_index
from gymcast.llm.storage import stored


def copies(seed: int) -> list[tuple]:
    """Texts with exact copies, chains of edited copies, and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    rows, number = [], 0
    for _ in range(25):
        text = [word() for _ in range(rng.randrange(3, 90))]
        for _ in range(rng.choice([1, 1, 2, 12])):
            number += 1
            rows.append((number, " ".join(text)))
            for _ in range(rng.randrange(4)):
                text = [*text]
                text[rng.randrange(len(text))] = word()
    return rows + [(900, None), (901, ""), (902, " \n"), (3, rows[2][1]), (None, rows[4][1]), (None, "alone"), (903, "Alone"), (904, "one"), (904, "two")]


def plain_groups(rows: list[tuple], size: int) -> list[tuple]:
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append(frozenset(tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (number, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), number) if x is not None), default=None)
    return sorted(((n, len(s), least[g]) for (n, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize(("size", "rounds", "small"), [(2, 3, 32), (5, 0, 2), (2, 0, 32)])
def test_groups(spark, monkeypatch, size, rounds, small):
    # Without pivots, all links must come from the comparison of small buckets or blocks.
    for name, value in (("PIVOT_ROUNDS", rounds), ("SMALL_BUCKET", small), ("BLOCK_NODES", 4)):
        monkeypatch.setattr(near_duplicates, name, value)
    rows = copies(size)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x"))
    found = near_duplicates.group(df, size=size).collect()
    assert sorted(((r["_row"]["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str) == plain_groups(rows, size)
    groups = {r["component_id"] for r in found if r["n_shingles"]}
    # Two unlike texts share the number 904, so one more group than numbers.
    assert sum(r["stays"] for r in found if r["n_shingles"]) == len(groups) + 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group(none).count() == 0
    assert phrase_index.find_passages(none, none.toDF("item_id", "text")).count() == 0
    assert license_index.scan(none).count() == 0


def test_components(spark):
    # A long chain, a star and a pair.
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(300, 299)]
    found = {r.node: r.component for r in near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(20)}, 299: 299, 300: 299}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_passages(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([10, 15, 30])))) for i in range(12)] + [(50, "Short item"), (51, None), (None, "no id here"), (52, "w1")]
    rows = []
    for i in range(120):
        text = words(rng.randrange(80))
        if i % 3 == 0:
            passage = items[rng.randrange(12)][1].split()
            text[5:5] = passage[rng.randrange(3) : rng.choice([None, -1, 9])]
        rows.append((i, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "a SHORT, item?"), (502, "a SHORT, item?")]
    runs = [(i, w[k : k + 10]) for i, t in items if i is not None for w in [WORD.findall((t or "").lower())] for k in range(max(len(w) - 9, min(len(w), 1)))]

    def plain(text: str | None) -> tuple:
        w = WORD.findall((text or "").lower())
        found = [(i, k, len(run)) for i, run in runs for k in range(len(w)) if w[k : k + len(run)] == run]
        return len(w), len({j for _, k, n in found for j in range(k, k + n)}), sorted({i for i, _, _ in found})

    docs, benchmark = (spark.createDataFrame(x, f"{c} long, text string") for x, c in ((rows, "doc_id"), (items, "item_id")))
    index = stored(phrase_index.build_index(docs), "test-index")
    for block in (1 << 21, 20):
        monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
        for result in (phrase_index.find_passages(docs, benchmark), phrase_index.search_index(index, benchmark)):
            found = result.collect()
            covered = lambda spans: sum(spans[1::2]) - sum(spans[::2])
            got = sorted((r["_row"]["doc_id"], r["n_words"], covered(r["spans"]), r["items"]) for r in found)
            assert got == sorted((i, *plain(t)) for i, t in rows)
            assert all(set(r["items"]) - {50, 52} <= set(r["near_items"]) for r in found)


def test_a_stored_index_is_read_a_few_segments_at_a_time(spark, tmp_path):
    """However many texts a file indexes, a task holds only some of its segments."""
    text = "word " * 420_000 + "rare end"
    docs = spark.range(0, 20, 1, 1).selectExpr("id AS doc_id").withColumn("text", F.lit(text))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "rare end")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = phrase_index.find_benchmark_passages(spark, str(tmp_path))
    assert found.agg(F.sum("n_hit")).first()[0] == 20 * 2
    groups = [
        file.row_group(i).num_rows
        for path in found.inputFiles() if "passage-index" in path
        for file in [pq.ParquetFile(path.removeprefix("file:")).metadata] for i in range(file.num_row_groups)
    ]
    assert sum(groups) == 20 and max(groups) <= phrase_index.GROUP_SEGMENTS


def test_a_changed_word_is_a_near_match(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, "x " + passage.replace("gamma", "other") + " y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, passage)], "item_id long, text string")
    (row,) = phrase_index.find_passages(docs, benchmark).collect()
    assert row["items"] == [] and row["near_items"] == [9]


def test_licences(spark):
    rows = [
        (1, "x y\nReleased under the MIT License."), (2, "The Apache-License and mit LICENSE, mit license"), (3, None), (4, "no licence"), (4, "no licence"),
        (5, "This work is licensed under the GNU General Public License, version 3."), (6, "Licensed under CC BY-NC 4.0."), (7, "license mit"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["_row"]["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["found_labels"]) for r in license_index.scan(df).collect())
    assert found == [
        (1, 7, 1, 5, 5, ["mit"], ["mit"]), (2, 8, 3, 1, 6, ["apache", "mit"], ["apache", "mit"]), (3, 0, 0, None, None, [], []),
        (4, 2, 0, None, None, [], []), (4, 2, 0, None, None, [], []), (5, 12, 1, 7, 7, ["gpl"], ["gpl"]), (6, 7, 0, None, None, [], ["cc-by-nc"]),
        (7, 2, 0, None, None, [], []),
    ]


def test_every_notice_of_a_text_is_found(spark):
    # Made-up texts: one lists five notices, the other has a notice amid rarer licence words.
    notices = [notice for label, notice, _ in license_index.NOTICES if label in ("bsd", "mpl", "lgpl", "cc-by", "cc-by-nc")]
    prose = "The mozilla logo needs attribution. Redistribution of binary files is free. "
    rows = [(1, ". ".join(notices)), (2, prose + "This part is licensed under the GNU Lesser General Public License. " + prose)]
    rows += [(i, "Licensed under the GNU Lesser General Public License.") for i in range(3, 20)]
    found = {r["_row"]["doc_id"]: r for r in license_index.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].found_labels == ["bsd", "cc-by", "cc-by-nc", "gpl", "lgpl", "mpl"]
    assert found[2].found_labels == ["gpl", "lgpl"] and found[2].score == pytest.approx(1)


def test_edited_benchmark_passages_leave_the_corpus(spark, tmp_path):
    passage = [f"w{i}" for i in range(40)]
    edited = ["changed" if i % 9 == 8 else word for i, word in enumerate(passage)]
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, " ".join(passage)), (2, "so " + " ".join(edited)), (3, " ".join(reversed(passage))), (4, "another text"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()) == [3, 4, 5]
