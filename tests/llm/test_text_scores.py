"""Language model, quality classifier and line rules: exact parts by brute force, learnt parts on held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from gymcast.llm import language_model, line_rules, quality_model

LANGUAGES = {"a": "the of and to in is that it was for".split(), "b": "der die und das ist von mit den im zu".split()}


def made_up_text(rng: random.Random) -> str:
    words = LANGUAGES[rng.choice("ab")]
    return " ".join(rng.choice(words) + (str(rng.randrange(40)) if rng.random() < 0.3 else "") for _ in range(rng.randrange(5, 60)))


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng), "x") for i in range(600)] + [(7, None, None), (7, "", "y"), (None, "the " * 3000 + "end", "z"), (8, "NEVER seen", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    train = df.where("doc_id < 500")
    return rows, language_model.score(df, language_model.fit(train, head=40, own=20, endings=5)).collect()


def test_base_score_and_known_words(scored):
    rows, found = scored
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    counts = Counter(w for i, text, _ in rows if i is not None and i < 500 for w in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))) for _, t, _ in rows)
    got = sorted((r.n_tokens, r.n_known, r.base_score) for r in found)
    assert [x[:2] for x in got] == [x[:2] for x in want]
    assert np.allclose([x[2] for x in got], [x[2] for x in want])


def test_model_beats_unigrams_on_unseen_texts(scored):
    unseen = [r for r in scored[1] if r.doc_id is not None and 500 <= r.doc_id]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_probabilities_sum_to_one(spark):
    df = spark.createDataFrame([(i, made_up_text(random.Random(i))) for i in range(50)], "doc_id long, text string")
    model = language_model.fit(df, head=40, own=12, endings=5)
    assert np.allclose((10.0 ** model.table).sum(1), 1)
    # Each class's words, and one unseen word in classes of several, share the class's probability.
    counts = {r.word: r.n for r in model.counts.collect()}
    keys = np.array(sorted(counts), dtype=np.int64).view(np.uint64)
    own = {int(k) for k, c in zip(model.head, model.head_class) if c >= 0}
    shared = sum(counts[int(np.int64(np.uint64(k).astype(np.int64)))] + 1 for k in keys if int(k) not in own)
    assert shared + (len(model.class_mass) - len(own)) == pytest.approx((10.0 ** model.class_mass[len(own):]).sum())


def test_classes_grow_with_the_corpus():
    assert [language_model.class_count(n, 1448) for n in (0, 10**6, 10**7, 10**12)] == [1024, 1024, 1293, 1448]


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    (row,) = language_model.score(spark.createDataFrame([(1, "a")], "doc_id long, text string"), language_model.fit(none)).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0.0)
    assert language_model.score(none, language_model.fit(none)).count() == 0


def test_classifier_learns_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.train(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95


def test_classifier_on_texts(spark):
    rng = random.Random(9)
    good = [(i, made_up_text(rng) + ".", 1) for i in range(200)]
    bad = [(1000 + i, " ".join(w + "###" for w in made_up_text(rng).split()), 0) for i in range(200)]
    df = spark.createDataFrame(good + bad + [(5000, None, None), (5001, "", 1)], "doc_id long, text string, quality int")
    featured = quality_model.with_features(df)
    model = quality_model.fit(featured.where("_row.doc_id % 2 = 0").select("_features", "_row.quality"), "quality")
    found = {r.doc_id: r.score for r in quality_model.predict(featured, model).collect()}
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == bool(q) for i, _, q in good + bad if i % 2)


def test_a_score_column_in_the_input_is_replaced(spark):
    df = spark.createDataFrame([(1, "some text", "old"), (1, None, None)], "doc_id long, text string, Score string")
    model = quality_model.train(np.zeros((0, len(quality_model.FEATURES))), np.zeros(0))
    found = quality_model.predict(quality_model.with_features(df), model)
    assert found.columns == ["doc_id", "score"] and [r.score for r in found.collect()] == [0.5, 0.5]


def test_classifier_without_labels():
    assert quality_model.train(np.zeros((0, 3)), np.zeros(0)).predict(np.ones((2, 3))).tolist() == [0.5, 0.5]


def test_line_rules(spark):
    prose = " ".join(f"word{i}" for i in range(30)) + "."
    rows = [
        (1, prose), (2, f"{prose}\nHome | News | Contact\nAll rights reserved."), (3, f"{prose}\n" + "a### b### c### " * 20), (4, "too short"),
        (5, None), (6, f"{prose}\n{prose}"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS kept")
    found = {r["_row"]["doc_id"]: r for r in line_rules.clean_lines(df).collect()}
    assert {i: r.kept for i, r in found.items()} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
    assert found[1].clean_text == found[2].clean_text == prose
    assert found[5].clean_text is None and found[2].n_failed_lines == 2


def test_boilerplate_phrases_are_whole_words_and_most_of_a_line(spark):
    clean = [
        "Farmers spread more manure in spring, when the soil is dry and warm.", "Good design in small rooms needs light, a plan and some patience.",
        "They blog in the evening, after work, about trains and old bridges.", "You can read more about the bridge in the town's old library.",
    ]
    furniture = ["Sign in / sign up", "Read more", "(Log in)", "Copyright 2020 Some Site. All rights reserved.", "PRIVACY POLICY | Terms of use"]
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [*enumerate(clean), (10, "\n".join([prose, *furniture])), (11, "Read more")]
    found = {r["_row"]["doc_id"]: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert [(found[i].kept, found[i].clean_text) for i in range(4)] == [(True, text) for text in clean]
    assert found[10].clean_text == prose and found[10].n_failed_lines == 5
    assert found[11].n_failed_lines == 1
