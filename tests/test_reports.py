"""Best lineups, schedule pages, unlinked names and error reports against plain recomputations."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest

from gymcast.functions.ranking import sums_before
from gymcast.operators import models, pricing
from gymcast.plans import jobs
from gymcast.sources import pages


def test_weekly_lineups_never_beat_the_best(spark, small_root, tmp_path):
    rows = jobs.optimal_lineups(spark, small_root, str(tmp_path)).collect()
    assert rows and all(r.gap is None or r.gap >= 0 for r in rows) and any(r.gap is not None for r in rows)
    assert {r.event for r in spark.read.parquet(str(tmp_path / "starters")).select("event").distinct().collect()} == {"VT", "UB", "BB", "FX", "AA"}


def test_schedule_lines_of_the_last_readable_page(spark, tmp_path):
    link = '<a class="schedule-link{}" href="#">{}</a>'
    shown = link.format("", "  A &amp; B, C @ D 196.2500 &nbsp;") + link.format(" done", "&nbsp;") + '<a class="team-link">A</a>' + link.format(" done", "<b>E</b>, F")
    saved = [
        (1, "L", 1, "2026-01-01", link.format("", "old")), (2, "L", 1, "2026-01-02", "before"), (3, "L", 1, "2026-01-02", shown), (3, "L", 1, "2026-01-02", shown),
        (4, "L", 1, "2026-01-03", None), (5, "L", 1, "2026-01-03", ""), (6, "L", 2, "2026-01-01", "<p>No meets</p>"), (7, "M", 1, "2026-01-01", None),
        (8, "M", 2, "2026-01-01", link.format("-old", "no") + link.format("", "G") + link.format("", "G")),
    ]
    rows = spark.createDataFrame(saved, "page_id long, league string, week int, saved_at string, html string")
    rows.write.parquet(str(tmp_path / "schedule_pages.parquet"))
    got = sorted(tuple(r) for r in jobs.collect_schedule(spark, str(tmp_path), str(tmp_path / "out")).collect())
    assert got == [("L", 1, 1, "A & B, C @ D 196.2500"), ("L", 1, 2, "E, F"), ("M", 2, 1, "G"), ("M", 2, 2, "G")]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "unreadable_weeks")).collect()] == [("M", 1)]
    assert spark.read.parquet(str(tmp_path / "out" / "schedule_lines.parquet")).columns == ["league", "week", "matchup"]
    assert pages.schedule_lines(rows.limit(0)).count() == 0


def test_unlinked_names_and_their_likely_athletes(spark):
    # Made-up names: an accent, a namesake, another league, and one without any candidate.
    roster = [("L", 1, "Søren Vale", "T"), ("L", 1, "søren vale ", "T"), ("L", 2, "Ann Lee", "T"), ("L", 3, "ANN LEE", "T"), ("M", 4, "Bo Ek", "T"), ("L", 5, None, "T")]
    linked = [("L", "Soren Vale", None)] * 2 + [("L", "ann lee", None), ("L", "Bo Ek", None), ("M", "Bo Ek", 4)]
    got = pricing.unlinked_athletes(
        spark.createDataFrame(linked, "league string, name string, athlete_id long"),
        spark.createDataFrame(roster, "league string, athlete_id long, name string, team string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("L", "Bo Ek", 1, 0, None, None), ("L", "Soren Vale", 2, 1, 1, "Søren Vale"), ("L", "ann lee", 1, 2, None, None),
    ]


def test_errors_count_only_scores_that_both_models_predict(spark):
    schema = "athlete_id long, event string, week int, actual double, pred double"
    linear = spark.createDataFrame([(1, "VT", 4, 9.0, 9.5), (1, "VT", 4, 9.0, 9.5), (2, "VT", 5, 9.0, 9.1), (3, "VT", 5, 9.0, 0.0)], schema)
    mixed = spark.createDataFrame([(1, "VT", 4, 9.0, 8.0), (2, "VT", 5, 9.0, 9.0), (3, "VT", 5, 9.0, None), (4, "VT", 6, 9.0, 9.0)], schema)
    got = {(r.model, r.period): (r.n, round(r.mae, 9), round(r.mse, 9), round(r.rmse, 9)) for r in models.error_metrics(linear, mixed).collect()}
    assert got == {
        ("linear", "4"): (2, 0.5, 0.25, 0.5), ("linear", "5"): (1, 0.1, 0.01, 0.1), ("linear", "all"): (3, round(1.1 / 3, 9), 0.17, round(0.17**0.5, 9)),
        ("mixed", "4"): (1, 1.0, 1.0, 1.0), ("mixed", "5"): (1, 0.0, 0.0, 0.0), ("mixed", "all"): (2, 0.5, 0.5, round(0.5**0.5, 9)),
    }


def test_roc_auc_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, 0.0, 0.1, 0.25, 0.5, 0.9]), rng.random() < 0.4) for g in ("a", "b", None) for _ in range(200)] + [("c", 1.0, True), ("a", 2.0, None)]
    got = {r.g: r.auc for r in models.roc_auc(spark.createDataFrame(rows, "g string, score double, won boolean"), "score", "won", ("g",)).collect()}
    for group in ("a", "b", None):
        won, lost = ([s for g, s, w in rows if g == group and w is outcome and s is not None] for outcome in (True, False))
        pairs = [(x > y) + (x == y) / 2 for x in won for y in lost]
        assert got[group] == pytest.approx(sum(pairs) / len(pairs))
    assert got["c"] is None and len(got) == 4


def test_sums_before_cross_partitions(spark):
    rows = [(k % 2, i, i % 7) for k in range(2) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, i int, v long").repartition(7)
    got = {(r.k, r.i): r.before_v for r in sums_before(df, ["k"], "i", ["v"]).collect()}
    assert got == {(k, i): sum(j % 7 for j in range(i)) for k, i, _ in rows}
