"""Streaming ingestion, the merge laws, participation rates and venue factors."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gymcast.operators import models, participation
from gymcast.plans import scores
from gymcast.sources.collections import latest_per_key, merge_into_store, read_store
from gymcast.sources.tables import meet_scores
from gymcast.streaming.collections import ingest_available


def test_stream_in_batches_equals_upsert_and_restart_adds_nothing(spark, small_root):
    raw = meet_scores(spark, small_root)
    folder = tempfile.mkdtemp(prefix="gymcast-stream-")
    source = os.path.join(folder, "in")
    # Four files in an order that puts later collections first, so batches arrive out of order.
    parts = raw.withColumn("_b", F.pmod(F.hash("athlete_id", "meet_date", "collected_at"), F.lit(4)))
    for b in (3, 1, 0, 2):
        parts.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(source)
    store, checkpoint = os.path.join(folder, "store"), os.path.join(folder, "checkpoint")
    got = ingest_available(spark, source, store, checkpoint, files_per_batch=1)
    want = latest_per_key(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before = sorted(os.listdir(store))
    again = ingest_available(spark, source, store, checkpoint, files_per_batch=1)
    assert sorted(os.listdir(store)) == before
    assert again.exceptAll(want).count() == 0


def test_merge_twice_changes_nothing(spark, small_root):
    raw = meet_scores(spark, small_root)
    store = os.path.join(tempfile.mkdtemp(prefix="gymcast-store-"), "s")
    first = merge_into_store(spark, store, raw)
    assert first["inserted"] == latest_per_key(raw).count()
    second = merge_into_store(spark, store, raw)
    assert second["inserted"] == 0 and second["replaced"] == 0
    assert read_store(spark, store).exceptAll(latest_per_key(raw)).count() == 0


def _clean(spark, rows):
    return spark.createDataFrame(
        [(a, e, w, "T", "L", s) for a, e, w, s in rows],
        "athlete_id long, event string, week int, team string, league string, score_adj double",
    )


def test_participation_rates(spark):
    # One athlete competing on VT in weeks 1, 2 and 4; a team mate keeps week 3 active too.
    rows = [(1, "VT", w, 9.5) for w in (1, 2, 4)] + [(2, "VT", 3, 9.5), (1, "VT", 5, 9.5)]
    clean = _clean(spark, rows)
    panel = participation.participation_panel(participation.dense_week_grid(clean))
    wk5 = panel.filter((F.col("athlete_id") == 1) & (F.col("event") == "VT") & (F.col("week") == 5)).first()
    assert (wk5.prior_weeks, wk5.prior_team_weeks, wk5.competed_last) == (3, 4, 1)
    assert wk5.prior_rate == pytest.approx(0.75)
    solo = _clean(spark, [(1, "VT", w, 9.5) for w in (1, 2, 4, 5)])
    solo_panel = participation.participation_panel(participation.dense_week_grid(solo))
    assert solo_panel.filter("athlete_id = 1 AND event = 'VT' AND week = 5").first().prior_rate == pytest.approx(1.0)
    serving = participation.next_participation_features(solo, 5).filter("event = 'VT'").first()
    assert serving.prior_rate == pytest.approx(0.75) and serving.competed_last == 1


def _above_the_weeks(df):
    """The plan's steps after the rows are spread over the weeks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "explode(sequence(" in plan
    return plan[: plan.index("explode(sequence(")]


def test_grid_and_panel_are_not_shuffled_or_sorted(spark):
    clean = _clean(spark, [(1, "VT", w, 9.5) for w in (0, 1, 2, 4)] + [(2, "AA", 3, 38.0)])
    for cells in (participation.dense_week_grid(clean), participation.attendance_panel(participation.attendance(clean))):
        assert not any(step in _above_the_weeks(cells) for step in ("Exchange", "Sort", "Window"))
        assert cells.count() == 2 * 5 * 4


def test_panel_of_a_stored_grid(spark):
    clean = _clean(spark, [(1, "VT", w, 9.5) for w in (0, 1, 2, 4)] + [(2, "AA", 3, 38.0)])
    panel = participation.attendance_panel(participation.attendance(clean))
    again = participation.participation_panel(participation.dense_week_grid(clean))
    assert panel.exceptAll(again).count() == 0 and again.exceptAll(panel).count() == 0


def test_merge_leaves_earlier_batches_as_they_are(spark, small_root):
    raw = meet_scores(spark, small_root)
    store = os.path.join(tempfile.mkdtemp(prefix="gymcast-store-"), "s")
    merge_into_store(spark, store, raw, "first")
    written = sorted(os.listdir(os.path.join(store, "batch=first")))
    league = raw.select("league").first()[0]
    # A later collection of one league's rows with one score corrected.
    later = raw.filter(F.col("league") == league).orderBy("athlete_id", "meet_date", "opponent", "collected_at").limit(20).withColumn(
        "collected_at", F.col("collected_at") + F.expr("INTERVAL 1 DAY")
    ).withColumn("vt", F.coalesce(F.col("vt"), F.lit(0.0)) + 0.025)
    counts = merge_into_store(spark, store, later, "second")
    assert counts["replaced"] >= 1 and counts["inserted"] == 0
    # The same batch again, as after a stop, takes its own place and counts the same.
    assert merge_into_store(spark, store, later, "second") == counts
    assert sorted(os.listdir(os.path.join(store, "batch=first"))) == written
    assert sum(d.startswith("batch=") for d in os.listdir(store)) == 2
    want = latest_per_key(raw.unionByName(later))
    got = read_store(spark, store)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_a_store_can_start_from_the_table_of_another(spark, small_root):
    raw = meet_scores(spark, small_root)
    old, new = (os.path.join(tempfile.mkdtemp(prefix="gymcast-store-"), "s") for _ in range(2))
    merge_into_store(spark, old, raw.filter(F.col("collected_at") < "2026-02-15"))
    merge_into_store(spark, new, read_store(spark, old))
    merge_into_store(spark, new, raw.filter(F.col("collected_at") >= "2026-02-15"))
    merge_into_store(spark, new, raw.limit(5))
    after, want = read_store(spark, new), latest_per_key(raw)
    assert after.count() == want.count() and after.exceptAll(want).count() == 0


def test_streams_go_on_after_merges(spark, small_root):
    raw = meet_scores(spark, small_root)
    folder = tempfile.mkdtemp(prefix="gymcast-stream-")
    source, store, checkpoint = (os.path.join(folder, x) for x in ("in", "store", "checkpoint"))
    part = F.pmod(F.hash("athlete_id", "meet_date"), F.lit(5))
    add = lambda n: raw.filter(part == n).coalesce(1).write.mode("append").parquet(source)
    same = lambda got, n: got.exceptAll(latest_per_key(raw.filter(part < n))).isEmpty() and got.count() == latest_per_key(raw.filter(part < n)).count()
    add(0)
    assert same(ingest_available(spark, source, store, checkpoint), 1)
    add(1)
    assert same(ingest_available(spark, source, store, checkpoint), 2)
    merge_into_store(spark, store, raw.filter(part == 2))
    add(3)
    assert same(ingest_available(spark, source, store, checkpoint), 4)
    # A new checkpoint reads all files again, into the same store.
    add(4)
    assert same(ingest_available(spark, source, store, checkpoint + "-2"), 5)


def test_panel_counts_are_those_of_the_panel(spark, small_root):
    series = participation.attendance(scores.clean_rows(spark, small_root))
    panel, counts = participation.attendance_panel(series), participation.panel_counts(series)
    assert counts.count() < panel.count() / 10
    assert sorted(models.compressed_panel(panel)) == sorted(models.compressed_panel(counts))
