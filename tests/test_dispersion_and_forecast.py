"""Dispersion statistics, double-header gains and composite forecasts on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gymcast.operators import features, lineups, models, participation, past_weeks, uncertainty


def _clean(spark, rows):
    return spark.createDataFrame(rows, "athlete_id long, event string, week int, score_adj double")


def test_robust_variance_examples(spark):
    rows = [(1, "VT", w, s) for w, s in zip((1, 2, 3, 4), (9.8, 9.85, 9.9, 9.0))]
    rows += [(2, "UB", w, 9.7) for w in (1, 2, 3)] + [(3, "BB", w, 9.7) for w in (1, 2)]
    got = {r.athlete_id: r for r in uncertainty.robust_variance(_clean(spark, rows)).collect()}
    assert got[1].variance == pytest.approx((0.05 / 0.6745) ** 2, rel=1e-9)
    assert got[1].variance == pytest.approx(0.005495, abs=1e-6)
    assert got[2].variance == pytest.approx(0.0001)
    assert 3 not in got
    early = {r.athlete_id for r in uncertainty.robust_variance(_clean(spark, rows), target_week=4).collect()}
    assert early == {1, 2}


def test_model_variance_and_shapes(spark):
    clean = _clean(spark, [(1, "VT", 1, 9.8), (1, "VT", 2, 9.9), (2, "AA", 1, 39.0)])
    curve = spark.createDataFrame([("VT", 0.5), ("AA", 2.9)], "event string, coef double")
    mv = {r.event: r for r in uncertainty.model_variance(clean, curve).collect()}
    assert mv["VT"].variance == pytest.approx(0.01125)
    assert mv["AA"].variance == pytest.approx(2.9)
    shapes = {r.event: r for r in uncertainty.beta_parameters(uncertainty.model_variance(clean, curve)).collect()}
    assert shapes["VT"].a == pytest.approx(128.378333, abs=1e-6) and shapes["VT"].b == pytest.approx(1.955)


def _boosted(spark, week, best, variance=None):
    boosted = spark.createDataFrame(
        [("L", week, 1, "VT", "T", 9.85, 0.9, 1000.0, 0.0, True)],
        "league string, week int, athlete_id long, event string, team string, pred_score double, "
        "pred_prob double, price double, home_boost double, _double boolean",
    )
    curve = spark.createDataFrame([("VT", 0.5)], "event string, coef double")
    series = spark.createDataFrame(
        [(week, 1, "VT", variance, best)], "target_week int, athlete_id long, event string, variance double, prior_high double"
    )
    return lineups.double_header_boost(boosted, curve, series).first().double_header_boost


def test_double_header_gain_caps_and_late_season(spark):
    assert _boosted(spark, 5, None) == pytest.approx(0.056386, abs=1e-6)
    assert _boosted(spark, 5, 9.875) == pytest.approx(0.025)
    assert _boosted(spark, 5, 9.8) == pytest.approx(0.0)
    # From week 7 a personal variance is required; without one there is no gain.
    assert _boosted(spark, 7, 10.0) == 0.0
    assert _boosted(spark, 7, None, variance=0.01125) == pytest.approx(0.056386, abs=1e-6)


def test_composite_forecast_sums_event_predictions(spark):
    serving = spark.createDataFrame(
        [(1, "VT", 9.0, 9.8, 9.8, 9.8), (1, "FX", 9.0, 9.9, 9.9, 9.9)],
        "athlete_id long, event string, prior_high double, prior_mean double, lag_1 double, lag_2 double",
    )
    coefs = {t: 0.0 for t in models.SCORE_TERMS} | {"intercept": 0.0, "prior_mean": 1.0}
    out = {r.event: r.pred_score for r in models.forecast_scores(serving, coefs, 5).collect()}
    assert out["VT"] == pytest.approx(9.8) and out["FX"] == pytest.approx(9.9)
    assert out["AA"] == pytest.approx(19.7)


def test_residual_reports(spark):
    preds = spark.createDataFrame(
        [(1, "VT", 3, 9.6, 9.55), (1, "VT", 4, 9.9, 9.525), (1, "VT", 5, 9.0, 9.98), (1, "VT", 6, 9.7, 9.7)],
        "athlete_id long, event string, week int, actual double, pred double",
    )
    buckets = {r.midpoint: r for r in models.residual_by_bucket(preds).collect()}
    assert len(buckets) == 9
    assert buckets[9.55].n == 2 and buckets[9.55].mean_residual == pytest.approx((0.05 + 0.375) / 2)
    assert buckets[9.7].n == 1 and buckets[9.95].n == 0 and buckets[9.95].mean_residual is None
    hist = models.residual_histogram(preds).orderBy("bin").collect()
    assert len(hist) == 30 and sum(r.n for r in hist) == 4
    assert hist[-1].n >= 1 and hist[0].n >= 1


def test_roster_join_and_random_split(spark):
    from gymcast.operators.cleaning import attach_roster
    from gymcast.operators.features import random_split

    facts = spark.createDataFrame([(1, "VT", 9.5), (2, "UB", 9.6)], "athlete_id long, event string, score_adj double")
    roster = spark.createDataFrame([(1, "Ada", "Alder"), (1, "Ada", "Birch")], "athlete_id long, name string, team string")
    assert attach_roster(facts, roster).count() == 3
    assert attach_roster(facts, roster, "inner").count() == 2
    rows = spark.range(2000).select(
        F.col("id").alias("athlete_id"), F.lit("VT").alias("event"), F.lit(3).alias("week"),
        F.col("id").cast("string").alias("meet_id"), F.lit(9.5).alias("score_adj"),
    )
    a = random_split(rows, 7).toPandas().sort_values("athlete_id").reset_index(drop=True)
    b = random_split(rows, 7).toPandas().sort_values("athlete_id").reset_index(drop=True)
    assert a.equals(b)
    assert 0.75 < (a["split"] == "train").mean() < 0.85


def test_features_of_the_next_week_use_earlier_scores_only(spark):
    """Ties within a series, a series with one earlier score, and scores of the target week itself."""
    rows = [(1, "VT", 1, "2025-01-03", "m1", 9.5), (1, "VT", 2, "2025-01-10", "m2", 9.7), (1, "VT", 2, "2025-01-10", "m2", 9.7),
            (1, "VT", 3, "2025-01-17", "m3", 9.9), (2, "VT", 1, "2025-01-03", "m1", 9.1), (2, "VT", 3, "2025-01-17", "m3", 9.2)]
    clean = spark.createDataFrame(rows, "athlete_id long, event string, week int, meet_day string, meet_id string, score_adj double")
    got = features.next_week_features(clean, 3).collect()
    assert [tuple(r)[:5] for r in got] == [(1, "VT", 3, 9.7, 9.5)]
    assert got[0].prior_mean == pytest.approx(28.9 / 3) and (got[0].lag_1, got[0].lag_2) == (9.7, 9.7)
    assert {r.athlete_id: r.lag_2 for r in features.next_week_features(clean).collect()} == {1: 9.7, 2: 9.1}


def test_participation_before_each_target_week(spark):
    """Each week reads what came before it; athletes first seen later have no rows yet."""
    clean = spark.createDataFrame([(1, "VT", 1), (1, "VT", 1), (1, "VT", 2), (1, "UB", 1), (2, "VT", 3)], "athlete_id long, event string, week int")
    targets = spark.createDataFrame([(1,), (3,), (4,)], "target_week int")
    rows = participation.next_participation_features_for(clean, targets).collect()
    got = {(r.target_week, r.athlete_id, r.event): (r.prior_rate, r.competed_last) for r in rows}
    assert len(rows) == len(got) == 15 and {k[:2] for k in got} == {(3, 1), (4, 1), (4, 2)}
    assert got[3, 1, "VT"] == (1.0, 1) and got[3, 1, "UB"] == (0.5, 0) and got[3, 1, "AA"] == (0.0, 0)
    assert got[4, 1, "VT"] == (pytest.approx(2 / 3), 0) and got[4, 2, "VT"] == (pytest.approx(1 / 3), 1)


def test_no_target_weeks_give_an_empty_table_that_can_be_written(spark, tmp_path):
    clean = spark.createDataFrame(
        [(1, "VT", 1, "2025-01-03", "m1", 9.5)], "athlete_id long, event string, week int, meet_day string, meet_id string, score_adj double"
    )
    path = str(tmp_path / "series")
    past_weeks.series_before(clean, []).write.parquet(path)
    assert spark.read.parquet(path).count() == 0


def test_robust_variance_groups_the_scores_once(spark):
    clean = spark.createDataFrame(
        [(1, "VT", 1, s) for s in (9.8, 9.85, 9.9, 9.0)] + [(2, "VT", 1, s) for s in (9.5, 9.5, 9.5)] + [(3, "VT", 1, 9.0), (3, "VT", 2, 9.1)],
        "athlete_id long, event string, week int, score_adj double",
    )
    found = uncertainty.robust_variance(clean)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.athlete_id: (r.n, round(r.variance, 6)) for r in found.collect()} == {1: (4, 0.005495), 2: (3, 0.0001)}
