"""Jobs on the smallest tables checked against plain pandas/NumPy recomputations of their outputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gymcast.operators import models
from gymcast.plans import forecast, lineups, scores
from gymcast.plans import models as model_jobs


def test_model_store_round_trip(spark, small_root):
    stored = forecast.model_store(spark, small_root, 10).toPandas()
    direct_scores = model_jobs.forecast_scores(spark, small_root, 10).toPandas()
    direct_probs = model_jobs.forecast_participation(spark, small_root, 10).toPandas()
    merged = stored.merge(direct_scores, on=["athlete_id", "event", "week"], suffixes=("", "_direct"))
    assert len(merged) == len(direct_scores)
    assert np.allclose(merged["pred_score"], merged["pred_score_direct"], atol=1e-12)
    merged = stored.merge(direct_probs, on=["athlete_id", "event", "week"], suffixes=("", "_direct"))
    assert len(merged) == len(direct_probs)
    assert np.allclose(merged["pred_prob"], merged["pred_prob_direct"], atol=1e-12)


def test_kfold_rmse_matches_numpy(spark, small_root):
    feats = model_jobs.feature_rows(spark, small_root)
    got = models.kfold_linear(feats).toPandas().set_index("fold")
    rows = feats.filter(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull())
    fold = F.pmod(F.xxhash64(F.lit(1001), "athlete_id", "event", "meet_id", "week", "score_adj"), F.lit(5))
    pdf = rows.withColumn("fold", fold.cast("int")).toPandas()
    terms = list(models.TREE_FEATURES)
    for f, r in got.iterrows():
        train, test = pdf[pdf.fold != f], pdf[pdf.fold == f]
        x = train[terms].to_numpy(dtype=float)
        xm, ym = x.mean(axis=0), train["score_adj"].mean()
        beta = np.linalg.lstsq(x - xm, train["score_adj"] - ym, rcond=None)[0]
        pred = ym + (test[terms].to_numpy(dtype=float) - xm) @ beta
        rmse = float(np.sqrt(((test["score_adj"] - pred) ** 2).mean()))
        assert r["rmse"] == pytest.approx(rmse, rel=1e-6)
    assert got["mean_rmse"].iloc[0] == pytest.approx(got["rmse"].mean())


def test_lineup_totals_and_actuals_match_pandas(spark, small_root):
    chosen = lineups.select_lineups(spark, small_root).toPandas()
    totals = lineups.lineup_totals(spark, small_root).toPandas().set_index("scenario_id")
    for sid, g in chosen.groupby("scenario_id"):
        projected = sum(e["adjusted_score"].nlargest(5).sum() for _, e in g.groupby("event"))
        assert totals.loc[sid, "total_cost"] == pytest.approx(g["price"].sum())
        assert totals.loc[sid, "projected"] == pytest.approx(projected)
        assert totals.loc[sid, "members"] == len(g)
    actuals = lineups.lineup_actuals(spark, small_root).toPandas()
    clean = scores.clean_rows(spark, small_root).filter(F.col("score_adj").isNotNull()).toPandas()
    weeks = spark.read.parquet(f"{small_root}/lineup_scenarios.parquet").select("scenario_id", "week").toPandas()
    best = clean.groupby(["athlete_id", "event", "week"])["score_adj"].max().rename("want").reset_index()
    want = chosen.merge(weeks, on="scenario_id").merge(best, on=["athlete_id", "event", "week"])
    got = want.merge(actuals, on=["scenario_id", "event", "athlete_id"])
    assert len(got) == len(actuals) == len(want)
    assert np.allclose(got["actual"], got["want"])


def test_collapse_candidates_matches_pandas(spark, small_root):
    rows = forecast.forecast_week(spark, small_root, 10).toPandas()
    got = forecast.collapse_candidates(spark, small_root, 10).toPandas().set_index(["athlete_id", "event"])
    assert len(got) == rows.groupby(["athlete_id", "event"]).ngroups
    for key, g in rows.groupby(["athlete_id", "event"]):
        first = g.sort_values(["price", "name", "team"]).iloc[0]
        row = got.loc[key]
        assert row["pred_score"] == pytest.approx(g["pred_score"].mean())
        assert row["pred_prob"] == pytest.approx(g["pred_prob"].mean())
        assert (row["price"], row["name"], row["team"]) == (first["price"], first["name"], first["team"])


def test_compare_models_aligns_both_predictions(spark, small_root):
    out = forecast.compare_models(spark, small_root, 8).toPandas()
    mixed_rows = forecast.predict_mixed(spark, small_root, 8).toPandas()
    mixed_mean = mixed_rows.groupby(["athlete_id", "week", "event"])["pred"].mean().rename("m").reset_index()
    both = out.merge(mixed_mean, on=["athlete_id", "week", "event"])
    assert len(both) == len(out) > 0
    assert np.allclose(both["mixed_pred"], both["m"])
    assert np.allclose(both["actual"] - both["linear_pred"], both["linear_residual"])
