"""Whole jobs on the smallest tables: laws of the lineups and the written outputs."""

from __future__ import annotations

import math
import os
import re
import tempfile

from pyspark.sql import functions as F

from gymcast.plans import jobs, lineups, models, pricing, scores


def test_lineup_budget_law(spark, small_root):
    out = lineups.select_lineups(spark, small_root)
    scen = spark.read.parquet(os.path.join(small_root, "lineup_scenarios.parquet")).select("scenario_id", "budget", "slots")
    starters = out.filter(F.col("role") == "starter").groupBy("scenario_id").agg(
        F.sum("price").alias("cost"), F.first("over_budget").alias("over")
    )
    bad = starters.join(scen, "scenario_id").filter((F.col("cost") > F.col("budget")) & ~F.col("over"))
    assert bad.count() == 0
    per_event = out.filter(F.col("role") == "starter").groupBy("scenario_id", "event").count().join(scen, "scenario_id")
    assert per_event.filter(F.col("count") > F.col("slots")).count() == 0
    bench = out.filter(F.col("role") == "bench").groupBy("scenario_id", "event").count()
    assert bench.filter(F.col("count") > 1).count() == 0


def test_weekly_job_writes_its_tables(spark, small_root):
    out = tempfile.mkdtemp(prefix="gymcast-weekly-")
    result = jobs.weekly_lineups(spark, small_root, out)
    assert result.count() > 0
    for table in ("clean/roster", "clean/scores_long", "clean/scores_adjusted", "clean/quarantine_dates",
                  "pricing/prices", "pricing/listing_audit", "pricing/price_coverage", "schedule/team_status",
                  "schedule/team_status_final", "board", "lineups", "clean/home_factors"):
        assert os.path.exists(os.path.join(out, table, "_SUCCESS")), table
    # Each scenario week's forecasts sit in their own partition; writing one week kept the others.
    weeks = {r.week for r in spark.read.parquet(os.path.join(small_root, "lineup_scenarios.parquet")).select("week").distinct().collect()}
    for table in ("forecasts", "score_predictions"):
        written = {r.week for r in spark.read.parquet(os.path.join(out, "forecast", table)).select("week").distinct().collect()}
        assert written == weeks, table
    board = spark.read.parquet(os.path.join(out, "board"))
    # The board is written before the probability gate, so it can hold rows below any gate.
    assert board.count() >= spark.read.parquet(os.path.join(out, "pool")).select("event", "athlete_id").distinct().count()


def test_season_training_writes_folds_and_models(spark, small_root):
    out = tempfile.mkdtemp(prefix="gymcast-training-")
    summary = jobs.season_training(spark, small_root, out).toPandas()
    assert set(summary["model"]) == {"score", "participation"}
    for table in ("score_fold_coefficients", "score_backtest_predictions", "score_backtest",
                  "participation_backtest", "models/score_model", "models/participation_model"):
        assert os.path.exists(os.path.join(out, table, "_SUCCESS")), table
    folds = spark.read.parquet(os.path.join(out, "score_fold_coefficients")).count()
    assert folds == (summary["model"] == "score").sum()


def test_collected_scores_are_of_priced_teams_and_can_be_cleaned(spark, small_root):
    out = tempfile.mkdtemp(prefix="gymcast-collected-")
    got = jobs.collect_scores(spark, small_root, out)
    key = ["league", "athlete_id", "team", "meet_date", "opponent"]
    assert 0 < got.count() == got.select(*key).distinct().count()
    bare = lambda team: re.sub(r"\([^)]*\)", "", team).strip()
    priced = {(r.league, bare(r.team)) for r in pricing.build_price_list(spark, small_root).select("league", "team").distinct().collect() if r.team}
    teams = {(r.league, r.team) for r in got.select("league", "team").distinct().collect()}
    skipped = {(r.league, r.team) for r in spark.read.parquet(os.path.join(out, "skipped_teams")).collect()}
    assert all((league, bare(team)) in priced for league, team in teams)
    assert not any((league, bare(team or "")) in priced for league, team in skipped)
    assert scores.season_week(spark, out).count() > 0


def test_next_season_ignores_earlier_factors(spark, small_root):
    out = tempfile.mkdtemp(prefix="gymcast-season-")
    got = {(r.part, r.term): r.value for r in jobs.next_season_setup(spark, small_root, out).collect()}
    venue = {term: value for (part, term), value in got.items() if part == "venue"}
    assert {part for part, _ in got} == {"venue", "score", "participation"}
    assert math.isclose(venue.pop("AA"), sum(venue.values()), abs_tol=1e-9)
    # A table folder with this season's scores and the new factors gives the same models.
    root = tempfile.mkdtemp(prefix="gymcast-tables-")
    spark.read.parquet(os.path.join(small_root, "meet_scores.parquet")).write.parquet(os.path.join(root, "meet_scores.parquet"))
    spark.read.parquet(os.path.join(out, "home_factors.parquet")).write.parquet(os.path.join(root, "home_factors.parquet"))
    for part, fit in (("score", models.fit_score_model), ("participation", models.fit_participation_model)):
        want = {r.term: r.coef for r in fit(spark, root).collect()}
        assert want.keys() == {term for p, term in got if p == part}
        assert all(math.isclose(got[part, term], value, rel_tol=1e-6, abs_tol=1e-6) for term, value in want.items())
