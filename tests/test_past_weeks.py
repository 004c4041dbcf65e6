"""Inputs and lineups of past weeks equal those of a season that had ended then."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from gymcast.config import APPARATUS
from gymcast.operators import features, lineups, models, participation, past_weeks, pricing, uncertainty
from gymcast.plans import jobs, scores
from gymcast.plans import models as model_jobs

WEEKS = [2, 5, 9, 17]


def _close(got, want, key):
    """The rows are the same by key, their numbers within rounding."""
    got, want = ({tuple(r[c] for c in key): r for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys() and got
    for k, row in want.items():
        for name, value in row.asDict().items():
            same = got[k][name] == value or (value is not None and math.isclose(got[k][name], value, rel_tol=1e-8, abs_tol=1e-8))
            assert same, (k, name, got[k][name], value)


@pytest.fixture(scope="module")
def season(spark, small_root):
    clean = scores.clean_rows(spark, small_root)
    return clean, past_weeks.series_before(clean, WEEKS).persist(), model_jobs.feature_rows(spark, small_root)


@pytest.mark.parametrize("week", WEEKS[1:])
def test_series_equal_those_of_the_season_so_far(season, week):
    clean, series, _ = season
    mine = series.filter(F.col("target_week") == week)
    key = ["athlete_id", "event"]
    columns = [*key, "prior_high", "prior_low", "prior_mean", "lag_1", "lag_2"]
    apparatus = F.col("event").isin(*APPARATUS)
    _close(mine.filter(apparatus & (F.col("n") >= 2)).select(*columns), features.next_week_features(clean, week).select(*columns), key)
    _close(mine.filter("variance IS NOT NULL").select(*key, "n", "variance"), uncertainty.robust_variance(clean, week), key)
    _close(mine.select(*key, F.col("prior_high").alias("best")), uncertainty.series_max(clean, week), key)
    curve = uncertainty.variance_curve(uncertainty.series_moments(clean.filter(F.col("week") < week)))
    _close(past_weeks.curves_before(mine, [week]).drop("week"), curve, ["event"])


def test_forecasts_equal_fits_of_the_season_so_far(season):
    clean, series, rows = season
    got = past_weeks.score_forecasts(rows, series, WEEKS).persist()
    chances = past_weeks.participation_forecasts(clean, past_weeks.attendance_before(clean, WEEKS), WEEKS).persist()
    # No series has two scores before week 2, so nothing can be learnt or forecast for it.
    assert {r.week for r in got.select("week").distinct().collect()} <= set(WEEKS)
    for week in WEEKS[1:]:
        coefs, _ = models.fit_score_model(rows, week)
        want = models.forecast_scores(features.next_week_features(clean, week), coefs, week)
        _close(got.filter(F.col("week") == week), want, ["athlete_id", "event"])
        past = clean.filter(F.col("week") < week)
        panel = participation.participation_panel(participation.dense_week_grid(past))
        coefs = models.coefficients_of(models.participation_model_table(panel))
        want = models.forecast_participation(participation.next_participation_features(clean, week), coefs, week)
        _close(chances.filter(F.col("week") == week), want, ["athlete_id", "event"])


def test_later_scores_change_only_what_was_achieved(spark, small_root, tmp_path):
    week = 8
    day = F.coalesce(F.try_to_date("meet_date", "yyyy-MM-dd"), F.try_to_date("meet_date", "MM/dd/yyyy"))
    later = F.coalesce(F.datediff(day, F.lit("2025-12-30").cast("date")) >= 7 * (week - 1), F.lit(False))
    for name in os.listdir(small_root):
        os.symlink(os.path.join(small_root, name), tmp_path / name) if name != "meet_scores.parquet" else None
    # Made-up later scores: halved, under other teams and names, and some athletes gone.
    rows = spark.read.parquet(os.path.join(small_root, "meet_scores.parquet")).filter(~later | (F.col("athlete_id") % 5 > 0))
    changed = {c: F.when(later, F.col(c) / 2).otherwise(F.col(c)) for c in ("vt", "ub", "bb", "fx", "aa")}
    changed |= {c: F.when(later, F.concat(F.lit("A "), F.col(c))).otherwise(F.col(c)) for c in ("team", "name")}
    rows.withColumns(changed).write.parquet(str(tmp_path / "meet_scores.parquet"))

    before, after = (jobs.strategy_backtest(spark, root, str(tmp_path / out)).toPandas() for root, out in ((small_root, "a"), (str(tmp_path), "b")))
    key = ["league", "budget", "min_prob", "slots", "bench_price"]
    both = before[before.week <= week].merge(after[after.week <= week], on=[*key, "week"], how="outer", suffixes=("", "_after"))
    for column in ("members", "total_cost", "projected"):
        assert (both[column].round(6) == both[f"{column}_after"].round(6)).all()
    earlier = both[both.week < week]
    assert len(earlier) and (earlier["actual"].round(6) == earlier["actual_after"].round(6)).all()
    assert (both[both.week == week]["actual"] > both[both.week == week]["actual_after"]).all()
    totals = spark.read.parquet(str(tmp_path / "a" / "season_totals")).toPandas().set_index(key)
    assert totals["actual"].round(6).to_dict() == before.groupby(key)["actual"].sum().round(6).to_dict()


def test_lineup_results_count_the_best_scores(spark):
    picked = spark.createDataFrame([(1, "VT", i, 9.0) for i in range(7)] + [(1, "UB", 1, 9.0), (2, "VT", 9, 9.0)], "scenario_id long, event string, athlete_id long, adjusted_score double")
    scenarios = spark.createDataFrame([(1, 5), (2, 5)], "scenario_id long, week int")
    rows = [(i, "VT", 5, 9.0 + i / 10) for i in range(6)] + [(0, "VT", 5, 9.9), (6, "VT", 4, 10.0), (6, "VT", 5, None), (1, "UB", 5, 8.0)]
    clean = spark.createDataFrame(rows, "athlete_id long, event string, week int, score_adj double")
    got = {r.scenario_id: (r.competed, round(r.actual, 6)) for r in lineups.lineup_results(picked, scenarios, clean).collect()}
    assert got == {1: (7, round(9.9 + 9.5 + 9.4 + 9.3 + 9.2 + 8.0, 6)), 2: (0, 0.0)}


def test_a_scenario_without_slots_has_no_starters(spark):
    pool = [(s, "VT", i, 1500.0, 9.0 + i / 10, 40000.0, s, 1500.0) for s in (0, 1) for i in range(3)]
    schema = "scenario_id long, event string, athlete_id long, price double, adjusted_score double, budget double, slots int, bench_price double"
    got = lineups.select_lineups(spark.createDataFrame(pool, schema)).collect()
    assert {(r.scenario_id, r.role) for r in got} == {(1, "starter"), (1, "bench")}


def test_only_plain_numbers_are_prices(spark):
    texts = ["$6,250", " 1500 ", ".5", "NaN", "Infinity", "12d", "1e3", "0x10", "", "-", None]
    page = (1, "L", "VT", [f"A{i}" for i in range(len(texts))], texts, ["x"] * len(texts))
    schema = "page_id long, league string, filter_event string, names array<string>, prices array<string>, bios array<string>"
    pages = spark.createDataFrame([page], schema)
    assert [r.price for r in pricing.build_price_list(pages).orderBy("position").collect()] == [6250.0, 1500.0, 0.5]
