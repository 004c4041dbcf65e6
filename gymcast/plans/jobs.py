"""Jobs that write their tables: collection, cleaning, pricing, schedule, forecasts, training and lineups.

Each job takes a session, the input table folder and an output folder (on a shared file
system on a cluster) and writes Parquet tables there; re-running a job overwrites its own
outputs. Counts that a job reports come from small aggregates, never from collected rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.functions.text import without_brackets
from gymcast.operators import best_lineups, cleaning, features, lineups, models, participation, past_weeks
from gymcast.plans import forecast, scores
from gymcast.plans import models as model_jobs
from gymcast.plans import pricing as pricing_jobs
from gymcast.session import shared_dir
from gymcast.sources import pages, tables


def _write(df: DataFrame, path: str, partition: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition:
        # One task writes a partition value's rows unless they are many; then Spark splits them.
        writer = df.hint("rebalance", F.col(partition)).write.mode("overwrite").partitionBy(partition)
    writer.parquet(path)


def collect_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn saved result pages of priced teams into the score table that weekly cleaning reads.

    Writes the score table, the rows set aside because the page shows no whole athlete id, and the
    teams skipped because no price list names them (with their number of rows). Brackets in team
    names are ignored. The result depends neither on the order of pages nor on repeated ones.
    """
    out = out or f"{shared_dir(spark)}/collected/{uuid.uuid4().hex[:12]}"
    saved = spark.read.parquet(tables.table_path(root, "result_pages"))
    _write(pages.result_rows(saved, "page_id", "league", "saved_at"), f"{out}/result_rows")
    rows = spark.read.parquet(f"{out}/result_rows")
    _write(rows.where(F.col("athlete_id").try_cast("bigint").isNull()), f"{out}/unidentified_rows")
    keyed = rows.withColumn("_team", without_brackets("team"))
    prices = pricing_jobs.build_price_list(spark, root)
    priced = prices.select("league", without_brackets("team").alias("_team")).distinct()
    skipped = keyed.join(priced, ["league", "_team"], "left_anti").groupBy("league", "team")
    _write(skipped.agg(F.count("*").alias("rows")), f"{out}/skipped_teams")
    tracked = keyed.join(priced, ["league", "_team"], "left_semi")
    _write(pages.latest_scores(tracked), tables.table_path(out, "meet_scores"))
    return tables.meet_scores(spark, out)


def clean_scores_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write roster, long table (null scores kept), adjusted scores and the undated quarantine."""
    raw = tables.meet_scores(spark, root)
    _write(cleaning.distinct_roster(raw), f"{out}/roster")
    _write(scores.quarantined_dates(spark, root), f"{out}/quarantine_dates")
    long = scores.long_rows(spark, root)
    _write(long, f"{out}/scores_long", "week")
    adjusted = scores.clean_rows(spark, root)
    _write(adjusted, f"{out}/scores_adjusted", "week")
    # Next season's home factors, in the layout of the home_factors table that cleaning reads.
    _write(scores.venue_factors(spark, root), f"{out}/home_factors")
    counts = spark.read.parquet(f"{out}/scores_long").agg(
        F.count("*").alias("long_rows"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in cleaning.REQUIRED_LONG])).alias("dropped_missing"),
    ).first()
    quarantined = spark.read.parquet(f"{out}/quarantine_dates").count()
    return {"long_rows": int(counts[0]), "dropped_missing": int(counts[1]), "quarantined_dates": int(quarantined)}


def price_list_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the price table, the unreadable-price rows and the audit and coverage reports."""
    _write(pricing_jobs.build_price_list(spark, root), f"{out}/prices")
    _write(pricing_jobs.unpriced_listings(spark, root), f"{out}/unpriced")
    _write(pricing_jobs.listing_audit(spark, root), f"{out}/listing_audit")
    _write(pricing_jobs.price_coverage(spark, root), f"{out}/price_coverage")
    return {"unpriced": spark.read.parquet(f"{out}/unpriced").count()}


def team_status_job(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write the parsed team status, the status after overrides and the override rejects."""
    _write(pricing_jobs.team_status(spark, root), f"{out}/team_status")
    _write(pricing_jobs.status_overrides(spark, root), f"{out}/team_status_final")
    _write(pricing_jobs.override_rejects(spark, root), f"{out}/override_rejects")
    return {"rejects": spark.read.parquet(f"{out}/override_rejects").count()}


class StaleData(RuntimeError):
    """The scores do not reach the week before the target in some league."""


def forecast_week_job(
    spark: SparkSession, root: str, out: str, target_week: int, allow_stale: bool = False
) -> DataFrame:
    """Write the target week's forecasts into a week-partitioned table, replacing that week only.

    Refuses (``StaleData``) when a league's data does not reach the week before the target,
    unless ``allow_stale``; stale leagues are then flagged in the written rows.
    """
    fresh = scores.data_freshness(spark, root, target_week).select("league", "fresh")
    stale = fresh.filter(~F.col("fresh")).count()
    if stale and not allow_stale:
        raise StaleData(f"{stale} league(s) have no scores for week {target_week - 1}")
    rows = forecast.forecast_week(spark, root, target_week).join(fresh, "league", "left").withColumn(
        "week", F.lit(int(target_week))
    )
    forecast.write_week_partition(rows, f"{out}/forecasts")
    forecast.write_week_partition(model_jobs.forecast_scores(spark, root, target_week), f"{out}/score_predictions")
    return spark.read.parquet(f"{out}/forecasts").filter(F.col("week") == int(target_week))


def season_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Backtest and fit both models on the cleaned season and save them for weekly forecasts.

    Writes per-fold coefficients, out-of-sample predictions, the two backtest tables and the
    two fitted models; returns one row per backtest fold of either model.
    """
    out = out or f"{shared_dir(spark)}/training/{uuid.uuid4().hex[:12]}"
    feats = model_jobs.feature_rows(spark, root)
    panel = model_jobs.panel_counts(spark, root)
    _, folds = models.backtest_folds(feats)
    _write(models.fold_coefficients(spark, folds), f"{out}/score_fold_coefficients")
    _write(models.backtest_predictions(feats, folds), f"{out}/score_backtest_predictions", "week")
    _write(models.backtest_scores(feats), f"{out}/score_backtest")
    _write(models.backtest_participation(panel), f"{out}/participation_backtest")
    forecast.save_models(spark, root, f"{out}/models")
    score_bt = spark.read.parquet(f"{out}/score_backtest").select(
        F.lit("score").alias("model"), "week", "n_train", "n_test", F.col("rmse").alias("metric")
    )
    part_bt = spark.read.parquet(f"{out}/participation_backtest").select(
        F.lit("participation").alias("model"), "week", "n_train", "n_test", F.col("auc").alias("metric")
    )
    return score_bt.unionByName(part_bt)


def next_season_setup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Everything that next season's weekly runs load, estimated from this season's scores.

    Writes the home factors (as the table that cleaning reads), the scores adjusted by them, and both
    models fitted on all weeks of those scores. Returns one row per parameter: ``part`` (``venue``,
    ``score`` or ``participation``), ``term`` and ``value``. Earlier factors play no part.
    """
    out = out or f"{shared_dir(spark)}/next-season/{uuid.uuid4().hex[:12]}"
    _write(scores.venue_factors(spark, root), tables.table_path(out, "home_factors"))
    factors = tables.home_factors(spark, out)
    _write(cleaning.clean_scores(scores.long_rows(spark, root), factors), f"{out}/scores_adjusted", "week")
    clean = spark.read.parquet(f"{out}/scores_adjusted")
    _write(features.score_features(clean), f"{out}/score_features")
    _write(participation.attendance_panel(participation.attendance(clean)), f"{out}/participation_panel")
    _write(models.score_model_table(spark.read.parquet(f"{out}/score_features")), f"{out}/models/score_model")
    panel = spark.read.parquet(f"{out}/participation_panel")
    _write(models.participation_model_table(panel), f"{out}/models/participation_model")
    parameters = factors.select(F.lit("venue").alias("part"), F.col("event").alias("term"), F.col("venue_factor").alias("value"))
    for part in ("score", "participation"):
        terms = spark.read.parquet(f"{out}/models/{part}_model")
        parameters = parameters.unionByName(terms.select(F.lit(part).alias("part"), "term", F.col("coef").alias("value")))
    return parameters


def weekly_candidates(spark: SparkSession, root: str, weeks: list[int], out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Priced forecasts of each target week, the statistics of all series before it, and its variance curve.

    Everything about a week comes from the weeks before it, so past weeks are forecast as they were. The
    forecasts are written by week, with leagues flagged whose scores don't reach the week before.
    """
    clean = scores.clean_rows(spark, root)
    _write(past_weeks.series_before(clean, weeks), f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    forecast.write_week_partition(past_weeks.score_forecasts(model_jobs.feature_rows(spark, root), series, weeks), f"{out}/score_predictions")
    _write(past_weeks.attendance_before(clean, weeks), f"{out}/attendance")
    chances = past_weeks.participation_forecasts(clean, spark.read.parquet(f"{out}/attendance"), weeks)
    dated = scores.dated_rows(spark, root)
    candidates = past_weeks.priced_candidates(
        spark.read.parquet(f"{out}/score_predictions"), chances, pricing_jobs.build_price_list(spark, root), dated
    )
    latest = dated.select("league", "week").distinct().withColumn("fresh", F.lit(True))
    before = (F.col("c.league") == F.col("l.league")) & (F.col("c.week") - 1 == F.col("l.week"))
    flagged = candidates.alias("c").join(latest.alias("l"), before, "left").select("c.*", F.coalesce("fresh", F.lit(False)).alias("fresh"))
    forecast.write_week_partition(flagged, f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts"), series, past_weeks.curves_before(series, weeks)


def scenario_lineups(spark: SparkSession, root: str, scenarios: DataFrame, status: DataFrame, out: str) -> DataFrame:
    """Forecast the scenarios' weeks, write the board, and select and write a lineup per scenario.

    A lineup depends only on scores of earlier weeks than its scenario's.
    """
    weeks = sorted(r[0] for r in scenarios.select("week").distinct().collect())
    cands, series, curves = weekly_candidates(spark, root, weeks, f"{out}/forecast")
    aliases = tables.team_aliases(spark, root)
    kept = lineups.exclude_byes(cands, status, aliases)
    home = lineups.home_boost(kept, status, tables.home_factors(spark, root), aliases)
    boosted = lineups.double_header_boost(home, curves, series)
    _write(lineups.candidate_board(boosted, cands), f"{out}/board")
    board = spark.read.parquet(f"{out}/board")
    _write(lineups.scenario_pool(board, scenarios), f"{out}/pool")
    pool = spark.read.parquet(f"{out}/pool")
    _write(lineups.select_starters(pool), f"{out}/starters")
    _write(lineups.select_lineups(pool, spark.read.parquet(f"{out}/starters")), f"{out}/lineups", "scenario_id")
    return spark.read.parquet(f"{out}/lineups")


def weekly_lineups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weekly run: clean, forecast each scenario week, parse the schedule with overrides,
    build and write the board, then select and write a lineup per scenario."""
    out = out or f"{shared_dir(spark)}/weekly/{uuid.uuid4().hex[:12]}"
    clean_scores_job(spark, root, f"{out}/clean")
    price_list_job(spark, root, f"{out}/pricing")
    team_status_job(spark, root, f"{out}/schedule")
    status = spark.read.parquet(f"{out}/schedule/team_status_final")
    return scenario_lineups(spark, root, tables.lineup_scenarios(spark, root), status, out)


def optimal_lineups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The best lineup that each scenario's budget allows, against the one that the weekly run picks step by step.

    Writes one best lineup per scenario to ``best_lineups``. ``gap`` is what the weekly lineup gives away; it
    and ``best_score`` are null if even the cheapest lineup exceeds the budget.
    """
    out = out or f"{shared_dir(spark)}/optimal/{uuid.uuid4().hex[:12]}"
    weekly_lineups(spark, root, out)
    pool = spark.read.parquet(f"{out}/pool")
    _write(best_lineups.best_lineups(pool), f"{out}/best_lineups")
    best = spark.read.parquet(f"{out}/best_lineups")
    picked = spark.read.parquet(f"{out}/starters").groupBy("scenario_id").agg(F.sum("adjusted_score").alias("lineup_score"))
    gap = F.col("best_score") - F.coalesce("lineup_score", F.lit(0.0))
    return best.join(picked, "scenario_id", "left").select(
        "scenario_id", "best_score", F.coalesce("lineup_score", F.lit(0.0)).alias("lineup_score"), F.when(gap < 1e-6, 0.0).otherwise(gap).alias("gap")
    )


def collect_schedule(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn saved schedule pages into the schedule lines that the team status job reads.

    Writes the lines, and the weeks without a readable page. Returns the lines with their place on the page.
    """
    out = out or f"{shared_dir(spark)}/schedule/{uuid.uuid4().hex[:12]}"
    saved = spark.read.parquet(tables.table_path(root, "schedule_pages"))
    _write(pages.schedule_lines(saved), f"{out}/schedule_positions")
    lines = spark.read.parquet(f"{out}/schedule_positions")
    _write(lines.select("league", "week", "matchup"), tables.table_path(out, "schedule_lines"))
    unread = saved.groupBy("league", "week").agg(F.count_if(F.col("html") != "").alias("readable")).filter("readable = 0")
    _write(unread.select("league", "week"), f"{out}/unreadable_weeks")
    return lines


def strategy_backtest(spark: SparkSession, root: str, out: str | None = None, first_week: int = 4) -> DataFrame:
    """Replay every lineup setting over the season: what its lineups promised, and what they achieved.

    A strategy is a setting of the scenarios without their weeks. It is replayed for each week from
    ``first_week`` to its league's latest with scores, knowing only earlier scores. Returns a row per
    strategy and week with a lineup, and writes the season's totals of each strategy to ``season_totals``,
    by which settings can be compared.
    """
    out = out or f"{shared_dir(spark)}/backtest/{uuid.uuid4().hex[:12]}"
    strategy = ["league", "budget", "min_prob", "slots", "bench_price"]
    clean = scores.clean_rows(spark, root)
    latest = clean.groupBy("league").agg(F.max("week").alias("latest"))
    weeks = F.explode(F.sequence(F.lit(first_week), F.col("latest"))).alias("week")
    settings = tables.lineup_scenarios(spark, root).select(*strategy).distinct()
    replays = settings.join(latest.filter(F.col("latest") >= first_week), "league").select(*strategy, weeks)
    _write(replays.withColumn("scenario_id", F.xxhash64(*strategy, "week")), f"{out}/replays")
    replays = spark.read.parquet(f"{out}/replays")
    _write(pricing_jobs.status_overrides(spark, root), f"{out}/team_status")
    picked = scenario_lineups(spark, root, replays, spark.read.parquet(f"{out}/team_status"), out)
    achieved = lineups.lineup_results(picked, replays, clean)
    weekly = lineups.lineup_totals(picked).join(achieved, "scenario_id").join(replays, "scenario_id")
    _write(weekly.select(
        "league", "week", *strategy[1:], "members", "competed", "total_cost", "projected", "actual"
    ), f"{out}/weekly_results")
    results = spark.read.parquet(f"{out}/weekly_results")
    _write(results.groupBy(*strategy).agg(
        F.count("*").alias("weeks"), *[F.sum(c).alias(c) for c in ("total_cost", "projected", "actual")],
        F.avg(F.col("actual") - F.col("projected")).alias("mean_difference"),
    ), f"{out}/season_totals")
    return results
