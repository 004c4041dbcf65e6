"""Lineup jobs over a table folder: stand-in candidates, boosts, the board and the lineups.

The target weeks are those of the lineup scenarios. What each series had shown before each of them
(its mean, best score and robust variance) comes from one pass over the scores. Form, participation and the
variance curve all read an athlete's scores from one stage, which holds them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.config import APPARATUS
from gymcast.operators import lineups, participation, past_weeks, uncertainty
from gymcast.plans import pricing as pricing_jobs
from gymcast.plans import scores
from gymcast.plans.staging import staged
from gymcast.sources import tables


def _targets(spark: SparkSession, root: str) -> DataFrame:
    return tables.lineup_scenarios(spark, root).select("league", "week").distinct()


def _target_weeks(spark: SparkSession, root: str) -> DataFrame:
    return _targets(spark, root).select(F.col("week").alias("target_week")).distinct()


ALL_INPUTS = ("meet_scores", "home_factors", "price_pages", "schedule_lines", "team_aliases", "lineup_scenarios")


def series_before(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every series before each scenario week (staged)."""

    def build() -> DataFrame:
        weeks = sorted(r.target_week for r in _target_weeks(spark, root).collect() if r.target_week is not None)
        return past_weeks.series_before(scores.stored_clean_rows(spark, root), weeks)

    return staged(spark, root, "series_before", ("meet_scores", "home_factors", "lineup_scenarios"), build)


def stand_in_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates per scenario league and week from form, participation and price (staged)."""

    def build() -> DataFrame:
        clean = scores.stored_clean_rows(spark, root)
        return lineups.stand_in_candidates(
            _targets(spark, root),
            scores.distinct_roster(spark, root),
            series_before(spark, root).filter(F.col("event").isin(*APPARATUS) & (F.col("n") >= 2)),
            participation.next_participation_features_for(clean, _target_weeks(spark, root)),
            lineups.cheapest_prices(pricing_jobs.link_prices(spark, root)),
        )

    return staged(spark, root, "stand_in_candidates", ALL_INPUTS, build)


def _variance_curve(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.variance_curve(uncertainty.series_moments(scores.stored_clean_rows(spark, root)))


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return lineups.exclude_byes(
        stand_in_candidates(spark, root), pricing_jobs.team_status(spark, root), tables.team_aliases(spark, root)
    )


def exclude_byes(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in candidates whose team has a meet that week."""
    return _kept(spark, root).select("league", "week", "athlete_id", "event", "team")


def _home(spark: SparkSession, root: str) -> DataFrame:
    return lineups.home_boost(
        _kept(spark, root), pricing_jobs.team_status(spark, root), tables.home_factors(spark, root),
        tables.team_aliases(spark, root),
    )


def home_boost(spark: SparkSession, root: str) -> DataFrame:
    """Expected venue gain of each candidate."""
    return _home(spark, root).select("league", "week", "athlete_id", "event", "home_boost")


def best_of_two_boost(spark: SparkSession, root: str) -> DataFrame:
    """Beta shapes and the best-of-two gain of every stand-in candidate."""
    return lineups.best_of_two_boost(stand_in_candidates(spark, root), _variance_curve(spark, root))


def _with_boosts(spark: SparkSession, root: str) -> DataFrame:
    def build() -> DataFrame:
        return lineups.double_header_boost(_home(spark, root), _variance_curve(spark, root), series_before(spark, root))

    return staged(spark, root, "boosted_candidates", ALL_INPUTS, build)


def double_header_boost(spark: SparkSession, root: str) -> DataFrame:
    """Capped best-of-two gain for candidates whose team competes twice."""
    return _with_boosts(spark, root).select("league", "week", "athlete_id", "event", "double_header_boost")


def candidate_board(spark: SparkSession, root: str) -> DataFrame:
    """The ranked board: prediction plus both boosts per league, week and event."""
    return lineups.candidate_board(_with_boosts(spark, root), stand_in_candidates(spark, root))


def scenario_pool(spark: SparkSession, root: str) -> DataFrame:
    """Board rows of each scenario passing its probability gate (staged)."""
    return staged(
        spark, root, "scenario_pool", ALL_INPUTS,
        lambda: lineups.scenario_pool(candidate_board(spark, root), tables.lineup_scenarios(spark, root)),
    )


def seed_lineup(spark: SparkSession, root: str) -> DataFrame:
    """The cheap seed lineup of every scenario."""
    return lineups.seed_lineup(scenario_pool(spark, root))


def weakest_member(spark: SparkSession, root: str) -> DataFrame:
    """The lowest-scoring seed member per scenario and event."""
    return lineups.weakest_member(seed_lineup(spark, root))


def best_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """The best-value replacement of each event's weakest seed member."""
    pool = scenario_pool(spark, root)
    return lineups.best_upgrade(pool, lineups.seed_lineup(pool))


def swap_step(spark: SparkSession, root: str) -> DataFrame:
    """Each scenario's seed after its single best affordable upgrade."""
    pool = scenario_pool(spark, root)
    return lineups.swap_step(pool, lineups.seed_lineup(pool))


def starters(spark: SparkSession, root: str) -> DataFrame:
    """Starters of every scenario, staged: the upgrade search runs once per run."""
    return staged(spark, root, "starters", ALL_INPUTS, lambda: lineups.select_starters(scenario_pool(spark, root)))


def select_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Starters and bench picks of every scenario."""
    return lineups.select_lineups(scenario_pool(spark, root), starters(spark, root))


def bench_fill(spark: SparkSession, root: str) -> DataFrame:
    """The bench pick per scenario and starter event."""
    return lineups.bench_fill(scenario_pool(spark, root), starters(spark, root))


def lineup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cost, projected score and size of every lineup."""
    return lineups.lineup_totals(select_lineups(spark, root))


def lineup_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Lineup rows beside the best score achieved in the scenario week."""
    return lineups.lineup_actuals(
        select_lineups(spark, root), tables.lineup_scenarios(spark, root), scores.clean_rows(spark, root)
    )


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the lineup run per league, week and stage."""
    return lineups.stage_counts(
        _targets(spark, root), scores.clean_rows(spark, root), pricing_jobs.unpriced_listings(spark, root),
        stand_in_candidates(spark, root), _kept(spark, root), candidate_board(spark, root),
    )
