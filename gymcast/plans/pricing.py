"""Pricing and schedule jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymcast.operators import pricing, schedule
from gymcast.plans.scores import distinct_roster
from gymcast.plans.staging import staged
from gymcast.sources import tables


def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of the saved price pages, paired by position."""
    return pricing.extract_listings(tables.price_pages(spark, root))


def build_price_list(spark: SparkSession, root: str) -> DataFrame:
    """The clean price list (readable prices, folded names), staged once per run."""
    return staged(
        spark, root, "price_list", ("price_pages",),
        lambda: pricing.build_price_list(tables.price_pages(spark, root)),
    )


def unpriced_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows dropped because their price is not a number."""
    return pricing.unpriced_listings(tables.price_pages(spark, root))


def fold_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct athlete name with its ASCII folding."""
    return pricing.fold_names(tables.meet_scores(spark, root))


def listing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per price page: list sizes, size mismatch and a suspect event filter."""
    return pricing.listing_audit(tables.price_pages(spark, root))


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Names priced on fewer than five events, with the events they lack."""
    return pricing.price_coverage(build_price_list(spark, root))


def link_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price rows with athlete ids and roster teams matched by exact name."""
    return pricing.link_prices(build_price_list(spark, root), distinct_roster(spark, root))


def unlinked_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Priced names that forecasts lose because no roster name equals them, with the likely athlete."""
    return pricing.unlinked_athletes(link_prices(spark, root), distinct_roster(spark, root))


def tracked_teams(spark: SparkSession, root: str) -> DataFrame:
    """Roster teams that also appear in the price list, brackets ignored."""
    return pricing.tracked_teams(distinct_roster(spark, root), build_price_list(spark, root))


def explode_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Team mentions of every schedule line: hosts, visitors and neutral teams."""
    return schedule.explode_matchups(tables.schedule_lines(spark, root))


def valid_teams(spark: SparkSession, root: str) -> DataFrame:
    """Canonical teams of each league (score teams with aliases resolved)."""
    return schedule.valid_teams(tables.meet_scores(spark, root), tables.team_aliases(spark, root))


def match_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Schedule mentions resolved to canonical team names."""
    return schedule.match_team_names(
        explode_matchups(spark, root), valid_teams(spark, root), tables.team_aliases(spark, root)
    )


def team_status(spark: SparkSession, root: str) -> DataFrame:
    """Per league, week and team: meets, home meets and home, double and bye flags (staged)."""
    return staged(
        spark, root, "team_status", ("schedule_lines", "team_aliases", "meet_scores"),
        lambda: schedule.team_status(
            match_team_names(spark, root), tables.schedule_lines(spark, root), valid_teams(spark, root)
        ),
    )


def status_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Team status after the hand-entered overrides."""
    return schedule.apply_overrides(
        team_status(spark, root), tables.status_overrides(spark, root), valid_teams(spark, root),
        tables.team_aliases(spark, root),
    )


def override_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Override pieces that match no team of their league."""
    return schedule.override_rejects(
        tables.status_overrides(spark, root), valid_teams(spark, root), tables.team_aliases(spark, root)
    )
