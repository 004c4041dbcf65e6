"""Score jobs over a table folder: cleaning, form features and the feature-level reports.

Every function takes a session and the folder holding the input tables and returns a lazy
DataFrame; nothing is collected except scalars a plan needs (such as a default week).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.config import DEFAULT_TARGET_WEEK
from gymcast.operators import cleaning, features, participation, uncertainty, venue
from gymcast.plans.staging import staged, staged_in_buckets
from gymcast.session import shared_dir
from gymcast.sources import tables
from gymcast.sources.collections import merge_into_store, read_store


def _current(spark: SparkSession, root: str) -> DataFrame:
    """The current score rows with meet day and week, staged once per run in buckets of teams and days.

    This is the only stage that holds whole score rows. The long and the clean table have several times
    as many, and are made from it where they are read.
    """
    return staged_in_buckets(
        spark, root, "current_scores", ("meet_scores",), cleaning.TEAM_DAY,
        lambda n: cleaning.current_by_team_day(tables.meet_scores(spark, root), n),
    )


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The current score table: the latest collection of each scraped row."""
    return _current(spark, root).drop("meet_day", "week")


def dated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows with a readable meet date, its day and season week."""
    return _current(spark, root).filter(F.col("meet_day").isNotNull())


def with_meet_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dated current rows with the meet each belongs to (null when none)."""
    dated = dated_rows(spark, root)
    meets = staged(spark, root, "meets", ("meet_scores",), lambda: cleaning.meet_table(dated))
    return cleaning.with_meet_ids(dated, meets)


def long_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per athlete, meet and event: the adjusted scores and the venue rollups both start from it."""
    return cleaning.scores_long(with_meet_ids(spark, root))


def long_rows_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """The long rows, all of an athlete in one partition, for what is grouped or ordered by athlete.

    The rows are shuffled before they are spread over the events.
    """
    return cleaning.scores_long(with_meet_ids(spark, root).repartition("athlete_id"))


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Venue-adjusted scores: nearly every later job starts here."""
    return cleaning.clean_scores(long_rows(spark, root), tables.home_factors(spark, root))


def clean_rows_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Venue-adjusted scores, all of an athlete in one partition."""
    return cleaning.clean_scores(long_rows_by_athlete(spark, root), tables.home_factors(spark, root))


def stored_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`clean_rows_by_athlete`, for fits that read the scores several times: staged in buckets of athletes."""
    rows = staged_in_buckets(
        spark, root, "athlete_scores", ("meet_scores",), ("athlete_id",),
        lambda n: with_meet_ids(spark, root).drop("collected_at", "meet_date", "opponent").repartition(n, "athlete_id"),
    )
    return cleaning.clean_scores(cleaning.scores_long(rows), tables.home_factors(spark, root))


def upsert_score_collections(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every collection into a persistent score store and return its current table.

    ``store`` names the store folder; by default a new one below the shared folder. Merging
    into an existing store adds a batch (see ``merge_into_store`` for the key-change counts).
    """
    store = store or f"{shared_dir(spark)}/stores/{uuid.uuid4().hex[:12]}"
    merge_into_store(spark, store, tables.meet_scores(spark, root))
    return read_store(spark, store)


def quarantined_dates(spark: SparkSession, root: str) -> DataFrame:
    """Current rows set aside because their meet date cannot be read (count them for the report)."""
    return cleaning.undated_scores(current_rows(spark, root))


def season_week(spark: SparkSession, root: str) -> DataFrame:
    """Key columns, meet day and season week of every current row with a readable date."""
    return cleaning.season_week_rows(dated_rows(spark, root))


def meet_ids(spark: SparkSession, root: str) -> DataFrame:
    """Key columns, meet day and meet id of every current row with a readable date."""
    return with_meet_ids(spark, root).select(
        "league", "athlete_id", "team", "meet_date", "opponent", "meet_day", "meet_id"
    )


def scores_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per athlete, meet and event; missing scores kept as null."""
    return long_rows(spark, root).select(
        "league", "athlete_id", "team", "meet_date", "opponent", "home_away", "week", "meet_day",
        "meet_id", "event", "score",
    )


def clean_scores(spark: SparkSession, root: str) -> DataFrame:
    """Complete long rows with the venue factor and the venue-adjusted score."""
    return clean_rows(spark, root)


def distinct_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (league, athlete_id, name, team) of the raw collections."""
    return cleaning.distinct_roster(tables.meet_scores(spark, root))


def data_freshness(spark: SparkSession, root: str, target_week: int | None = None) -> DataFrame:
    """Per league: latest week, target week and whether the data reaches the week before.

    Repeated collections of a row share its date, so the raw table gives the same latest week.
    """
    dates = tables.meet_scores(spark, root).select("league", "meet_date")
    return cleaning.data_freshness(cleaning.dated_scores(dates), target_week)


def score_features(spark: SparkSession, root: str) -> DataFrame:
    """Training features of every adjusted score from strictly earlier scores of its series."""
    return features.score_features(clean_rows_by_athlete(spark, root))


def next_week_features(spark: SparkSession, root: str, target_week: int | None = None) -> DataFrame:
    """Serving features of each apparatus series for a target week (default: latest + 1)."""
    return features.next_week_features(clean_rows_by_athlete(spark, root), target_week)


def top_five_by_event(
    spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK
) -> DataFrame:
    """The five best series per league and event by prior mean going into a target week."""
    return features.top_five_by_event(clean_rows_by_athlete(spark, root), target_week)


def series_size_filter(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted-score rows of series with at least three scores."""
    return features.series_size_filter(clean_rows_by_athlete(spark, root))


def carry_forward_features(spark: SparkSession, root: str, week: int = 8) -> DataFrame:
    """Week ``week``'s complete tree features relabelled as the next week's inputs."""
    return features.carry_forward_features(score_features(spark, root), week)


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted scores standardised by the global mean and sample deviation, and mapped back."""
    return features.zscore(clean_rows(spark, root))


def bounded_logit(spark: SparkSession, root: str) -> DataFrame:
    """Apparatus scores of at least 9 on the logit scale of the 9-10 band, and back."""
    return features.bounded_logit(clean_rows(spark, root))


def seen_series(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Rows of week ``k`` whose series already occurs in earlier weeks."""
    return features.seen_series(clean_rows_by_athlete(spark, root), k)


def holdout_split(spark: SparkSession, root: str, k: int = 8, seed: int | None = None) -> DataFrame:
    """Time split (weeks before ``k`` train, week ``k`` tests), or with ``seed`` a repeatable
    random 80/20 split of all feature rows."""
    feats = score_features(spark, root)
    return features.holdout_split(feats, k) if seed is None else features.random_split(feats, seed)


# Participation.


def dense_week_grid(spark: SparkSession, root: str) -> DataFrame:
    """Athlete x event x season week grid with a 0/1 flag for a score that week."""
    return participation.dense_week_grid(clean_rows(spark, root))


def team_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per team and week of the grid: whether any athlete of the team competed."""
    return participation.team_activity(dense_week_grid(spark, root))


def participation_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per grid row: earlier participation counts, rate and last week's flag."""
    return participation.attendance_panel(participation.attendance(clean_rows(spark, root)))


def next_participation_features(
    spark: SparkSession, root: str, target_week: int = DEFAULT_TARGET_WEEK
) -> DataFrame:
    """Serving participation features for a target week."""
    return participation.next_participation_features(clean_rows(spark, root), target_week)


# Venue effects.


def weekly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete, event and week: mean raw score, share of home meets, meet count."""
    return venue.weekly_rollup(long_rows_by_athlete(spark, root))


def weekly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per series with a score, home share and meet count column per week."""
    return venue.weekly_pivot(weekly_rollup(spark, root))


def venue_splits(spark: SparkSession, root: str) -> DataFrame:
    """Per series: mean of all-home weeks against all-away weeks, difference and weight."""
    return venue.venue_splits(weekly_rollup(spark, root))


def venue_factors(spark: SparkSession, root: str) -> DataFrame:
    """League-wide home advantage per apparatus and their all-around sum."""
    return venue.venue_factors(venue_splits(spark, root))


# Dispersion.


def series_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample variance and count of competitive apparatus series."""
    return uncertainty.series_moments(clean_rows_by_athlete(spark, root))


def variance_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per event, the through-origin slope of variance on distance from a perfect score."""
    return uncertainty.variance_curve(series_moments(spark, root))


def robust_variance(spark: SparkSession, root: str, target_week: int | None = None) -> DataFrame:
    """Median-absolute-deviation variance per series (optionally before a target week)."""
    return uncertainty.robust_variance(clean_rows_by_athlete(spark, root), target_week)


def series_max(spark: SparkSession, root: str, target_week: int | None = None) -> DataFrame:
    """Best adjusted score per series (optionally before a target week)."""
    return uncertainty.series_max(clean_rows_by_athlete(spark, root), target_week)


def model_variance(spark: SparkSession, root: str) -> DataFrame:
    """Curve variance of each series' mean adjusted score."""
    return uncertainty.model_variance(clean_rows_by_athlete(spark, root), variance_curve(spark, root))


def beta_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Moment-matched beta shapes of each series' next score."""
    return uncertainty.beta_parameters(model_variance(spark, root))


# Approximate dashboards.


def approx_distinct_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct athletes with a score per league and week."""
    return features.approx_distinct_athletes(clean_rows(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per event and week."""
    return features.approx_score_quantiles(clean_rows(spark, root))
