"""Participation: who competes on which event in which week.

The dense grid (athlete x event x season week) is built without a cross join against the
data: the weeks of each athlete and event are gathered in one row, which is then expanded by a week
sequence whose bound is a one-row aggregate. Flags and earlier counts come from the gathered weeks,
so neither the grid nor the panel is shuffled or sorted.

Team activity is an aggregate by (team, week) with map-side partial aggregation, so a team
holding a large share of rows (such as unattached athletes) is reduced before the shuffle.
Serving features need no grid at all: one aggregate per series over the weeks before the
target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymcast.config import EVENTS
from gymcast.operators.cleaning import CLEAN_CTE

SERIES = ("athlete_id", "event")


def _events_array() -> F.Column:
    return F.array(*[F.lit(e) for e in EVENTS])


def attendance(clean: DataFrame) -> DataFrame:
    """One row per athlete and event: the team, the season weeks with a score and the last week of the clean rows.

    The scores are shuffled once, by athlete. The cells of the grid and of the panel are made from these rows
    where they lie, as there are many times more of them.
    """
    last = clean.filter("week >= 1").agg(F.max("week").alias("last"))
    scores = clean.select("athlete_id", "team", "event", "week").repartition("athlete_id")
    weeks = [F.collect_set(F.when((F.col("event") == e) & (F.col("week") >= 1), F.col("week"))).alias(e) for e in EVENTS]
    athletes = scores.groupBy("athlete_id").agg(F.min("team").alias("team"), *weeks)
    series = F.inline(F.array(*[F.struct(F.lit(e).alias("event"), F.col(e).alias("weeks")) for e in EVENTS]))
    return athletes.select("athlete_id", "team", series).crossJoin(F.broadcast(last.filter("last IS NOT NULL")))


def grid_attendance(grid: DataFrame) -> DataFrame:
    """The attendance rows that a dense grid was made from."""
    return grid.groupBy(*SERIES).agg(
        F.min("team").alias("team"), F.collect_set(F.when(F.col("competed") == 1, F.col("week"))).alias("weeks"), F.max("week").alias("last")
    )


def dense_week_grid(clean: DataFrame) -> DataFrame:
    """Every athlete x event x week 1..M of the clean rows, with ``competed`` 0/1 and the team."""
    cells = attendance(clean).select("*", F.explode(F.sequence(F.lit(1), "last")).alias("week"))
    return cells.select("athlete_id", "event", "week", "team", F.array_contains("weeks", F.col("week")).cast("int").alias("competed"))


def team_activity(grid: DataFrame) -> DataFrame:
    """Per (team, week) of the grid: 1 if any of its grid rows competed; null team is a group."""
    return grid.groupBy("team", "week").agg(F.max("competed").cast("int").alias("team_competed"))


def participation_panel(grid: DataFrame) -> DataFrame:
    """The panel of a dense grid, as :func:`attendance_panel` makes it."""
    return attendance_panel(grid_attendance(grid))


def _with_team_weeks(series: DataFrame) -> DataFrame:
    """Adds ``_active``: the weeks in which anyone of the team competed; null if there are none."""
    active = series.select("team", F.explode("weeks").alias("week")).distinct()
    teams = active.groupBy(F.col("team").alias("_team")).agg(F.collect_set("week").alias("_active"))
    return series.join(teams, F.col("team").eqNullSafe(F.col("_team")), "left")


def attendance_panel(series: DataFrame) -> DataFrame:
    """Per athlete, event and week: team activity, earlier participation counts and rate, last week's flag.

    Each series gets the active weeks of its team before it is spread over the weeks, so only one row per
    series is joined. That join is null-safe; adaptive execution broadcasts the teams when they are few or
    splits a hot team's partition.
    """
    return _panel_cells(_with_team_weeks(series), "athlete_id", "event")


def panel_counts(series: DataFrame) -> DataFrame:
    """How many rows of the panel share a week, a rate, last week's flag and an outcome, in ``n``.

    Series with the same weeks, in teams with the same weeks, have the same rows. They are counted before they
    are spread over the weeks, so the panel itself is never made.
    """
    weeks = [F.sort_array(c).alias(c) for c in ("weeks", "_active")]
    alike = _with_team_weeks(series).groupBy(*weeks, "last").agg(F.count("*").alias("n"))
    return _panel_cells(alike, "n").groupBy("week", "prior_rate", "competed_last", "competed").agg(F.sum("n").alias("n"))


def _panel_cells(series: DataFrame, *keys: str) -> DataFrame:
    """One row per series and week, with the columns ``keys`` of the series."""
    cells = series.select("*", F.explode(F.sequence(F.lit(1), "last")).alias("week"))

    def earlier(weeks: str) -> F.Column:
        return F.size(F.filter(weeks, lambda w: w < F.col("week"))).cast("long")

    panel = cells.select(
        *keys, "week", F.array_contains("weeks", F.col("week")).cast("int").alias("competed"),
        F.coalesce(F.array_contains("_active", F.col("week")), F.lit(False)).cast("int").alias("team_competed"),
        earlier("weeks").alias("prior_weeks"),
        F.when(F.col("_active").isNull(), F.lit(0)).otherwise(earlier("_active")).cast("long").alias("prior_team_weeks"),
        F.array_contains("weeks", F.col("week") - 1).cast("int").alias("competed_last"),
    )
    rate = F.coalesce(
        F.try_divide(F.col("prior_weeks").cast("double"), F.col("prior_team_weeks").cast("double")),
        F.lit(0.0),
    )
    return panel.select(
        *keys, "week", "competed", "team_competed", "prior_weeks",
        "prior_team_weeks", rate.alias("prior_rate"), "competed_last",
    )


def next_participation_features_for(clean: DataFrame, targets: DataFrame) -> DataFrame:
    """Serving participation features for several target weeks at once.

    ``targets`` holds one ``target_week`` column with a few distinct weeks; it is broadcast (its size
    is bounded by the season length). The rows are reduced once to the events and weeks of each
    athlete, and every target week T reads the part of them before T. Each athlete seen before T has
    a row for all five events.
    """
    t = F.broadcast(targets.select(F.col("target_week").cast("int")).distinct())
    last = clean.select("week").distinct().join(t, F.col("week") < F.col("target_week")).groupBy("target_week").agg(F.max("week").alias("_last"))
    athletes = clean.groupBy("athlete_id").agg(F.collect_set(F.struct("event", "week")).alias("_seen"), F.min("week").alias("_first"))
    rows = athletes.join(F.broadcast(last), F.col("_first") < F.col("target_week")).select("*", F.explode(_events_array()).alias("event"))
    target = F.col("target_week")
    weeks = F.filter("_seen", lambda s: (s["event"] == F.col("event")) & (s["week"] >= 1) & (s["week"] < target))["week"]
    rate = F.when(target > 1, F.size("_weeks").cast("double") / (target - 1)).otherwise(F.lit(0.0))
    return rows.withColumn("_weeks", weeks).select(
        "target_week", "athlete_id", "event", rate.alias("prior_rate"), F.array_contains("_weeks", F.col("_last")).cast("int").alias("competed_last")
    )


def next_participation_features(clean: DataFrame, target_week: int) -> DataFrame:
    """Serving participation features for one target week."""
    spark = clean.sparkSession
    targets = spark.range(1).select(F.lit(int(target_week)).alias("target_week"))
    return next_participation_features_for(clean, targets).select(
        "athlete_id", "event", F.col("target_week").alias("week"), "prior_rate", "competed_last"
    )


# Reference SQL (DuckDB) for the participation tables.
_GRID_CTE = CLEAN_CTE + """,
m AS (SELECT max(week) AS m FROM clean),
ath AS (SELECT athlete_id, min(team) AS team FROM clean GROUP BY athlete_id),
ev AS (SELECT unnest(['VT', 'UB', 'BB', 'FX', 'AA']) AS event),
wk AS (SELECT CAST(unnest(range(1, (SELECT m FROM m) + 1)) AS INTEGER) AS week),
hit AS (SELECT DISTINCT athlete_id, event, week FROM clean WHERE week >= 1),
grid AS (
  SELECT a.athlete_id, e.event, w.week, a.team,
         CAST(CASE WHEN h.athlete_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS competed
  FROM ath a CROSS JOIN ev e CROSS JOIN wk w
  LEFT JOIN hit h ON h.athlete_id = a.athlete_id AND h.event = e.event AND h.week = w.week
),
act AS (SELECT team, week, CAST(max(competed) AS INTEGER) AS team_competed FROM grid GROUP BY team, week)"""

DENSE_WEEK_GRID_SQL = "WITH " + _GRID_CTE + "\nSELECT * FROM grid"

TEAM_ACTIVITY_SQL = "WITH " + _GRID_CTE + "\nSELECT * FROM act"

PARTICIPATION_PANEL_SQL = "WITH " + _GRID_CTE + """,
j AS (
  SELECT g.athlete_id, g.event, g.week, g.competed, a.team_competed
  FROM grid g LEFT JOIN act a ON a.team IS NOT DISTINCT FROM g.team AND a.week = g.week
),
p AS (
  SELECT *,
    CAST(coalesce(sum(competed) OVER past, 0) AS BIGINT) AS prior_weeks,
    CAST(coalesce(sum(team_competed) OVER past, 0) AS BIGINT) AS prior_team_weeks,
    CAST(coalesce(lag(competed, 1) OVER w, 0) AS INTEGER) AS competed_last
  FROM j
  WINDOW w AS (PARTITION BY athlete_id, event ORDER BY week),
         past AS (PARTITION BY athlete_id, event ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT athlete_id, event, week, competed, team_competed, prior_weeks, prior_team_weeks,
       CASE WHEN prior_team_weeks = 0 THEN 0.0 ELSE prior_weeks / prior_team_weeks END AS prior_rate,
       competed_last
FROM p"""


def next_participation_features_sql(target_week: int) -> str:
    return "WITH " + CLEAN_CTE + f""",
h AS (SELECT athlete_id, event, week FROM clean WHERE week < {target_week}),
m AS (SELECT max(week) AS m FROM h),
ath AS (SELECT DISTINCT athlete_id FROM h),
ev AS (SELECT unnest(['VT', 'UB', 'BB', 'FX', 'AA']) AS event),
s AS (
  SELECT athlete_id, event, count(DISTINCT week) AS n,
         max(CASE WHEN week = (SELECT m FROM m) THEN 1 ELSE 0 END) AS last
  FROM h WHERE week >= 1 GROUP BY athlete_id, event
)
SELECT a.athlete_id, e.event, CAST({target_week} AS INTEGER) AS week,
       CASE WHEN {target_week} > 1 THEN coalesce(s.n, 0) / ({target_week} - 1) ELSE 0.0 END AS prior_rate,
       CAST(coalesce(s.last, 0) AS INTEGER) AS competed_last
FROM ath a CROSS JOIN ev e LEFT JOIN s ON s.athlete_id = a.athlete_id AND s.event = e.event"""


NEXT_PARTICIPATION_FEATURES_SQL = next_participation_features_sql(10)
