"""Cleaning: from scraped collections to venue-adjusted scores per athlete, meet and event.

The chain is: latest collection per row -> readable dates and season weeks -> meet ids ->
one row per event -> complete rows -> venue adjustment. Each step is a DataFrame transform;
the aggregates that decide hosts and meets run over distinct keys, never over whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gymcast.config import SCORE_COLUMNS
from gymcast.functions.calendar import iso_day, parse_meet_day, season_week
from gymcast.sources.collections import latest_per_key
from gymcast.sources.tables import COLLECTION_KEY

# Columns whose absence makes a long score row unusable.
REQUIRED_LONG = ("athlete_id", "home_away", "week", "meet_day", "meet_id", "event", "score")


def current_scores(collections: DataFrame) -> DataFrame:
    """The current score rows: the latest collection of each scraped row."""
    return latest_per_key(collections)


# A team's rows of one day, among which hosts are found and to which meets are joined.
TEAM_DAY = ("league", "team", "meet_day")


def current_by_team_day(collections: DataFrame, partitions: int) -> DataFrame:
    """The current score rows with meet day and week, all rows of a team's day in one of ``partitions`` partitions.

    The day follows from the date's text, so all collections of a scraped row lie in the same partition, and
    the one shuffle that places them also serves the choice of the latest.
    """
    placed = collections.withColumn("meet_day", parse_meet_day("meet_date")).repartition(partitions, *TEAM_DAY)
    return latest_per_key(placed, "meet_day").withColumn("week", season_week("meet_day"))


def with_meet_day(current: DataFrame) -> DataFrame:
    """Add ``meet_day`` (null for unreadable text) and ``week``."""
    return current.withColumn("meet_day", parse_meet_day("meet_date")).withColumn(
        "week", season_week("meet_day")
    )


def dated_scores(current: DataFrame) -> DataFrame:
    """Current rows with a readable meet day and their season week."""
    return with_meet_day(current).filter(F.col("meet_day").isNotNull())


def undated_scores(current: DataFrame) -> DataFrame:
    """Quarantine: current rows whose meet date cannot be read."""
    return with_meet_day(current).filter(F.col("meet_day").isNull()).drop("meet_day", "week")


def season_week_rows(dated: DataFrame) -> DataFrame:
    """Key columns, meet day and season week of dated rows."""
    return dated.select(*COLLECTION_KEY, "meet_day", "week")


def meet_table(dated: DataFrame) -> DataFrame:
    """The meet id of every (league, meet_day, team) of the dated rows.

    A host (a team with a row marked exactly ``H``) gets ``<day>_<team>``. A date without any
    host is one neutral meet named after its smallest team. Other teams join the smallest
    host's meet when their name occurs in an opponent text of that league and day.
    All inputs are distinct keys of a league-day, so the work is bounded by the number of
    teams competing that day, however many rows the day holds.
    """
    teams = dated.groupBy("league", "meet_day", "team").agg(
        F.max(F.col("home_away").eqNullSafe("H").cast("int")).alias("is_host")
    )
    days = teams.groupBy("league", "meet_day").agg(
        F.min("team").alias("smallest_team"),
        F.min(F.when(F.col("is_host") == 1, F.col("team"))).alias("first_host"),
    )
    opponents = dated.select("league", "meet_day", "opponent").distinct()
    visitors = teams.filter(F.col("is_host") == 0).select("league", "meet_day", "team")
    named = (
        visitors.join(opponents, ["league", "meet_day"])
        .filter(F.instr(F.col("opponent"), F.col("team")) > 0)
        .select("league", "meet_day", "team")
        .distinct()
        .withColumn("named", F.lit(True))
    )
    day = iso_day("meet_day")
    meet_id = (
        F.when(F.col("first_host").isNull(), F.concat(day, F.lit("_"), F.col("smallest_team")))
        .when(F.col("is_host") == 1, F.concat(day, F.lit("_"), F.col("team")))
        .when(F.col("named"), F.concat(day, F.lit("_"), F.col("first_host")))
    )
    return (
        teams.join(days, ["league", "meet_day"])
        .join(named, ["league", "meet_day", "team"], "left")
        .select("league", "meet_day", "team", meet_id.alias("meet_id"))
    )


def with_meet_ids(dated: DataFrame, meets: DataFrame | None = None) -> DataFrame:
    """Attach the meet id to every dated row (null when the row belongs to no known meet).

    ``meets`` is their meet table, if it has been made before.
    """
    return dated.join(meet_table(dated) if meets is None else meets, ["league", "meet_day", "team"], "left")


def scores_long(with_ids: DataFrame) -> DataFrame:
    """One row per athlete, meet and event; NaN scores become null and all rows are kept.

    The date's text and the opponent are carried along if there.
    """
    cells = F.array(
        *[
            F.struct(F.lit(ev).alias("event"), F.nanvl(F.col(c), F.lit(None).cast("double")).alias("score"))
            for ev, c in SCORE_COLUMNS.items()
        ]
    )
    texts = [c for c in ("meet_date", "opponent") if c in with_ids.columns]
    return with_ids.select(
        "league", "athlete_id", "name", "team", *texts, "home_away", "week",
        "meet_day", "meet_id", F.inline(cells),
    )


def venue_adjust(long: DataFrame, factors: DataFrame) -> DataFrame:
    """Subtract the event's home factor from scores at home (``home_away`` exactly ``H``).

    The factor table has one row per event and does not grow with the data, so it is broadcast.
    A home row of an event without a factor keeps a null adjusted score.
    """
    f = F.broadcast(factors.select("event", "venue_factor"))
    adj = F.when(F.col("home_away") == "H", F.col("score") - F.col("venue_factor")).otherwise(
        F.col("score")
    )
    return long.join(f, "event", "left").withColumn("score_adj", adj)


def clean_scores(long: DataFrame, factors: DataFrame) -> DataFrame:
    """Complete long rows with finite scores, venue-adjusted."""
    complete = long.dropna(subset=list(REQUIRED_LONG)).filter(F.abs("score") < float("inf"))
    return venue_adjust(complete, factors).select(
        "league", "athlete_id", "name", "team", "home_away", "week", "meet_day", "meet_id",
        "event", "score", "venue_factor", "score_adj",
    )


def clean_from_collections(collections: DataFrame, factors: DataFrame) -> DataFrame:
    """The whole cleaning chain from raw collections to adjusted scores."""
    dated = dated_scores(current_scores(collections))
    return clean_scores(scores_long(with_meet_ids(dated)), factors)


def distinct_roster(collections: DataFrame) -> DataFrame:
    """Every distinct (league, athlete_id, name, team) seen, repeats and undated rows included."""
    return collections.select("league", "athlete_id", "name", "team").distinct()


def data_freshness(dated: DataFrame, target_week: int | None = None) -> DataFrame:
    """Per league: latest week, the target week and whether data reaches target - 1."""
    latest = dated.groupBy("league").agg(F.max("week").alias("latest_week"))
    target = F.lit(target_week).cast("int") if target_week is not None else F.col("latest_week") + 1
    return latest.select(
        "league", "latest_week", target.alias("target_week"),
        (F.col("latest_week") >= target - 1).alias("fresh"),
    )


# Reference SQL (DuckDB) for the cleaning chain over the raw tables, as named views.
CURRENT_SCORES_SQL = """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY league, athlete_id, team, meet_date, opponent
      ORDER BY collected_at DESC, vt DESC NULLS LAST, ub DESC NULLS LAST, bb DESC NULLS LAST,
               fx DESC NULLS LAST, aa DESC NULLS LAST, home_away DESC NULLS LAST, name DESC NULLS LAST
    ) AS rn
    FROM meet_scores)
  WHERE rn = 1
)"""

DATED_SQL = CURRENT_SCORES_SQL + """,
parsed AS (
  SELECT *, CASE
      WHEN regexp_matches(meet_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(meet_date, '%Y-%m-%d')::DATE
      WHEN regexp_matches(meet_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(meet_date, '%m/%d/%Y')::DATE
    END AS meet_day
  FROM current_rows
),
dated AS (
  SELECT *, CAST(floor((meet_day - DATE '2025-12-30') / 7.0) + 1 AS INTEGER) AS week
  FROM parsed WHERE meet_day IS NOT NULL
)"""

QUARANTINED_DATES_SQL = "WITH " + CURRENT_SCORES_SQL + """
SELECT meet_date, opponent, vt, ub, bb, fx, aa, home_away, team, athlete_id, name, league, collected_at
FROM current_rows
WHERE NOT coalesce(
  (regexp_matches(meet_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(meet_date, '%Y-%m-%d') IS NOT NULL)
  OR (regexp_matches(meet_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(meet_date, '%m/%d/%Y') IS NOT NULL),
  false)"""

SEASON_WEEK_SQL = "WITH " + DATED_SQL + """
SELECT league, athlete_id, team, meet_date, opponent, meet_day, week FROM dated"""

MEET_IDS_CTE = DATED_SQL + """,
teams AS (
  SELECT league, meet_day, team, max(CASE WHEN home_away = 'H' THEN 1 ELSE 0 END) AS is_host
  FROM dated GROUP BY ALL
),
days AS (
  SELECT league, meet_day, min(team) AS smallest_team,
         min(CASE WHEN is_host = 1 THEN team END) AS first_host
  FROM teams GROUP BY ALL
),
named AS (
  SELECT DISTINCT t.league, t.meet_day, t.team
  FROM teams t JOIN (SELECT DISTINCT league, meet_day, opponent FROM dated) o
    ON t.league = o.league AND t.meet_day = o.meet_day
  WHERE t.is_host = 0 AND strpos(o.opponent, t.team) > 0
),
meets AS (
  SELECT t.league, t.meet_day, t.team,
    CASE WHEN d.first_host IS NULL THEN strftime(t.meet_day, '%Y-%m-%d') || '_' || d.smallest_team
         WHEN t.is_host = 1 THEN strftime(t.meet_day, '%Y-%m-%d') || '_' || t.team
         WHEN n.team IS NOT NULL THEN strftime(t.meet_day, '%Y-%m-%d') || '_' || d.first_host
    END AS meet_id
  FROM teams t JOIN days d USING (league, meet_day)
  LEFT JOIN named n ON n.league = t.league AND n.meet_day = t.meet_day AND n.team = t.team
),
with_ids AS (
  SELECT d.*, m.meet_id FROM dated d
  JOIN meets m ON m.league = d.league AND m.meet_day = d.meet_day AND m.team = d.team
)"""

MEET_IDS_SQL = "WITH " + MEET_IDS_CTE + """
SELECT league, athlete_id, team, meet_date, opponent, meet_day, meet_id FROM with_ids"""

LONG_CTE = MEET_IDS_CTE + """,
long AS (
  SELECT league, athlete_id, name, team, meet_date, opponent, home_away, week, meet_day, meet_id,
         u.event, CASE WHEN isnan(u.score) THEN NULL ELSE u.score END AS score
  FROM with_ids,
  LATERAL (VALUES ('VT', vt), ('UB', ub), ('BB', bb), ('FX', fx), ('AA', aa)) AS u(event, score)
)"""

SCORES_LONG_SQL = "WITH " + LONG_CTE + """
SELECT league, athlete_id, team, meet_date, opponent, home_away, week, meet_day, meet_id, event, score
FROM long"""

CLEAN_CTE = LONG_CTE + """,
clean AS (
  SELECT l.league, l.athlete_id, l.name, l.team, l.home_away, l.week, l.meet_day, l.meet_id,
         l.event, l.score, f.venue_factor,
         CASE WHEN l.home_away = 'H' THEN l.score - f.venue_factor ELSE l.score END AS score_adj
  FROM long l LEFT JOIN home_factors f ON f.event = l.event
  WHERE l.athlete_id IS NOT NULL AND l.home_away IS NOT NULL AND l.week IS NOT NULL
    AND l.meet_day IS NOT NULL AND l.meet_id IS NOT NULL AND l.event IS NOT NULL
    AND l.score IS NOT NULL AND isfinite(l.score)
)"""

CLEAN_SCORES_SQL = "WITH " + CLEAN_CTE + """
SELECT * FROM clean"""

DISTINCT_ROSTER_SQL = """
SELECT DISTINCT league, athlete_id, name, team FROM meet_scores"""

DATA_FRESHNESS_SQL = "WITH " + DATED_SQL + """
SELECT league, max(week) AS latest_week, max(week) + 1 AS target_week, true AS fresh
FROM dated GROUP BY league"""

UPSERT_SCORE_COLLECTIONS_SQL = "WITH " + CURRENT_SCORES_SQL + """
SELECT meet_date, opponent, vt, ub, bb, fx, aa, home_away, team, athlete_id, name, league, collected_at
FROM current_rows"""


def attach_roster(facts: DataFrame, roster: DataFrame, how: str = "left") -> DataFrame:
    """Adds ``name`` and ``team`` by athlete id: a left join keeps facts without a roster entry,
    an inner join drops them. An athlete with several roster identities yields one row each."""
    r = roster.select("athlete_id", "name", "team")
    kept = [c for c in facts.columns if c not in ("name", "team")]
    return facts.select(*kept).join(r, "athlete_id", how)
