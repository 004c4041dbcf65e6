"""Schedules: matchup text -> team mentions -> canonical teams -> per-week team status.

Mentions come from ``split`` and ``explode`` over each line. Names are resolved with joins
against two small per-league dimension tables (valid teams, aliases); team status is an
aggregate of mentions right-joined to every valid team x scheduled week of its league, so
teams without a mention appear as byes. Hand-entered overrides are applied declaratively:
for each (league, week, flag) the latest non-``keep`` override decides the flag outright.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gymcast.functions.text import strip, without_trailing_score

# Status flags that overrides may set, by the override kind that names them.
OVERRIDE_FLAGS = {"bye": "is_bye", "double_header": "is_double", "home": "is_home"}
STATUS_COLUMNS = (
    "league", "week", "team", "meets", "home_meets", "is_home", "is_double", "is_bye",
)


def explode_matchups(lines: DataFrame) -> DataFrame:
    """One row per team mention: host and visitors of ``A, B @ C``, or neutral-site teams."""
    line = strip(F.col("matchup"))
    parts = F.split(line, " @ ", -1)
    has_at = F.instr(line, " @ ") > 0
    host = F.array(F.struct(strip(F.get(parts, 1)).alias("t"), F.lit(True).alias("h"), F.lit(False).alias("n")))
    visitors = F.transform(
        F.split(F.get(parts, 0), ",", -1),
        lambda p: F.struct(strip(p).alias("t"), F.lit(False).alias("h"), F.lit(False).alias("n")),
    )
    neutral = F.transform(
        F.split(line, ",", -1),
        lambda p: F.struct(
            strip(F.regexp_replace(p, r"\s*\([^()]*\)\s*$", "")).alias("t"),
            F.lit(False).alias("h"), F.lit(True).alias("n"),
        ),
    )
    mentions = (
        F.when(has_at & (F.size(parts) == 2), F.concat(host, visitors))
        .when(has_at, F.array().cast("array<struct<t:string,h:boolean,n:boolean>>"))
        .otherwise(neutral)
    )
    return lines.select("league", "week", F.explode(mentions).alias("_m")).select(
        "league", "week", F.col("_m.t").alias("team_text"), F.col("_m.h").alias("is_home"),
        F.col("_m.n").alias("neutral"),
    )


def valid_teams(collections: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per league, the distinct teams of its score rows, each replaced by its alias target."""
    # The alias table grows with the number of teams: adaptive execution broadcasts it by size.
    a = aliases.select("alias", F.col("team").alias("_target"))
    teams = collections.select("league", "team").distinct()
    return (
        teams.join(a, teams["team"] == a["alias"], "left")
        .select("league", F.coalesce("_target", "team").alias("team"))
        .distinct()
    )


def resolve_names(mentions: DataFrame, text_col: str, valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``team``: the canonical team of ``text_col`` in its league, or null.

    The text is stripped and loses a trailing decimal score; then an alias whose target is a
    valid team wins, else an exact valid team, else a valid team equal ignoring case (the
    smallest if several).
    """
    v = valid.select("league", "team")
    a = aliases.select(F.col("alias").alias("_t"), F.col("team").alias("_alias_target"))
    alias_ok = a.join(
        v.withColumnRenamed("team", "_alias_target").withColumn("_ok", F.lit(True)), "_alias_target"
    ).select("league", "_t", "_alias_target")
    exact = v.select("league", F.col("team").alias("_t"), F.col("team").alias("_exact"))
    folded = v.groupBy("league", F.lower("team").alias("_lt")).agg(F.min("team").alias("_nocase"))
    rows = mentions.withColumn("_t", without_trailing_score(F.col(text_col))).withColumn("_lt", F.lower("_t"))
    out = (
        rows.join(alias_ok, ["league", "_t"], "left")
        .join(exact, ["league", "_t"], "left")
        .join(folded, ["league", "_lt"], "left")
    )
    return out.withColumn("team", F.coalesce("_alias_target", "_exact", "_nocase")).drop(
        "_t", "_lt", "_alias_target", "_exact", "_nocase"
    )


def match_team_names(mentions: DataFrame, valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each schedule mention with its canonical team (or null)."""
    return resolve_names(mentions, "team_text", valid, aliases).select(
        "league", "week", "team_text", "is_home", "team"
    )


def team_status(matched: DataFrame, lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Every valid team x week of its league's schedule: meets, home meets and the three flags."""
    counts = (
        matched.filter(F.col("team").isNotNull())
        .groupBy("league", "week", "team")
        .agg(F.count("*").alias("meets"), F.count_if("is_home").alias("home_meets"))
    )
    weeks = lines.select("league", "week").distinct()
    grid = valid.join(weeks, "league")
    out = grid.join(counts, ["league", "week", "team"], "left").select(
        "league", "week", "team",
        F.coalesce("meets", F.lit(0)).cast("long").alias("meets"),
        F.coalesce("home_meets", F.lit(0)).cast("long").alias("home_meets"),
    )
    return out.select(
        *STATUS_COLUMNS[:5],
        (F.col("home_meets") > 0).alias("is_home"),
        (F.col("meets") >= 2).alias("is_double"),
        (F.col("meets") == 0).alias("is_bye"),
    )


def override_pieces(overrides: DataFrame, valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each comma-separated piece of each override's team list, resolved to a team or null."""
    pieces = overrides.select(
        "override_id", "league", "week", "kind", "action",
        F.explode_outer(F.split("teams_text", ",", -1)).alias("piece"),
    ).withColumn("piece", strip(F.col("piece")))
    return resolve_names(pieces, "piece", valid, aliases)


def override_rejects(overrides: DataFrame, valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pieces of hand-entered team lists that match no team of their league."""
    return override_pieces(overrides, valid, aliases).filter(
        F.col("piece").isNotNull() & F.col("team").isNull()
    ).select("override_id", "league", "week", "kind", "piece")


def apply_overrides(
    status: DataFrame, overrides: DataFrame, valid: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Team status after the overrides, applied in ``override_id`` order.

    ``clear`` and ``replace`` both decide a flag for every team of the league and week, so
    only the last such override per (league, week, kind) matters: the flag becomes true
    exactly for the teams that override names (none for ``clear``). ``keep`` changes nothing.
    """
    deciding = overrides.filter(F.col("action").isin("clear", "replace") & F.col("kind").isin(*OVERRIDE_FLAGS))
    last = deciding.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("league", "week", "kind").orderBy(F.col("override_id").desc()))
    ).filter(F.col("_rn") == 1).drop("_rn")
    named = (
        override_pieces(last, valid, aliases)
        .filter((F.col("action") == "replace") & F.col("team").isNotNull())
        .select("league", "week", "kind", "team")
        .distinct()
        .withColumn("_named", F.lit(True))
    )
    decided = last.select("league", "week", "kind")
    out = status
    for kind, flag in OVERRIDE_FLAGS.items():
        d = decided.filter(F.col("kind") == kind).select("league", "week").withColumn(f"_d_{kind}", F.lit(True))
        n = named.filter(F.col("kind") == kind).select("league", "week", "team", F.col("_named").alias(f"_n_{kind}"))
        out = (
            out.join(d, ["league", "week"], "left")
            .join(n, ["league", "week", "team"], "left")
            .withColumn(
                flag,
                F.when(F.col(f"_d_{kind}"), F.coalesce(F.col(f"_n_{kind}"), F.lit(False))).otherwise(F.col(flag)),
            )
            .drop(f"_d_{kind}", f"_n_{kind}")
        )
    return out.select(*STATUS_COLUMNS)


# Reference SQL (DuckDB) for the schedule tables.
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _s(expr: str) -> str:
    return _STRIP.format(x=expr)


SCHEDULE_CTE = """
ln AS (SELECT league, week, """ + _s("matchup") + """ AS line FROM schedule_lines),
at_lines AS (SELECT league, week, string_split(line, ' @ ') AS parts FROM ln WHERE strpos(line, ' @ ') > 0),
mentions AS (
  SELECT league, week, """ + _s("parts[2]") + """ AS team_text, true AS is_home, false AS neutral
  FROM at_lines WHERE len(parts) = 2
  UNION ALL
  SELECT league, week, """ + _s("v") + """, false, false
  FROM at_lines, LATERAL (SELECT unnest(string_split(parts[1], ',')) AS v) WHERE len(parts) = 2
  UNION ALL
  SELECT league, week, """ + _s("regexp_replace(p, '\\s*\\([^()]*\\)\\s*$', '')") + """, false, true
  FROM ln, LATERAL (SELECT unnest(string_split(line, ',')) AS p) WHERE strpos(line, ' @ ') = 0
),
valid AS (
  SELECT DISTINCT t.league, coalesce(a.team, t.team) AS team
  FROM (SELECT DISTINCT league, team FROM meet_scores) t LEFT JOIN team_aliases a ON a.alias = t.team
),
alias_ok AS (SELECT v.league, a.alias, a.team FROM team_aliases a JOIN valid v ON v.team = a.team),
nocase AS (SELECT league, lower(team) AS lt, min(team) AS team FROM valid GROUP BY league, lower(team)),
matched AS (
  SELECT m.league, m.week, m.team_text, m.is_home, coalesce(ao.team, ex.team, nc.team) AS team
  FROM (SELECT *, regexp_replace(""" + _s("team_text") + """, '\\s+[0-9]+\\.[0-9]+$', '') AS t FROM mentions) m
  LEFT JOIN alias_ok ao ON ao.league = m.league AND ao.alias = m.t
  LEFT JOIN valid ex ON ex.league = m.league AND ex.team = m.t
  LEFT JOIN nocase nc ON nc.league = m.league AND nc.lt = lower(m.t)
),
counts AS (
  SELECT league, week, team, count(*) AS meets, count(*) FILTER (WHERE is_home) AS home_meets
  FROM matched WHERE team IS NOT NULL GROUP BY league, week, team
),
status AS (
  SELECT v.league, w.week, v.team, coalesce(c.meets, 0) AS meets, coalesce(c.home_meets, 0) AS home_meets,
         coalesce(c.home_meets, 0) > 0 AS is_home, coalesce(c.meets, 0) >= 2 AS is_double,
         coalesce(c.meets, 0) = 0 AS is_bye
  FROM valid v JOIN (SELECT DISTINCT league, week FROM schedule_lines) w ON w.league = v.league
  LEFT JOIN counts c ON c.league = v.league AND c.week = w.week AND c.team = v.team
)"""

EXPLODE_MATCHUPS_SQL = "WITH " + SCHEDULE_CTE + "\nSELECT * FROM mentions"

MATCH_TEAM_NAMES_SQL = "WITH " + SCHEDULE_CTE + "\nSELECT * FROM matched"

TEAM_STATUS_SQL = "WITH " + SCHEDULE_CTE + "\nSELECT * FROM status"


def _flag_sql(kind: str, flag: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM last_ov l WHERE l.league = s.league AND l.week = s.week AND l.kind = '{kind}') "
        f"THEN EXISTS (SELECT 1 FROM named n WHERE n.league = s.league AND n.week = s.week AND n.kind = '{kind}' "
        f"AND n.team = s.team) ELSE s.{flag} END AS {flag}"
    )


STATUS_OVERRIDES_SQL = "WITH " + SCHEDULE_CTE + """,
ov AS (SELECT * FROM status_overrides
       WHERE action IN ('clear', 'replace') AND kind IN ('bye', 'double_header', 'home')),
last_ov AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY league, week, kind ORDER BY override_id DESC) AS rn FROM ov)
  WHERE rn = 1
),
pieces AS (
  SELECT l.league, l.week, l.kind, l.action,
         regexp_replace(""" + _s(_s("p")) + """, '\\s+[0-9]+\\.[0-9]+$', '') AS t
  FROM last_ov l, LATERAL (SELECT unnest(string_split(l.teams_text, ',')) AS p)
),
named AS (
  SELECT DISTINCT p.league, p.week, p.kind, coalesce(ao.team, ex.team, nc.team) AS team
  FROM pieces p
  LEFT JOIN alias_ok ao ON ao.league = p.league AND ao.alias = p.t
  LEFT JOIN valid ex ON ex.league = p.league AND ex.team = p.t
  LEFT JOIN nocase nc ON nc.league = p.league AND nc.lt = lower(p.t)
  WHERE p.action = 'replace' AND coalesce(ao.team, ex.team, nc.team) IS NOT NULL
)
SELECT s.league, s.week, s.team, s.meets, s.home_meets, """ + ", ".join(
    _flag_sql(k, f) for k, f in (("home", "is_home"), ("double_header", "is_double"), ("bye", "is_bye"))
) + "\nFROM status s"
