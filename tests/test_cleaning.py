"""Cleaning chain against DuckDB reference queries and hand-made cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gymcast.functions.calendar import parse_meet_day, season_week
from gymcast.operators import cleaning
from gymcast.plans import scores
from tests.conftest import assert_matches_sql


def test_season_week_examples(spark):
    df = spark.createDataFrame(
        [("2025-12-29",), ("2025-12-30",), ("2026-01-05",), ("2026-01-06",), ("01/06/2026",),
         ("junk",), ("2026-02-30",), ("",), (None,), (" 2026-01-06",)],
        "meet_date string",
    )
    out = df.select("meet_date", parse_meet_day("meet_date").alias("d")).select(
        "meet_date", "d", season_week("d").alias("w")
    ).collect()
    got = {r.meet_date: (r.d, r.w) for r in out}
    assert got["2025-12-29"][1] == 0
    assert got["2025-12-30"][1] == 1
    assert got["2026-01-05"][1] == 1
    assert got["2026-01-06"][1] == 2
    assert got["01/06/2026"] == (dt.date(2026, 1, 6), 2)
    for bad in ("junk", "2026-02-30", "", None, " 2026-01-06"):
        assert got[bad] == (None, None)


def test_meet_ids_hosts_neutral_and_substrings(spark):
    # Made-up teams: Alder and Birch host on day 1; Cedar names Birch, Dogwood names nobody;
    # "Elm" occurs inside "Elm State", the text of a visitor on day 2, which has no host.
    rows = [
        ("2026-01-06", "Birch", "H", "Alder"),
        ("2026-01-06", "Alder, Cedar", "H", "Birch"),
        ("2026-01-06", "Birch", "A", "Cedar"),
        ("2026-01-06", "Nobody", "A", "Dogwood"),
        ("2026-01-13", "Elm State", "N", "Fir"),
        ("2026-01-13", "Fir", "A", "Elm State"),
        ("2026-01-20", "Ash", "A", "Ash"),
    ]
    df = spark.createDataFrame(
        [(d, o, 9.5, None, None, None, None, h, t, i, f"n{i}", "L", dt.datetime(2026, 2, 1))
         for i, (d, o, h, t) in enumerate(rows)],
        "meet_date string, opponent string, vt double, ub double, bb double, fx double, aa double, "
        "home_away string, team string, athlete_id bigint, name string, league string, collected_at timestamp",
    )
    out = {r.team + r.meet_date: r.meet_id for r in cleaning.with_meet_ids(cleaning.dated_scores(df)).collect()}
    assert out["Alder2026-01-06"] == "2026-01-06_Alder"
    assert out["Birch2026-01-06"] == "2026-01-06_Birch"
    assert out["Cedar2026-01-06"] == "2026-01-06_Alder"
    assert out["Dogwood2026-01-06"] is None
    assert out["Fir2026-01-13"] == "2026-01-13_Elm State"
    assert out["Elm State2026-01-13"] == "2026-01-13_Elm State"
    assert out["Ash2026-01-20"] == "2026-01-20_Ash"


def test_current_rows_latest_wins(spark):
    base = ("2026-01-06", "X", 9.5, None, None, None, None, "H", "T", 1, "A", "L")
    df = spark.createDataFrame(
        [base + (dt.datetime(2026, 1, 7),), base + (dt.datetime(2026, 1, 7),),
         base[:2] + (9.7,) + base[3:] + (dt.datetime(2026, 1, 9),),
         (None,) + base[1:] + (dt.datetime(2026, 1, 7),), (None,) + base[1:] + (dt.datetime(2026, 1, 8),)],
        "meet_date string, opponent string, vt double, ub double, bb double, fx double, aa double, "
        "home_away string, team string, athlete_id bigint, name string, league string, collected_at timestamp",
    )
    out = cleaning.current_scores(df).collect()
    assert len(out) == 2
    by_date = {r.meet_date: r for r in out}
    assert by_date["2026-01-06"].vt == 9.7
    assert by_date[None].collected_at == dt.datetime(2026, 1, 8)


def test_upsert_matches_sql(spark, mid_root):
    assert_matches_sql(scores.upsert_score_collections(spark, mid_root), mid_root, cleaning.UPSERT_SCORE_COLLECTIONS_SQL)


def test_season_week_matches_sql(spark, mid_root):
    assert_matches_sql(scores.season_week(spark, mid_root), mid_root, cleaning.SEASON_WEEK_SQL)


def test_meet_ids_match_sql(spark, mid_root):
    assert_matches_sql(scores.meet_ids(spark, mid_root), mid_root, cleaning.MEET_IDS_SQL)


def test_scores_long_matches_sql(spark, small_root):
    assert_matches_sql(scores.scores_long(spark, small_root), small_root, cleaning.SCORES_LONG_SQL)


def test_clean_scores_matches_sql(spark, mid_root):
    df = scores.clean_scores(spark, mid_root)
    assert_matches_sql(df, mid_root, cleaning.CLEAN_SCORES_SQL)
    # Only home rows differ between the raw and the adjusted score.
    assert df.filter((F.col("home_away") != "H") & (F.col("score") != F.col("score_adj"))).count() == 0


def test_roster_and_freshness_match_sql(spark, mid_root):
    assert_matches_sql(scores.distinct_roster(spark, mid_root), mid_root, cleaning.DISTINCT_ROSTER_SQL)
    assert_matches_sql(scores.data_freshness(spark, mid_root), mid_root, cleaning.DATA_FRESHNESS_SQL)


def test_teams_without_a_venue_flag_join_the_host_they_are_named_by(spark):
    from datetime import date

    from gymcast.operators.cleaning import meet_table

    day = date(2026, 1, 10)
    rows = spark.createDataFrame(
        [("L", day, "Aton", "H", "Beford"), ("L", day, "Beford", None, "Aton")],
        "league string, meet_day date, team string, home_away string, opponent string",
    )
    assert {r["team"]: r["meet_id"] for r in meet_table(rows).collect()} == {"Aton": "2026-01-10_Aton", "Beford": "2026-01-10_Aton"}


def test_rows_without_an_adjusted_score_stay_in_their_series(spark):
    from gymcast.operators.features import series_size_filter

    rows = [(1, "VT", w, "m", None if w == 4 else 9.5) for w in range(1, 5)] + [(2, "VT", w, "m", None if w == 3 else 9.5) for w in range(1, 4)]
    clean = spark.createDataFrame(rows, "athlete_id long, event string, week int, meet_id string, score_adj double")
    assert sorted(r["athlete_id"] for r in series_size_filter(clean).collect()) == [1, 1, 1, 1]
