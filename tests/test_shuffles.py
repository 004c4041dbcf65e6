"""Score rows are placed once: later steps read them as they lie, or move only what they need."""

from __future__ import annotations

from gymcast.operators import cleaning, lineups, participation, past_weeks
from gymcast.plans import scores
from gymcast.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_meets_are_joined_without_a_shuffle_of_the_score_rows(spark, small_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(scores.with_meet_ids(spark, small_root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 1
    rows, meets = plan.split("Exchange")
    assert "opponent" in rows and "Bucketed: true" in rows and "opponent" not in meets


def test_placed_rows_are_the_current_ones(spark):
    # Made-up rows: two spellings of one day, a correction of the first row, and a date that is none.
    rows = [
        ("2026-01-09", "Birch", 9.1, 1, 1), ("2026-01-09", "Birch", 9.2, 1, 2), ("01/09/2026", "Birch", 9.3, 1, 1),
        ("soon", "Birch", 9.4, 1, 1), ("soon", "Birch", 9.5, 1, 3), (None, None, 9.6, None, 1),
    ]
    raw = spark.createDataFrame(
        [(d, o, v, None, None, None, None, "H", "Alder", a, "Ada", "North", c) for d, o, v, a, c in rows],
        tables.TABLE_SCHEMAS["meet_scores"].replace("collected_at timestamp", "collected_at long"),
    ).selectExpr("* except (collected_at)", "timestamp_seconds(collected_at) collected_at")
    placed = cleaning.current_by_team_day(raw, 3)
    assert _plan(placed).count("Exchange") == 1
    wanted = cleaning.with_meet_day(cleaning.current_scores(raw))
    assert placed.columns == wanted.columns
    assert sorted(map(str, placed.collect())) == sorted(map(str, wanted.collect()))
    assert placed.count() == 4


def test_seasons_are_gathered_before_they_are_spread_over_target_weeks(spark):
    # Made-up scores: athlete 2 changes team, athlete 3 competes for nobody, and week 9 is after every target.
    rows = [(1, "Alder", "VT", 1), (1, "Alder", "UB", 3), (2, "Birch", "VT", 2), (2, "Alder", "VT", 4), (3, None, "VT", 4), (3, None, "FX", 9)]
    clean = spark.createDataFrame(rows, "athlete_id long, team string, event string, week int")
    got = past_weeks.attendance_before(clean, [3, 5], outcome=True)
    plan = _plan(got)
    assert "Generate explode" not in plan.split("REPARTITION_BY_COL")[-1]
    found = {(r.target_week, r.athlete_id, r.event): (r.weeks, r.team_weeks, r.competed) for r in got.collect()}
    assert len(found) == 5 * 5
    assert found[3, 1, "VT"] == (0b1, 0b1, False) and found[3, 1, "UB"] == (0, 0b1, True)
    assert found[3, 2, "VT"] == (0b10, 0b10, False) and found[5, 2, "VT"] == (0b1010, 0b1111, False)
    assert found[5, 1, "UB"] == (0b100, 0b1111, False) and found[5, 3, "FX"] == (0, 0b1000, False)


def test_lineup_inputs_read_an_athletes_scores_where_they_lie(spark, small_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = scores.stored_clean_rows(spark, small_root)
        weeks = spark.createDataFrame([(3,), (5,)], "target_week int")
        form = _plan(past_weeks.series_before(clean, [3, 5]))
        chances = _plan(participation.next_participation_features_for(clean, weeks))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert form.count("Exchange") == form.count("BroadcastExchange")
    assert "hashpartitioning(athlete_id" not in chances


def test_candidates_are_athletes_with_every_input(spark):
    # Made-up athletes: 2 has no price on the vault, 3 no form, and 4 is in a league without a target week.
    targets = spark.createDataFrame([("North", 3), ("North", 5)], "league string, week int")
    roster = spark.createDataFrame([("North" if a < 4 else "South", a, n, "Alder") for a in (1, 2, 3, 4) for n in ("Zoe", "Ada")], "league string, athlete_id long, name string, team string")
    form = spark.createDataFrame([(w, a, "VT", 9.5) for w in (3, 5) for a in (1, 2, 4)], "target_week int, athlete_id long, event string, prior_mean double")
    chance = spark.createDataFrame([(w, a, "VT", 0.5) for w in (3, 5) for a in (1, 2, 3, 4)], "target_week int, athlete_id long, event string, prior_rate double")
    prices = spark.createDataFrame([("North", 1, "VT", 1500.0), ("North", 1, "AA", 9.0), ("North", 2, "UB", 9.0), ("North", 3, "VT", 9.0), ("South", 4, "VT", 9.0)], "league string, athlete_id long, event string, price double")
    got = lineups.stand_in_candidates(targets, roster, form, chance, prices)
    assert sorted(map(tuple, got.collect())) == [("North", w, 1, "VT", "Ada", "Alder", 9.5, 0.5, 1500.0) for w in (3, 5)]
