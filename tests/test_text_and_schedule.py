"""Names, price pages and schedules on small hand-made inputs."""

from __future__ import annotations

import pytest

from gymcast.functions.text import fold_text
from gymcast.operators import pricing, schedule


def test_fold_examples_and_laws():
    assert fold_text("Zoë") == "Zoe"
    assert fold_text("Søren") == "Soren"
    assert fold_text("O’Neil") == "O'Neil"
    assert fold_text("Æsa ßtraße – Ørn") == "AEsa sstrasse - Orn"
    for name in ("Zoë", "Søren", "O’Neil", "Ana Laen-Bleadale"):
        assert fold_text(fold_text(name)) == fold_text(name)
    assert fold_text("Plain Name") == "Plain Name"


def _pages(spark, rows):
    return spark.createDataFrame(
        rows,
        "page_id long, league string, filter_event string, fetched_at timestamp, names array<string>, "
        "prices array<string>, bios array<string>",
    )


def test_listing_parse_and_price_rules(spark):
    # Made-up listings: tagged and untagged labels, a blank name, unreadable prices, short lists.
    pages = _pages(spark, [
        (1, "L", "VT", None,
         ["Ada Moss (VT)", "  ", "Bo Lind", " Cy Dahl (UB) ", "Dee Ek (VT)", "Extra"],
         ["$6,250", "$1,000", "TBD", "$1,500", ""],
         ["Senior - Alder - East", "x", "Birch", "Junior - Cedar - North - More", "Senior - Dogwood - West"]),
        (2, "L", "UB", None, None, ["$1"], ["b"]),
    ])
    listings = pricing.extract_listings(pages).orderBy("position").collect()
    assert [r.position for r in listings] == [1, 3, 4, 5]
    assert listings[2].label == "Cy Dahl (UB)"
    prices = {r.position: r for r in pricing.build_price_list(pages).collect()}
    assert set(prices) == {1, 4}
    first = prices[1]
    assert (first.name, first.event, first.class_year, first.team, first.price) == ("Ada Moss", "VT", "Senior", "Alder", 6250.0)
    four = prices[4]
    assert (four.name, four.event, four.class_year, four.team) == ("Cy Dahl", "UB", "", "Junior - Cedar - North - More")
    assert {r.position for r in pricing.unpriced_listings(pages).collect()} == {3, 5}
    audit = {r.page_id: r for r in pricing.listing_audit(pages).collect()}
    assert audit[1].count_mismatch and audit[1].n_names == 6 and audit[1].n_prices == 5
    assert audit[1].tagged == 2 and audit[1].filter_suspect
    assert audit[2].n_names == 0 and not audit[2].filter_suspect


def test_schedule_status_example(spark):
    # Made-up teams: Alder, Birch, Cedar, Dogwood and Elm are the valid teams of league L.
    lines = spark.createDataFrame(
        [("L", 3, "Alder, birch @ Cedar 196.2500"), ("L", 3, "Alder, Dogwood (Classic)"),
         ("L", 3, "X @ Y @ Z"), ("L", 3, "U. Elmwood, Alder @ Cedar")],
        "league string, week int, matchup string",
    )
    scores = spark.createDataFrame(
        [("L", t) for t in ("Alder", "Birch", "Cedar", "Dogwood", "Elm", "Fir")], "league string, team string"
    )
    aliases = spark.createDataFrame([("Fir", "Elm"), ("U. Elmwood", "Ghost")], "alias string, team string")
    valid = schedule.valid_teams(scores, aliases)
    assert sorted(r.team for r in valid.collect()) == ["Alder", "Birch", "Cedar", "Dogwood", "Elm"]
    mentions = schedule.explode_matchups(lines)
    assert mentions.count() == 8
    matched = schedule.match_team_names(mentions, valid, aliases)
    status = {r.team: r for r in schedule.team_status(matched, lines, valid).collect()}
    assert status["Alder"].is_double and status["Alder"].meets == 3
    assert status["Cedar"].is_home and status["Cedar"].home_meets == 2
    assert status["Birch"].meets == 1 and not status["Birch"].is_bye
    assert status["Elm"].is_bye and status["Elm"].meets == 0
    unmatched = [r.team_text for r in matched.collect() if r.team is None]
    assert unmatched == ["U. Elmwood"]


def test_overrides_last_decision_wins(spark):
    status = spark.createDataFrame(
        [("L", 3, t, 1, 0, False, False, False) for t in ("Alder", "Birch", "Cedar")],
        "league string, week int, team string, meets long, home_meets long, is_home boolean, "
        "is_double boolean, is_bye boolean",
    )
    valid = spark.createDataFrame([("L", t) for t in ("Alder", "Birch", "Cedar")], "league string, team string")
    aliases = spark.createDataFrame([], "alias string, team string")
    overrides = spark.createDataFrame(
        [(1, "L", 3, "home", "replace", "alder, Birch"), (2, "L", 3, "home", "keep", None),
         (3, "L", 3, "home", "replace", " cedar ,Nobody"), (4, "L", 3, "bye", "replace", "Birch"),
         (5, "L", 3, "bye", "clear", None)],
        "override_id long, league string, week int, kind string, action string, teams_text string",
    )
    out = {r.team: r for r in schedule.apply_overrides(status, overrides, valid, aliases).collect()}
    assert [out[t].is_home for t in ("Alder", "Birch", "Cedar")] == [False, False, True]
    assert not any(out[t].is_bye for t in out)
    rejects = schedule.override_rejects(overrides, valid, aliases).collect()
    assert [(r.override_id, r.piece) for r in rejects] == [(3, "Nobody")]


@pytest.mark.parametrize("text,want", [("Alder 196.2500", "Alder"), ("  Alder  ", "Alder"), ("Alder 2", "Alder 2")])
def test_trailing_score_removal(spark, text, want):
    from pyspark.sql import functions as F

    from gymcast.functions.text import without_trailing_score

    got = spark.createDataFrame([(text,)], "t string").select(without_trailing_score(F.col("t")).alias("x")).first().x
    assert got == want


def test_csv_round_trip_and_optional_table(spark, tmp_path):
    from gymcast.sources.tables import read_csv_table, write_table

    # Made-up factors; one cell left empty.
    df = spark.createDataFrame([("VT", 0.01), ("UB", None)], "event string, venue_factor double")
    path = str(tmp_path / "factors")
    write_table(df, path, "csv")
    back = {r.event: r.venue_factor for r in read_csv_table(spark, path, "home_factors").collect()}
    assert back == {"VT": 0.01, "UB": None}
    assert read_csv_table(spark, str(tmp_path / "absent"), "team_aliases", optional=True).count() == 0


def test_link_texts(spark):
    from gymcast.sources.pages import extract_links

    # A made-up schedule page.
    html = '<a class="m">Alder, Birch @ Cedar</a><a class="m"> </a><a href="x"><b>Dogwood</b> &amp; Elm (Classic)</a>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.text for r in extract_links(pages).orderBy("position").collect()] == [
        "Alder, Birch @ Cedar", "Dogwood & Elm (Classic)",
    ]
    assert [r.text for r in extract_links(pages, "m").collect()] == ["Alder, Birch @ Cedar"]
