"""Saved result and drop-down pages, and stages that follow changes in a table's files."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from gymcast.plans.staging import staged
from gymcast.sources import pages

# A page made up for this test.
PAGE = """<select id="team_filter"><option value="">Choose</option><option value="7" selected>A &amp; B</option></select>
<select id="gymnast_filter"><option value="12" selected> S&oslash;ren <option value="13">Ann</option></select>
<div class="rt-tr"><div>Date</div></div>
<div class="rt-tr -odd"><div>2026-01-03</div><div><a href="#">X, Y</a></div><div>190.1</div><div>9.5</div><div></div><div>&nbsp;</div><div>DNS</div><div></div><div> H </div></div>"""


def test_result_page(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id long, html string")
    (row,) = pages.extract_score_rows(df).collect()
    assert row.asDict() == {
        "page_id": 1, "meet_date": "2026-01-03", "opponent": "X, Y", "vt": 9.5, "ub": None, "bb": None, "fx": None, "aa": None,
        "home_away": "H", "team": "A & B", "athlete_id": 12, "name": "Søren",
    }
    options = {(r["kind"], r["id"], r["label"]) for r in pages.extract_options(df).collect()}
    assert options == {("team", "7", "A & B"), ("athlete", "12", "Søren"), ("athlete", "13", "Ann")}


def test_the_row_saved_last_replaces_earlier_ones(spark):
    when = datetime(2026, 1, 5)
    later = PAGE.replace(">9.5<", ">9.7<").replace("DNS", "1e1")
    saved = [(1, "a", when, PAGE), (3, "a", when, later), (2, "a", when, PAGE), (9, "a", datetime(2026, 1, 4), PAGE),
             (4, "b", when, PAGE.replace('"12"', '"x12"')), (5, "b", when, None)]
    schema = "page_id long, league string, saved_at timestamp, html string"
    for order in (saved, saved[::-1] + saved):
        rows = pages.result_rows(spark.createDataFrame(order, schema), "page_id", "league", "saved_at")
        (row,) = pages.latest_scores(rows).collect()
        assert (row.vt, row.fx, row.athlete_id, row.league, row.collected_at) == (9.7, None, 12, "a", when)


def test_a_changed_file_deep_in_a_table_is_staged_anew(spark):
    root = tempfile.mkdtemp(prefix="gymcast-stage-")
    path = os.path.join(root, "t.parquet")
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(path)
    build = lambda: spark.read.parquet(path)
    assert staged(spark, root, "copy", ("t",), build).count() == 4
    spark.range(3).write.mode("append").parquet(os.path.join(path, "part=1"))
    assert staged(spark, root, "copy", ("t",), build).count() == 7
