"""Distributed row positions equal a plain window, also when one group dominates."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from gymcast.functions.ranking import row_positions


def test_positions_match_row_number_under_adaptive_execution(spark):
    # One group holds most rows, with ties in the score broken by id; other columns are carried along.
    df = spark.range(300_000).select(
        F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("grp"),
        "id", (F.xxhash64("id") % 997).cast("double").alias("score"), F.sha2(F.col("id").cast("string"), 256).alias("name"),
    )
    order = [F.col("score").desc(), F.col("id")]
    got = row_positions(df, ["grp"], order, "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert got.count() == 300_000
    assert got.select("id", "name", "pos").exceptAll(want.select("id", "name", "pos")).isEmpty()


def test_rows_without_a_group_are_ranked_too(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "grp string, id long")
    got = {(r["grp"], r["id"]): r["pos"] for r in row_positions(df, ["grp"], [F.col("id")], "pos").collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 3): 1}
