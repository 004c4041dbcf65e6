"""Typed readers for the input tables.

Every table lives as ``<root>/<name>.parquet``. Readers select the documented columns so that
Catalyst prunes the scan to what a job uses, and so that extra columns never leak into results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names of each input table, in their stored order.
TABLE_COLUMNS = {
    "meet_scores": (
        "meet_date", "opponent", "vt", "ub", "bb", "fx", "aa", "home_away", "team",
        "athlete_id", "name", "league", "collected_at",
    ),
    "price_pages": ("page_id", "league", "filter_event", "fetched_at", "names", "prices", "bios"),
    "schedule_lines": ("league", "week", "matchup"),
    "team_aliases": ("alias", "team"),
    "home_factors": ("event", "venue_factor"),
    "lineup_scenarios": ("scenario_id", "league", "week", "budget", "min_prob", "slots", "bench_price"),
    "status_overrides": ("override_id", "league", "week", "kind", "action", "teams_text"),
}

# Key of a scraped score row: a later collection of the same key replaces the earlier one.
COLLECTION_KEY = ("league", "athlete_id", "team", "meet_date", "opponent")


def table_path(root: str, name: str) -> str:
    """Location of a table inside a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its documented columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*TABLE_COLUMNS[name])


def meet_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scraped results: one row per athlete, meet and collection."""
    return read_table(spark, root, "meet_scores")


def price_pages(spark: SparkSession, root: str) -> DataFrame:
    """Saved price pages as aligned name, price and bio lists."""
    return read_table(spark, root, "price_pages")


def schedule_lines(spark: SparkSession, root: str) -> DataFrame:
    """Matchup text per league and week."""
    return read_table(spark, root, "schedule_lines")


def team_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Alternative team spellings and their canonical team."""
    return read_table(spark, root, "team_aliases")


def home_factors(spark: SparkSession, root: str) -> DataFrame:
    """Venue factor per event."""
    return read_table(spark, root, "home_factors")


def lineup_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Lineup requests: league, week, budget, gate, slots and bench price."""
    return read_table(spark, root, "lineup_scenarios")


def status_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Hand-entered corrections of the parsed schedule status."""
    return read_table(spark, root, "status_overrides")


# Spark DDL of every input table, used when a table arrives as headed CSV instead of Parquet.
TABLE_SCHEMAS = {
    "meet_scores": (
        "meet_date string, opponent string, vt double, ub double, bb double, fx double, aa double, "
        "home_away string, team string, athlete_id bigint, name string, league string, collected_at timestamp"
    ),
    "schedule_lines": "league string, week int, matchup string",
    "team_aliases": "alias string, team string",
    "home_factors": "event string, venue_factor double",
    "lineup_scenarios": (
        "scenario_id bigint, league string, week int, budget double, min_prob double, slots int, bench_price double"
    ),
    "status_overrides": (
        "override_id bigint, league string, week int, kind string, action string, teams_text string"
    ),
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_csv_table(spark: SparkSession, path: str, name: str, optional: bool = False) -> DataFrame:
    """Read a headed CSV with the table's fixed schema; empty cells are null.

    An ``optional`` table that does not exist reads as an empty frame of the same schema, so a
    missing lookup behaves like an empty one.
    """
    schema = TABLE_SCHEMAS[name]
    if optional and not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Overwrite a stage's output; with ``partition_by`` only the partitions present are replaced."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
