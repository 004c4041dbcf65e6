"""Jobs over saved web pages: score rows and drop-down choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymcast.sources import pages
from gymcast.sources.tables import table_path


def extract_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Score rows of all saved result pages, with the team and athlete each page shows."""
    return pages.extract_score_rows(spark.read.parquet(table_path(root, "result_pages")))


def extract_options(spark: SparkSession, root: str) -> DataFrame:
    """Team and athlete choices of all saved drop-down pages."""
    return pages.extract_options(spark.read.parquet(table_path(root, "menu_pages")))
