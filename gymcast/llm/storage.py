"""Intermediate tables of an operator, written once to the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gymcast.session import shared_dir


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Writes a table to the shared folder and reads it back.

    Later steps then start from files that outlive any executor, and joins on the table can be
    planned by its measured size and split where a key is frequent. Tasks read the files by row groups;
    ``group_rows`` bounds the rows of one, for tables whose rows are megabytes long.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"
    options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
