"""Score collections: the latest collection of each scraped row wins.

Scores are scraped again and again; a later collection of a row replaces the earlier one, and
exact repeats collapse. The reduction is an aggregate keyed by the collection key, so Spark
combines repeats map-side before the shuffle, and the result does not depend on how the
collections were split into batches or in which order they arrive.

The persisted form is plain Parquet with a partition for each batch. A batch that is written again
replaces its own partition and no other, so a batch repeated after a stop changes nothing. Reading
takes the latest row of each key. To shorten a store of many batches, write what it reads as the
first batch of a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.sources.tables import COLLECTION_KEY, TABLE_COLUMNS, TABLE_SCHEMAS

SCORE_COLUMNS = TABLE_COLUMNS["meet_scores"]
SCORE_DDL = TABLE_SCHEMAS["meet_scores"]
_PAYLOAD = tuple(c for c in SCORE_COLUMNS if c not in COLLECTION_KEY and c != "collected_at")


def _row_struct() -> F.Column:
    # collected_at first, so the struct maximum is the latest collection; the remaining
    # fields only make the choice among rows collected at the same instant deterministic.
    return F.struct("collected_at", *_PAYLOAD)


def latest_per_key(collections: DataFrame, *derived: str) -> DataFrame:
    """One row per collection key: the row with the greatest ``collected_at``, columns unchanged.

    Grouping treats null keys as equal, as the key comparison requires. Columns ``derived`` from the key are kept.
    """
    reduced = collections.groupBy(*COLLECTION_KEY, *derived).agg(F.max(_row_struct()).alias("_row"))
    return reduced.select(
        *[F.col(c) if c in COLLECTION_KEY else F.col(f"_row.{c}").alias(c) for c in SCORE_COLUMNS], *derived
    )


def merge_collections(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the current table and flag what happened to each key.

    Adds ``change``: ``inserted`` for a new key, ``replaced`` when the batch brought a later
    row, ``unchanged`` otherwise. The winner is the same as :func:`latest_per_key` over all rows.
    """
    new = batch.select(*SCORE_COLUMNS).withColumn("_old", F.lit(False))
    both = current.select(*SCORE_COLUMNS).withColumn("_old", F.lit(True)).unionByName(new)
    row = _row_struct()
    merged = both.groupBy(*COLLECTION_KEY).agg(
        F.max(row).alias("_row"),
        F.max(F.when(F.col("_old"), row)).alias("_prev"),
    )
    change = (
        F.when(F.col("_prev").isNull(), F.lit("inserted"))
        .when(F.col("_prev").eqNullSafe(F.col("_row")), F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return merged.select(
        *[F.col(c) if c in COLLECTION_KEY else F.col(f"_row.{c}").alias(c) for c in SCORE_COLUMNS],
        change.alias("change"),
    )


def create_store(spark: SparkSession, store: str) -> None:
    """Makes sure that the store's folder exists; its rows stay."""
    spark.createDataFrame([], f"{SCORE_DDL}, batch string").write.mode("append").partitionBy("batch").parquet(store)


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{SCORE_DDL}, batch string").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current table of a score store."""
    return latest_per_key(_stored_rows(spark, store))


def add_batch(store: str, batch: DataFrame, name: str) -> None:
    """Adds a batch to a store, in place of an earlier one of that name."""
    named = batch.select(*SCORE_COLUMNS).withColumn("batch", F.lit(name))
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(store)


def merge_into_store(spark: SparkSession, store: str, batch: DataFrame, name: str | None = None) -> dict[str, int]:
    """Adds ``batch`` to the store and counts the keys that it ``inserted``, ``replaced`` or left ``unchanged``.

    A batch without a ``name`` gets one of its own. Merging a named batch again replaces it.
    """
    name = name or uuid.uuid4().hex
    create_store(spark, store)
    add_batch(store, batch, name)
    rows = _stored_rows(spark, store)
    changes = merge_collections(rows.filter(F.col("batch") != name), rows.filter(F.col("batch") == name))
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    return {k: int(counts.get(k, 0)) for k in ("inserted", "replaced", "unchanged")}
