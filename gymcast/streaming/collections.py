"""Streaming ingestion of score collections into the current-score store.

Collections arrive as Parquet files in a folder. Each micro-batch becomes a batch of the store, named
after the stream's checkpoint and its own number. A batch replayed after a restart replaces itself, so
nothing is counted twice, and the checkpoint records which files were read, so nothing is lost.

No watermark is used on purpose: late rows (collected weeks after the meet) and corrections
must replace earlier versions whenever they arrive, and the store itself is the state, so no
row ever ages out. Because reading keeps the greatest ``collected_at`` per key, the final
table does not depend on how the input was split into batches or in which order they came.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gymcast.sources.collections import SCORE_COLUMNS, add_batch, create_store, read_store

SCORE_SCHEMA = (
    "meet_date string, opponent string, vt double, ub double, bb double, fx double, aa double, "
    "home_away string, team string, athlete_id bigint, name string, league string, collected_at timestamp"
)


def _source(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A stream source must be a folder: a single file is read from its folder by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def start_ingest(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source`` (a Parquet file or a folder of them) into ``store``."""
    folder, name = _source(spark, source)
    reader = spark.readStream.schema(SCORE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder).select(*SCORE_COLUMNS)
    create_store(spark, store)
    source_key = sha256(checkpoint.encode()).hexdigest()[:16]

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(store, batch, f"{source_key}-{batch_id}")

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Ingest everything present now, wait for it, and return the current score table."""
    query = start_ingest(spark, source, store, checkpoint, files_per_batch)
    query.awaitTermination()
    return read_store(spark, store)
