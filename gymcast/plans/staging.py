"""Stage outputs written once per run and read back as Parquet.

Long jobs (cleaning feeds features, which feed candidates, which feed lineups) would otherwise
re-derive every upstream step inside each downstream plan, and the plans would grow with every
layer. A staged step is written to ``<spark.checkpoint.dir>/stages/<run>/<name>`` and read
back, which cuts the lineage (a lost executor recomputes from the files, not from the raw
tables) and gives the optimizer real file sizes, so small stage tables are broadcast by
Spark's own size check and large ones are shuffled.

A stage may be written in buckets: later groupings and joins on the bucket columns then read the
files as they lie, without a shuffle of the stage's rows. Such a stage is a table of the session's catalog.

Each stage is keyed by the session, the table folder and the stamps of all files of the
input tables it reads, so a changed input is staged afresh. Nothing is ever deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gymcast.session import shared_dir
from gymcast.sources.tables import table_path

_RUN = uuid.uuid4().hex[:12]
_MEMO: dict[tuple, DataFrame] = {}

# Bytes of input files per bucket: few enough to sort the rows of a bucket in the memory of one task.
BUCKET_BYTES = 16 << 20
MIN_BUCKETS = 8

# Stages are written once and can be many times larger than what is read for a result.
CODEC = "zstd"


def _stamp(spark: SparkSession, root: str, inputs: Sequence[str]) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in inputs:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            out.append((name, status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return tuple(sorted(out))


def staged(
    spark: SparkSession, root: str, name: str, inputs: Sequence[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """The output of ``build()``, written once per (session, folder, input stamps) and read back."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name, _stamp(spark, root, inputs))
    df = _MEMO.get(key)
    if df is None:
        path = f"{shared_dir(spark)}/stages/{_RUN}/{name}-{uuid.uuid4().hex[:8]}"
        build().write.parquet(path, compression=CODEC)
        df = spark.read.parquet(path)
        _MEMO[key] = df
    return df


def staged_in_buckets(
    spark: SparkSession, root: str, name: str, inputs: Sequence[str], by: Sequence[str], build: Callable[[int], DataFrame]
) -> DataFrame:
    """The output of ``build(n)``, written once in ``n`` buckets of the columns ``by`` and read back.

    ``build`` returns its rows in ``n`` partitions of those columns, so that each bucket is one file.
    """
    stamp = _stamp(spark, root, inputs)
    key = (spark.sparkContext.applicationId, root.rstrip("/"), name, stamp)
    if key not in _MEMO:
        n = max(MIN_BUCKETS, -(-sum(length for *_, length in stamp) // BUCKET_BYTES))
        table = f"{name}_{uuid.uuid4().hex}"
        path = f"{shared_dir(spark)}/stages/{_RUN}/{table}"
        build(n).write.format("parquet").bucketBy(n, *by).options(path=path, compression=CODEC).saveAsTable(table)
        _MEMO[key] = spark.table(table)
    return _MEMO[key]
