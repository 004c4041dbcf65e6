"""Row positions within groups that stay distributed when one group is very large."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gymcast.session import shared_dir


def row_positions(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Adds ``name`` = row_number() over (partition by ``keys`` order by ``order``).

    A plain window puts a whole group in one task. Here the rows are range-partitioned on
    (keys, order), so a large group spreads over many partitions in order; each row gets its
    position inside its (partition, group) slice, and a small table of slice sizes, summed over
    the earlier partitions of the group, gives the offset to add. ``order`` must be a total
    order within each group (end it with a unique column).

    The dealt rows are written to the shared folder together with their partition number. Both
    steps read these files, so they agree on which rows a partition holds however Spark plans them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/positions/{uuid.uuid4().hex}"
    df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    sizes = ranged.groupBy("_pid", *keys).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    keyed = ["_pid", *keys]
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keyed]
    position = (F.col("_local") + F.col("_offset")).cast("int").alias(name)
    return local.alias("l").join(offsets.alias("o"), same).select(*[F.col(f"l.{c}") for c in df.columns], position)


def sums_before(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Adds ``before_<column>`` for each column: its sum over the rows of the group with a smaller ``order``.

    ``order`` must differ within each group. Like :func:`row_positions`, this spreads a large group over many
    tasks: each sums its own range of the order, and a small table of totals per range gives what came before.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/positions/{uuid.uuid4().hex}"
    df.repartitionByRange(*[F.col(k) for k in keys], F.col(order)).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    inside = Window.partitionBy("_pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"before_{c}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in columns})
    totals = ranged.groupBy("_pid", *keys).agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in columns])
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}")) for k in ("_pid", *keys)]
    added = [(F.col(f"l.before_{c}") + F.col(f"o.before_{c}")).alias(f"before_{c}") for c in columns]
    return local.alias("l").join(offsets.alias("o"), same).select(*[F.col(f"l.{c}") for c in df.columns], *added)
