"""How text filters interact: what each of them removes under every order of applying them.

A document's failed filters form a mask. Under an order, it is removed by the first filter of the
order that is in its mask. With the orders ranked lexicographically (by their Lehmer codes), all
orders that begin alike are neighbours. So the orders in which a mask is removed at a given step are
whole intervals of ranks: one for each way to begin with filters that pass and to go on with one that
fails. Documents are therefore only counted per part and mask. Each count is added where an interval
begins and subtracted where it ends, and a running sum over the ranks gives every order's totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gymcast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def lehmer_rank(begin: Sequence[int], n: int) -> int:
    """The lexicographic rank of the first order of ``n`` filters that begins like this."""
    rank = 0
    for i, item in enumerate(begin):
        smaller = item - sum(other < item for other in begin[:i])
        rank += smaller * factorial(n - 1 - i)
    return rank


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, end) for all orders in which a document failing ``mask`` goes at ``step``."""
    found = []
    for mask in range(1, 2**n):
        fails = [f for f in range(n) if mask >> f & 1]
        passes = [f for f in range(n) if not mask >> f & 1]
        for before in range(len(passes) + 1):
            for begin in permutations(passes, before):
                for f in fails:
                    rank = lehmer_rank((*begin, f), n)
                    found.append((mask, before + 1, rank, rank + factorial(n - 1 - before)))
    return found


def audit(judged: DataFrame, filters: Mapping[str, str], part: str, lost: Sequence[str] = ()) -> DataFrame:
    """Totals of each step of every order of the filters, for each value of ``part``.

    ``filters`` maps a letter to the boolean column that is true where a row fails; ``lost`` names
    boolean columns whose true rows are counted among the removed. Null counts as false, and a null
    part is a part of its own. Repeated rows count each. No rows give no parts.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and ``filter`` (the one applied there), and the
    numbers of rows ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing only its filter) and those of ``lost``. ``shapley`` is the
    sum of what the filter removes over all orders; divided by their number, it is its Shapley value.
    The orders are all listed, so this is meant for up to seven filters.
    """
    spark, n = judged.sparkSession, len(filters)
    letters = sorted(filters)
    masked = sum((F.coalesce(F.col(filters[f]), F.lit(False)).cast("int") * 2**i for i, f in enumerate(letters)), F.lit(0))
    sums = ["removed", *lost]
    counted = judged.select(F.col(part).alias("part"), masked.alias("mask"), *[F.col(c) for c in lost]).groupBy("part", "mask").agg(
        F.count("*").alias("removed"), *[F.count_if(F.col(c)).alias(c) for c in lost]
    )
    counts = stored(counted, "filter-masks")

    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, begin int, end int")
    ends = F.array(
        F.struct(F.col("begin").alias("rank"), *[F.col(c) for c in sums]),
        F.struct(F.col("end").alias("rank"), *[(-F.col(c)).alias(c) for c in sums]),
    )
    changes = counts.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(ends))
    changes = changes.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in sums])

    def per_filter(condition) -> F.Column:
        return F.array(*[F.coalesce(F.sum(F.when(condition(2**i), F.col("removed"))), F.lit(0)) for i in range(n)])

    totals = counts.groupBy("part").agg(
        F.sum("removed").alias("total"),
        per_filter(lambda bit: F.col("mask").bitwiseAND(F.lit(bit)) > 0).alias("fails"),
        per_filter(lambda bit: F.col("mask") == bit).alias("fails_only"),
    )
    orders = [
        (rank, step, "".join(letters[f] for f in order), f)
        for rank, order in enumerate(permutations(range(n)))
        for step, f in enumerate(order, 1)
    ]
    orders = spark.createDataFrame(orders, "rank int, step int, filter_order string, place int")
    ranks = totals.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1)))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    steps = ranks.join(F.broadcast(orders), ["rank", "step"]).alias("s").join(
        changes.alias("c"), F.col("s.part").eqNullSafe(F.col("c.part")) & (F.col("s.rank") == F.col("c.rank")) & (F.col("s.step") == F.col("c.step")), "left"
    ).select("s.*", *[F.coalesce(f"c.{c}", F.lit(0)).alias(c) for c in sums])

    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    steps = steps.withColumns({c: F.sum(c).over(by_rank) for c in sums})
    return steps.select(
        "part", "filter_order", "step", F.substring("filter_order", F.col("step"), F.lit(1)).alias("filter"),
        (F.col("total") - F.sum("removed").over(by_step)).alias("kept"), "removed",
        (F.get("fails", F.col("place")) - F.col("removed")).alias("redundant"), F.get("fails_only", F.col("place")).alias("unique_fails"),
        *lost, F.sum("removed").over(Window.partitionBy("part", "place")).alias("shapley"),
    )


def judge_texts(documents: DataFrame) -> DataFrame:
    """The documents' ``doc_id`` and ``source`` with five failures: ``short`` (under 50 words), ``repetitive``
    (under 65 % distinct words), ``shouting`` (over 5 % capitals), ``symbols`` (any of #$%&*|) and ``copied``
    (a smaller doc_id has the same text).

    A null text is an empty one. Rows that share both text and doc_id don't make each other copies, and
    a row without doc_id is none.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    capitals = F.char_length("text") - F.char_length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    judged = stored(texts.select(
        "doc_id", "source", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 50).alias("short"), (100 * F.size(F.array_distinct("words")) < 65 * F.size("words")).alias("repetitive"),
        (100 * capitals > 5 * F.char_length("text")).alias("shouting"), F.col("text").rlike(r"[#$%&*|]").alias("symbols"),
    ), "judged-texts")
    # The first row of each text is looked up by text and doc_id, so no task gets all copies of a text.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(firsts, ["digest", "doc_id"], "left").withColumn("copied", copied).drop("digest", "first")


def audit_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What five common text filters remove from each source of the documents, under all 120 orders."""
    judged = judge_texts(spark.read.parquet(f"{tables}/documents.parquet")).withColumn("source", F.coalesce("source", F.lit("")))
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost")
    )
    filters = {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copied"}
    return audit(judged.join(labels, "doc_id", "left"), filters, "source", ["good_lost", "toxic_lost"])
