"""Mixing sources to target weights by temperature, as permuted blocks of documents.

The weight of a source is its share of all tokens to the power of an exponent between 0 and 1,
normalised. At 1 sources keep their shares, at 0 they weigh the same. The exponent is the largest
that reaches a target entropy of the weights, unless some source would then repeat more often than
allowed; then it is the smallest that keeps to the limit. It is found by bisection on sums over the
table of sources, several halvings to a query.

The weights are realised as a plan of epochs. In each epoch a source's documents are dealt into
blocks by a hash and ordered by it within the block, differently each time. Whole epochs take every
document; a last one takes blocks in turn, and documents of one block, until the source's budget of
tokens is spent. Only sums per block are ordered within a source, so a source may hold any share of
all rows.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gymcast.llm.storage import stored

BLOCK_DOCUMENTS = 4096
_HALVINGS, _ROUNDS = 4, 5


def token_count(text: Column) -> Column:
    """Words between white space, and one end token, so that empty and null texts count as one."""
    return (F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1).cast("long")


def _bisected(sources: DataFrame, entropy_share: float, max_repeats: float) -> float:
    """The exponent, from sums over ``share`` of all sources."""
    n, low, high = sources.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if n < 2 or low == high:
        return 1.0
    target = entropy_share * log(n)

    def entropies(exponents: list[float]) -> list[float]:
        powers = [F.pow("share", F.lit(x)) for x in exponents]
        sums = sources.agg(*[F.sum(p) for p in powers], *[F.sum(p * F.log("share")) for p in powers]).first()
        return [log(z) - x * u / z for x, z, u in zip(exponents, sums, sums[len(exponents) :])]

    begin, end = 0.0, 1.0
    for _ in range(_ROUNDS):
        steps = [begin + (end - begin) * i / 2**_HALVINGS for i in range(2**_HALVINGS + 1)]
        reached = [x for x, h in zip(steps, entropies(steps)) if h >= target]
        begin = max(reached, default=steps[0])
        end = steps[min(steps.index(begin) + 1, len(steps) - 1)]
    # Repeats grow as (high / low) ** (1 - exponent) when the most plentiful source is used once.
    least = 1 - log(max_repeats) / log(high / low)
    return min(1.0, max(begin, least))


def weights(sizes: DataFrame, entropy_share: float = 0.98, max_repeats: float = 4.0, budget: float | None = None) -> DataFrame:
    """Per source: ``share``, ``weight`` (their sums are 1) and ``repeats``, how often it is used.

    ``sizes`` has ``source``, ``documents`` and ``tokens``. Without a ``budget`` of tokens, the mixture
    is the smallest that uses every document; ``max_repeats`` then bounds the repeats. A null source is
    a source of its own.
    """
    total = F.sum("tokens").over(Window.partitionBy())
    sources = stored(sizes.withColumn("share", F.col("tokens") / total), "source-shares")
    exponent = _bisected(sources, entropy_share, max_repeats)
    norm, least, tokens = sources.agg(
        F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1))), F.sum("tokens")
    ).first()
    ratio = F.pow("share", F.lit(exponent - 1))  # of weight to share, but for the norm
    scale = least if budget is None else norm * tokens / budget
    return sources.withColumns({
        "exponent": F.lit(exponent), "weight": F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0),
        "repeats": ratio / F.lit(scale or 1.0),
    })


def mix(documents: DataFrame, seed: int = 0, **targets: float) -> DataFrame:
    """Plans the mixture of ``documents`` (``source``, ``text``): one row per use of a row.

    Adds ``epoch`` and ``block``, ``place`` (sort by these three within a source to read it in order),
    ``n_tokens`` and the source's ``weight``; columns of these names are replaced. ``targets`` go to
    ``weights``. Repeated rows are used each. The rows are the same in every run over the same files.
    """
    added = ["epoch", "block", "place", "n_tokens", "weight"]
    rest = [c for c in documents.columns if c.lower() not in added]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"), "source", token_count(F.col("text")).alias("n_tokens"))
    packed = packed.withColumn("_id", F.xxhash64(*[F.col(f"_row.`{c}`") for c, kind in documents.select(*rest).dtypes if "map<" not in kind]))
    sizes = packed.groupBy("source").agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
    plan = stored(weights(sizes, **targets), "source-weights")
    plan = plan.select(F.col("source").alias("_source"), "weight", "repeats", "tokens", F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"))

    whole = F.floor("repeats")
    uses = packed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("repeats") > whole, whole).otherwise(whole - 1))))
    uses = uses.withColumn("place", F.xxhash64("_id", "epoch", F.lit(seed))).withColumn("block", F.pmod(F.xxhash64("place", F.lit("block")), "blocks"))
    last = F.col("epoch") == whole
    spent = F.col("tokens") * (F.col("repeats") - whole)

    # The last epoch ends within one block of each source.
    part = uses.where(last)
    by_block = part.groupBy("_source", "block").agg(F.sum("n_tokens").alias("held"), F.first(spent).alias("spent"))
    in_order = Window.partitionBy("_source").orderBy("block")
    ends = stored(by_block.withColumn("before", F.sum("held").over(in_order) - F.col("held")).where("before < spent"), "spent-blocks")
    taken = ends.select(F.col("_source").alias("_s"), F.col("block").alias("_b"), (F.col("spent") - F.col("before")).alias("left"), "held")
    part = part.join(taken, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
    cut = part.where("held > left").select("_source", "block", "place", "n_tokens", "left")
    so_far = F.sum("n_tokens").over(Window.partitionBy("_source", "block").orderBy("place"))
    cut = cut.withColumn("so_far", so_far).where("so_far <= left").groupBy("_source").agg(F.max("place").alias("until"))
    cut = stored(cut.toDF("_c", "until"), "last-places")
    part = part.join(cut, F.col("_source").eqNullSafe(F.col("_c")), "left").where("held <= left OR place <= until")

    columns = ["_row.*", "epoch", "block", "place", "n_tokens", "weight"]
    return uses.where(~last).select(*columns).unionByName(part.select(*columns))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A mixture of all documents in which small sources weigh more, each document used at least once."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = mix(documents.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "epoch", "block", "place", "n_tokens", "weight")
