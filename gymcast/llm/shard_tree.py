"""Sharding by a tree of regions, racks and shards, with a weighted hash draw at each level.

A row starts at the root and descends. At every node each child gets a draw: an exponential number
made from a hash of the row's key and the child's name, divided by the child's weight. The smallest
draw wins, so children are chosen in proportion to their weights, and a row's place depends on
nothing but its key and the tree.

The weight of a region or rack is the sum of its shards' weights. A change of weights changes only
the draws of the nodes above it: rows move into a subtree that gained weight or out of one that lost
some, and all others stay. A shard that is added as a region of its own takes rows only into itself;
one that is added to a rack also brings some rows to its neighbours, as the whole region gained.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.functions.ranking import row_positions

# A shard's region and rack, and its weight.
Tree = Mapping[int, tuple[str, str, float]]


def even_tree(regions: int, racks: int, shards: int) -> dict[int, tuple[str, str, float]]:
    """A tree of equal weights, with so many racks in a region and shards in a rack."""
    places = [(f"region-{r}", f"rack-{k}") for r in range(regions) for k in range(racks) for _ in range(shards)]
    return {shard: (*place, 1.0) for shard, place in enumerate(places)}


def with_region(tree: Tree, weight: float = 1.0) -> dict[int, tuple[str, str, float]]:
    """The tree with one more shard, numbered next, as a region of its own."""
    shard = max(tree, default=-1) + 1
    return {**tree, shard: (f"region-of-{shard}", "rack-0", weight)}


def _children(tree: Tree) -> dict[str, dict[str, float]]:
    """Per inner node, the weights of its children; nodes are named by their path."""
    nodes: dict[str, dict[str, float]] = {"": {}}
    for shard, (region, rack, weight) in tree.items():
        if weight <= 0:
            continue
        path = ["", region, f"{region}/{rack}", str(shard)]
        for parent, child in zip(path, path[1:]):
            below = nodes.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + weight
    return nodes


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key; null if no shard has a weight above 0. Equal keys, nulls too, share a shard."""
    nodes = _children(tree)
    if not nodes[""]:
        return F.lit(None).cast("int")

    def literal(children: Mapping[str, float]) -> Column:
        return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight")) for name, weight in children.items()])

    children = F.create_map(*[x for node, below in nodes.items() for x in (F.lit(node), literal(below))])

    def draw(child: Column) -> Column:
        # The upper 53 bits of the hash as a number between 0 and 1, neither included.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / F.lit(2.0**53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    def descend(node: Column, _level: str) -> Column:
        return F.array_min(F.transform(F.element_at(children, node), draw))["name"]

    return reduce(descend, ("region", "rack", "shard"), F.lit("")).cast("int")


def place(rows: DataFrame, key: str, tree: Tree) -> DataFrame:
    """All rows with their ``shard`` by the column ``key``; a column of that name is replaced.

    Rows are neither moved nor compared, so any number of them may share a key. Write the result
    with ``partitionBy("shard")`` to get a folder for each shard.
    """
    return rows.withColumn("shard", shard_of(F.col(f"`{key}`"), tree))


def place_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents' places in 24 shards, and the shard of each if there were one more.

    A document's ``slot`` numbers the rows of its shard from 0. A null text has no bytes.
    """
    tree = even_tree(regions=3, racks=2, shards=4)
    placed = place(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", tree)
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", shard_of(F.col("doc_id"), with_region(tree)).alias("grown_shard"), F.monotonically_increasing_id().alias("row"),
    )
    numbered = row_positions(sized, ["shard"], [F.col("doc_id"), F.col("row")], "position")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("position").cast("long") - 1).alias("slot"), "grown_shard")
