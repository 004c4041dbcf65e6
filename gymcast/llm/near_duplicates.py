"""Near-duplicate texts by b-bit MinHash, confirmed on full shingle sets.

1. Each text gets the minima of 160 hash functions over its set of shingles. 32 bands of five minima
   are its bucket keys; of every minimum the two lowest bits are kept, packed into five longs.
2. Texts with equal sets are one node, so copies are compared once.
3. In each bucket all nodes are compared with one pivot, not with each other. Bit counts over the
   packed signatures estimate the similarity, corrected for bits that agree by chance; pairs that
   may reach the threshold are confirmed on their full sets. Links join nodes into components.
4. Buckets whose nodes are in one component are done. The others are compared with further pivots.
   What then is left is compared in full, so no link is lost to the pivots: small buckets pair by
   pair, large ones in blocks of nodes, whose common shingles are counted by matrix products. Of a
   block, only links that join components are passed on. This last step alone grows with the square
   of a group of texts that are close to each other but not linked.

Two texts at a similarity of 0.8 share no band with a chance of 3 in a million, more similar ones less.
Shingle sets are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.storage import stored
from gymcast.llm.words import WHITE_SPACE, in_chunks, mixed, split_words, windows

BANDS, ROWS, BITS = 32, 5, 2
HASHES = BANDS * ROWS
PIVOT_ROUNDS = 3
# Buckets with more nodes than this are compared in blocks of so many nodes.
SMALL_BUCKET, BLOCK_NODES = 32, 256
# A pair is confirmed on full sets if its estimate is at most five standard errors below the threshold.
MARGIN = 0.2
# Lists of documents up to this length are sent to every task instead of shuffling the texts.
BROADCAST_ROWS = 1 << 21

_rng = np.random.default_rng(20)
_FLIP = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_FACTOR = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; none for a text without words."""
    words = split_words(column, WHITE_SPACE)
    key, at = windows(words, size, whole_short=True)
    bounds = np.searchsorted(at, words.first)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(key[begin:end])


def _node(shingles: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))]))[0].view(np.int64))


def _minima(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for begin in range(0, len(x), 4096):
        least = np.minimum(least, ((x[begin : begin + 4096, None] ^ _FLIP) * _FACTOR).min(0))
    return least


def _packed(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima of each row, 32 to a long."""
    low = (mixed(minima) & np.uint64(3)).reshape(len(minima), HASHES // 32, 32)
    return (low << (np.arange(32, dtype=np.uint64) * np.uint64(BITS))).sum(2, dtype=np.uint64).view(np.int64)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, and unless it is empty ``node``, ``bits`` and ``bands``; stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                sets = list(_sets(chunk.column("text"), size))
                counts = np.array([len(s) for s in sets], dtype=np.int64)
                minima = np.array([_minima(s) for s in sets], dtype=np.uint64)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
                for i in range(ROWS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, i::ROWS])
                empty = counts == 0
                lists = lambda x: pa.array([None if e else r for e, r in zip(empty, x)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*[chunk.column(i) for i in range(chunk.num_columns - 1)], pa.array(counts),
                     pa.array([None if e else _node(s) for e, s in zip(empty, sets)], pa.int64()),
                     lists(_packed(minima)), lists(bands.view(np.int64))],
                    names=[*chunk.schema.names[:-1], "n_shingles", "node", "bits", "bands"],
                )

    kind = documents.schema["_row"].dataType.simpleString()
    signed = documents.select("_row", "doc_id", "text").mapInArrow(
        run, f"_row {kind}, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long, bits array<long>, bands array<long>"
    )
    return stored(signed.withColumn("_id", F.monotonically_increasing_id()), "signatures")


def estimate(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: the share of agreeing bit pairs, less chance agreement."""
    low = F.lit(0x5555555555555555)
    differ = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1)).bitwiseAND(low)))
    agree = 1 - F.aggregate(differ, F.lit(0), lambda total, n: total + n) / F.lit(HASHES)
    chance = 1 / (1 << BITS)
    return (agree - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Those pairs ``a``, ``b`` of nodes that are similar enough; None if there are none to confirm."""
    bits = nodes.select("node", "bits")
    likely = (
        pairs.join(bits.toDF("a", "a_bits"), "a").join(bits.toDF("b", "b_bits"), "b")
        .where(estimate(F.col("a_bits"), F.col("b_bits")) >= percent / 100 - MARGIN).select("a", "b")
    )
    likely = stored(likely, "likely-pairs")
    sets = _full_sets(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, documents, size)
    if sets is None:
        return None
    both = likely.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(both.mapInArrow(similar, "a long, b long"), "links")


def _full_sets(wanted: DataFrame, nodes: DataFrame, documents: DataFrame, size: int) -> DataFrame | None:
    """``node`` and ``shingles`` of the wanted nodes (and perhaps some others), from one text of each; None if there are none."""
    needed = stored(wanted.join(nodes.select("node", "doc_id"), "node").select("doc_id").distinct(), "pair-documents")
    rows = needed.count()
    if not rows:
        return None
    if rows <= BROADCAST_ROWS:
        needed = F.broadcast(needed)

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                sets = [s for s in _sets(chunk.column("text"), size) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "shingles"],
                )

    texts = documents.alias("d").join(needed.alias("n"), F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")), "left_semi").select("text")
    return stored(texts.mapInArrow(as_sets, "node long, shingles binary"), "shingle-sets").dropDuplicates(["node"])


def _joining(table: pa.Table, percent: int) -> pa.Table:
    """Links between the two blocks of a table that join different components, no more than needed."""
    component = table.column("component").to_numpy()
    node = table.column("node").to_numpy()
    first = np.flatnonzero(table.column("block").to_numpy() == table.column("i")[0].as_py())
    second = np.flatnonzero(table.column("block").to_numpy() == table.column("j")[0].as_py())
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles").combine_chunks()]
    lengths = np.array([len(x) for x in sets])
    _, token, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[token]
    row = np.repeat(np.arange(len(sets)), lengths)
    common = np.zeros((len(first), len(second)), dtype=np.float32)
    for begin in range(0, int((uses > 1).sum()), 4096):
        here = (column >= begin) & (column < begin + 4096)
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[row[here], column[here] - begin] = 1
        common += holds[first] @ holds[second].T
    linked = 100 * common >= percent * (lengths[first][:, None] + lengths[second] - common)
    linked &= component[first][:, None] != component[second]
    top = {c: c for c in component.tolist()}

    def root(c: int) -> int:
        while top[c] != c:
            top[c] = c = top[top[c]]
        return c

    found = []
    for x, y in zip(*np.nonzero(linked)):
        a, b = root(component[first[x]].item()), root(component[second[y]].item())
        if a != b:
            top[a] = b
            found.append((node[first[x]], node[second[y]]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _large_buckets(members: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Links between components within large buckets, found by comparing blocks of nodes."""
    heads = members.groupBy("key").agg(F.min("node").alias("head"))
    families = components(members.join(heads, "key").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())
    placed = families.withColumnRenamed("component", "family").join(members.select("node", "component").distinct(), "node")
    sets = _full_sets(placed.select("node"), nodes, documents, size)
    if sets is None:
        return None
    counts = placed.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    placed = placed.join(counts, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).join(sets, "node")
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = paired.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    found = paired.select("family", "i", "j", "block", "node", "component", "shingles").groupBy("family", "i", "j")
    return stored(found.applyInArrow(lambda table: _joining(table, percent), "a long, b long"), "block-links")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of all nodes in ``links`` (columns ``a``, ``b``).

    Each round points every node at its smallest neighbour, follows the pointers one step further,
    and replaces nodes by what they point at, so the links left to treat shrink from round to round.
    """
    links, labels = links.where("a != b"), None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "parents")
        further = parents.toDF("up", "top")
        step = stored(parents.join(further, "up", "left").select("a", F.coalesce("top", "up").alias("top")), "pointers")
        if labels is None:
            labels = step.toDF("node", "component")
        else:
            moved = step.toDF("component", "top")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
        labels = stored(labels, "labels")
        links = links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b").where("x != y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "contracted-links")
        if links.isEmpty():
            return labels


def _labelled(members: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return members.withColumn("component", F.col("node"))
    return members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def _pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _unfinished(members: DataFrame) -> DataFrame:
    """Members of buckets with several components."""
    open_keys = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return members.join(stored(open_keys.select("key"), "open-buckets"), "key")


def group(documents: DataFrame, size: int = 5, percent: int = 80, keep_text: bool = False) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``): its columns in ``_row``, and its group.

    Texts are linked if their sets of ``size``-word shingles share ``percent`` % of their union; a text
    with fewer words has one shingle. ``component_id`` is the smallest ``doc_id`` that links reach from
    the row, ``stays`` is true for one row of each group, also where whole rows are repeated. Empty and
    null texts have no shingles and no links. Rows without a ``doc_id`` take part; they have a null
    ``component_id`` only if no row of their group has one. ``keep_text`` leaves the text in ``_row``.
    """
    texts = documents.select(F.struct("*").alias("_row"), "doc_id", "text")
    signed = signatures(texts if keep_text else texts.withColumn("_row", F.col("_row").dropFields("text")), size)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_id")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.min(place).alias("first"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
    nodes = stored(nodes.withColumn("doc_id", F.col("first.doc_id")), "nodes")

    entries = nodes.select("node", F.explode("bands").alias("key"))
    shared = stored(entries.groupBy("key").count().where("count > 1").select("key"), "shared-buckets")
    members = stored(_labelled(entries.join(shared, "key"), None), "bucket-members")
    found = None
    for turn in range(PIVOT_ROUNDS):
        # The same nodes tend to be pivots of all their buckets, so most pairs come up once.
        rank = F.struct(F.xxhash64("node", F.lit(turn)), "node", "component")
        pivots = members.groupBy("key").agg(F.min(rank).alias("p")).select("key", F.col("p.node").alias("other"), F.col("p.component").alias("theirs"))
        links = _confirmed(_pairs(members.join(stored(pivots, "pivots"), "key").where("component != theirs")), nodes, texts, size, percent)
        if links is not None:
            found = links if found is None else found.union(links)
            members = _labelled(members.drop("component"), found)
        members = stored(_unfinished(members), "open-members")
        if members.isEmpty():
            break
    else:
        large = stored(members.groupBy("key").count().where(F.col("count") > SMALL_BUCKET).select("key"), "large-buckets")
        small = members.join(large, "key", "left_anti")
        others = small.select("key", F.col("node").alias("other"), F.col("component").alias("theirs"))
        rest = [_confirmed(_pairs(small.join(others, "key").where("component < theirs")), nodes, texts, size, percent)]
        if not large.isEmpty():
            rest.append(_large_buckets(members.join(large, "key"), nodes, texts, size, percent))
        for links in rest:
            if links is not None:
                found = links if found is None else found.union(links)
        found = None if found is None or found.isEmpty() else found

    labels = nodes.select("node", "first").join(components(found), "node", "left") if found is not None else nodes.withColumn("component", F.lit(None).cast("long"))
    labels = stored(labels.select("node", "first", F.coalesce("component", "node").alias("component")), "node-components")
    firsts = stored(labels.groupBy("component").agg(F.min("first").alias("first")), "group-firsts")
    groups = stored(labels.drop("first").join(firsts, "component").select("node", "first"), "node-groups")
    return signed.join(groups, "node", "left").select(
        "_row", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("node").isNull() | (F.col("_id") == F.col("first._id"))).alias("stays"),
    )


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    grouped = group(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), size=2)
    return grouped.select("_row.doc_id", "n_shingles", "component_id", F.expr("_row.doc_id <=> component_id").alias("kept"))
