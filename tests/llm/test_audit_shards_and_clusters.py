"""Filter audit, sharding and vector clusters against plain recomputations of small rows."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from gymcast.llm import filter_audit, shard_tree, vector_clusters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Made-up documents: short, repetitive, shouting, with symbols, copied, null and very long ones."""
    rng = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "ONE $ two", "é" * 60, "Grüße " * 40, "A" + "b" * 19, "A" + "b" * 18]
    texts += [" ".join(rng.choices(words[: rng.choice([20, 60, 400])], k=rng.choice([10, 49, 50, 51, 80]))) for _ in range(60)]
    texts += [t and t.upper() for t in texts[20:30]] + [f"{t} #1" for t in texts[25:40]] + texts[:30] + [" ".join(rng.choices(words, k=200_000))]
    sources = ["web", "news", None, ""]
    rows = [(i * 7 % 1009, text, rng.choice(sources), 0) for i, text in enumerate(texts)]
    return rows + [rows[12], (None, rows[12][1], "web", 0)]


def _audit_by_hand(rows, labels):
    firsts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    judged = []
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        capitals = sum("A" <= c <= "Z" for c in text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * capitals > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": doc_id is not None and doc_id > firsts[text],
        }
        quality, toxic = labels.get(doc_id, (0, 0))
        judged.append((source or "", {f for f in fails if fails[f]}, quality == 1, toxic == 1))
    out = {}
    for part in {source for source, *_ in judged}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone = [j for j in left if f in j[1]]
                failing = sum(f in j[1] for j in judged if j[0] == part)
                left = [j for j in left if f not in j[1]]
                removals[f] += len(gone)
                only = sum(j[1] == {f} for j in judged if j[0] == part)
                out[part, "".join(order), step] = [f, len(left), len(gone), failing - len(gone), only, sum(j[2] for j in gone), sum(j[3] for j in gone)]
        for (p, _, _), row in out.items():
            if p == part:
                row.append(removals[row[0]])
    return out


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


DOCUMENTS = "doc_id long, text string, source string, n_chars long"


def test_audit_equals_applying_the_filters_one_by_one(spark, tmp_path):
    rows = _texts()
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 900, 2)]
    # Repeated and null labels: a document counts once, as good if any of its labels says so.
    folder = _write(
        spark, tmp_path, documents=(rows, DOCUMENTS),
        labels=([*labels, (0, 1, None), (0, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int"),
    )
    known = {i: (q, t) for i, q, t in labels} | {0: (1, 1)}
    got = filter_audit.audit_documents(spark, folder).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == _audit_by_hand(rows, known)
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_audit_of_other_filters_and_of_nothing(spark):
    judged = spark.createDataFrame([("x", True, False), ("x", True, True), (None, None, True)], "rank string, old boolean, step boolean")
    got = {tuple(r)[:6] for r in filter_audit.audit(judged, {"O": "old", "S": "step"}, "rank").collect()}
    assert got == {
        ("x", "OS", 1, "O", 0, 2), ("x", "OS", 2, "S", 0, 0), ("x", "SO", 1, "S", 1, 1), ("x", "SO", 2, "O", 0, 1),
        (None, "OS", 1, "O", 1, 0), (None, "OS", 2, "S", 0, 1), (None, "SO", 1, "S", 0, 1), (None, "SO", 2, "O", 0, 0),
    }
    assert filter_audit.audit(judged.limit(0), {"O": "old", "S": "step"}, "rank").count() == 0


@pytest.mark.parametrize("n", [1, 3, 5])
def test_ranks_and_intervals(n):
    orders = list(permutations(range(n)))
    assert [filter_audit.lehmer_rank(order, n) for order in orders] == list(range(len(orders)))
    covered = {}
    for mask, step, begin, end in filter_audit.removal_intervals(n):
        for rank in range(begin, end):
            assert covered.setdefault((mask, rank), step) == step
            assert next(i for i, f in enumerate(orders[rank], 1) if mask >> f & 1) == step
    assert len(covered) == (2**n - 1) * len(orders)


def test_placed_documents(spark, tmp_path):
    rows = _texts() + [(5000 + i, "same", "web", 0) for i in range(3000)]
    got = shard_tree.place_documents(spark, _write(spark, tmp_path, documents=(rows, DOCUMENTS))).collect()
    expected = sorted((r[0] or -1, len((r[1] or "").encode()) + 8, crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == expected
    assert all(r.grown_shard in (r.shard, 24) for r in got)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.5 * len(got) / 24


def test_rows_only_move_into_subtrees_that_gain_weight(spark):
    keys = spark.range(20000).withColumnRenamed("id", "shard key").withColumn("shard", shard_tree.F.lit("old"))
    tree = shard_tree.even_tree(3, 2, 4)
    heavier = {**tree, 5: (*tree[5][:2], 3.0)}
    before, after = ({r["shard key"]: r.shard for r in shard_tree.place(keys, "shard key", t).collect()} for t in (tree, heavier))
    moved = [(tree[before[k]][:2], tree[after[k]][:2], after[k]) for k in before if before[k] != after[k]]
    region, rack, _ = tree[5]
    assert moved and all(new[0] == region for _, new, _ in moved)
    assert all(new == (region, rack) for old, new, _ in moved if old[0] == region)
    assert all(shard == 5 for old, new, shard in moved if old == (region, rack))
    shares = np.bincount(list(after.values())) / len(after)
    assert abs(shares[5] - 3 / 26) < 0.01 and abs(shares[0] - 1 / 26) < 0.01


def test_shards_without_weight_and_empty_tables(spark):
    keys = spark.range(500)
    used = {r.shard for r in shard_tree.place(keys, "id", {0: ("a", "b", 0.0), 1: ("a", "c", 1.0), 2: ("d", "b", 0.5)}).collect()}
    assert used == {1, 2}
    assert {r.shard for r in shard_tree.place(keys, "id", {}).collect()} == {None}
    assert shard_tree.place(keys.limit(0), "id", shard_tree.even_tree(2, 1, 1)).count() == 0


def _clusters_by_hand(rows, k=8, rounds=10):
    kept = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        at = [j for _, j in assigned()]
        for j in set(at):
            mine = [v for (_, v), c in zip(kept, at) if c == j]
            centroids[j] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assigned()
    inertia = {j: sum(d for d, c in found if c == j) for _, j in found}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), digests[j]) for (i, _), (d, j) in zip(kept, found))


def test_clusters_equal_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 64))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=64) * 0.8]) for i in range(300)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63, [float("inf")] * 64, [0.0] * 64, [-0.25] * 64]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000 + i, rows[3][1]) for i in range(50)] + [rows[7]] * 2
    folder = _write(spark, tmp_path, embeddings=([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, cluster int, id int"))
    got = sorted(tuple(r) for r in vector_clusters.cluster_embeddings(spark, folder).collect())
    assert got == _clusters_by_hand(rows)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_centroids(spark, tmp_path, count):
    rows = [(i, [float(i)] * 64) for i in range(count)]
    got = vector_clusters.cluster_embeddings(spark, _write(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>")))
    assert sorted(tuple(r) for r in got.collect()) == _clusters_by_hand(rows)


@pytest.mark.parametrize("spread", [1, 50, 2**27])
def test_nearest_equals_comparing_all(spread):
    rng = np.random.default_rng(spread)
    vectors, centroids = (rng.integers(-spread, spread + 1, size=(n, 16)) for n in (400, 70))
    centroids[30] = centroids[3]
    vectors[:10] = centroids[:10]
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    best, distance = vector_clusters.nearest(vectors, centroids)
    assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
