"""Clusters of integer vectors around centroids, found by an exact equal-average equal-variance search.

For vectors x and c of d components with means m and standard deviations s, the squared distance is at
least d (m_x - m_c)**2 + d (s_x - s_c)**2. The centroids are sorted by mean. The search for a vector's
nearest one starts at the vector's own mean and goes outward in both directions. It ends when the means
alone put the next centroid further away than the best so far, and passes over centroids that means and
deviations together put further away. Only the others are compared, in whole numbers.

Each round is one pass over the stored vectors. A task returns sums per centroid, which Spark adds up;
only these totals reach the driver, so its share depends on the number of centroids alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.storage import stored

# Components are held to this range, so that a squared distance of up to 64 of them fits a long.
LARGEST = 2**27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` the number of the nearest centroid (the smaller of equals) and the squared distance."""
    n, d = vectors.shape
    k = len(centroids)

    def profile(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows.mean(axis=1) * d**0.5, rows.std(axis=1) * d**0.5

    mean, deviation = profile(vectors)
    centre_mean, centre_deviation = profile(centroids)
    order = np.argsort(centre_mean, kind="stable")
    sorted_means = centre_mean[order]
    # More than the rounding errors of the profiles, so that no centroid is rejected by one.
    slack = 1e-12 * (1 + max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) * d**0.5)

    best = np.full(n, -1)
    distance = np.full(n, np.iinfo(np.int64).max)
    right = np.searchsorted(sorted_means, mean)
    left = right - 1
    active = np.arange(n)
    while len(active):
        m = mean[active]
        to_left = np.where(left[active] >= 0, m - sorted_means[np.maximum(left[active], 0)], np.inf)
        to_right = np.where(right[active] < k, sorted_means[np.minimum(right[active], k - 1)] - m, np.inf)
        gap = np.maximum(np.minimum(to_left, to_right) - slack, 0)
        open_ = gap**2 <= distance[active]
        active, gap, go_left = active[open_], gap[open_], (to_left <= to_right)[open_]
        tried = order[np.where(go_left, left[active], right[active])]
        left[active] -= go_left
        right[active] += ~go_left
        apart = np.maximum(np.abs(deviation[active] - centre_deviation[tried]) - slack, 0)
        near = gap**2 + apart**2 <= distance[active]
        rows, tried = active[near], tried[near]
        exact = ((vectors[rows] - centroids[tried]) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (tried < best[rows]))
        best[rows[better]], distance[rows[better]] = tried[better], exact[better]
        active = active[(left[active] >= 0) | (right[active] < k)]
    return best, distance


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, d)


def _totals(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and centroid with vectors: their number and the sum of each component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = centroids.shape
        sums, sizes = np.zeros((k, d), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), d)
            cluster, _ = nearest(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            sizes += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "size", "sums"]
        )

    return run


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean; one without vectors stays."""
    parts = vectors.select("vector").mapInArrow(_totals(centroids), "cluster int, size long, sums array<long>")
    sums = parts.select("cluster", "size", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at").agg(F.sum("sum"), F.sum("size"))
    out = centroids.copy()
    for cluster, at, total, size in sums.collect():
        out[cluster, at] = total // size
    return out


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, cluster int, distance long")


def whole_vectors(rows: DataFrame, id_column: str, column: str, d: int = 64, scale: int = 1024) -> DataFrame:
    """``id`` and ``vector``: the components times ``scale``, rounded down.

    Rows are left out if their vector is null, has another number of components than ``d``, or holds
    a null, a NaN or an infinite one. Components beyond ``LARGEST`` are held to it. Repeated rows stay.
    """
    vector = F.col(f"`{column}`")

    def finite(x: F.Column) -> F.Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: F.Column) -> F.Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    kept = rows.where((F.size(vector) == d) & F.forall(vector, finite))
    return kept.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.transform(vector, whole).alias("vector"))


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[np.ndarray, DataFrame]:
    """Final centroids, one a row, and the stored assignment of all vectors to them.

    ``vectors`` is a stored table of ``id`` and ``vector``. The first centroids are the ``k`` vectors whose
    ids have the smallest hashes; with fewer vectors there are fewer centroids. Rounds end early
    when no centroid moves any more.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(drawn, "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64)
    if not first:
        return centroids, vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    for _ in range(rounds):
        before, centroids = centroids, moved(vectors, centroids)
        if np.array_equal(before, centroids):
            break
    return centroids, stored(assign(vectors, centroids), "clusters")


def cluster_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Eight clusters of all whole embeddings, with each vector's distance and its cluster's and the total inertia.

    An inertia too large for a long is null.
    """
    vectors = stored(whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), "vec_id", "embedding"), "vectors")
    centroids, assigned = cluster(vectors)
    digests = [(i, sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance")).first()[0]
    clusters = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )
