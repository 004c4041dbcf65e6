"""Quality classifier: a generalised additive model with pairwise interactions.

The log-odds of a good text are an intercept plus one lookup table per feature plus one per chosen
pair of features. Features are binned at quantiles. The tables grow by cyclic boosting: in each
round every feature in turn gets a shallow tree, fitted to what the model still gets wrong, added to
its table at a small rate; then pairs, picked by how much of the remaining error they explain, are
boosted alike. To score a text is to look up its bins and add.

Features come from the text alone and are computed once per text, in Spark tasks. Training gathers
the features of at most ``max_rows`` labelled texts on the driver (a few megabytes), picked by a hash
of the row; everything else covers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.language_model import held_out
from gymcast.llm.profiles import FEATURES, features
from gymcast.llm.storage import stored
from gymcast.llm.words import in_chunks

MAX_ROWS = 100_000


@dataclass
class AdditiveModel:
    """Bin edges and tables of log-odds."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        odds = np.full(len(x), self.intercept)
        for i, table in enumerate(self.tables):
            odds += table[np.searchsorted(self.edges[i], x[:, i])]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            odds += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that explains most, and its gain; 0 if there is none."""
    if len(gradient) < 2:
        return 0.0, 0
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Newton steps of a tree with few leaves over the bins of one feature."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(*_best_cut(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        gain, cut, a, b = max(cuts)
        if gain <= 1e-9:
            break
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features: a cut of one, then a cut of the other on either side; and its gain."""
    best, table = 0.0, np.zeros(gradient.shape)
    for turned in (False, True):
        g, h = (gradient.T, weight.T) if turned else (gradient, weight)
        for cut in range(1, len(g)):
            out, total = np.zeros(g.shape), 0.0
            for rows in (slice(0, cut), slice(cut, None)):
                a, b = g[rows].sum(0), h[rows].sum(0)
                _, at = _best_cut(a, b)
                for side in (slice(0, at), slice(at, None)):
                    step = a[side].sum() / (b[side].sum() + 1)
                    total += step * a[side].sum()
                    out[rows, side] = step
            if total > best:
                best, table = total, out.T if turned else out
    return best, table


def train(
    x: np.ndarray, y: np.ndarray, bins: int = 48, pair_bins: int = 8, rounds: int = 150, pair_rounds: int = 40,
    n_pairs: int = 5, rate: float = 0.15, leaves: int = 3,
) -> AdditiveModel:
    """Fits the model to features and 0/1 labels. Without rows it answers one half."""
    width = x.shape[1]
    edges, coarse = ([_edges(x[:, i], n) for i in range(width)] for n in (bins, pair_bins))
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, coarse, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], [], [])
    if not len(y):
        return model
    at = [np.searchsorted(edges[i], x[:, i]) for i in range(width)]
    odds = np.full(len(y), model.intercept)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(width):
            g, h = (np.bincount(at[i], weights=w, minlength=len(edges[i]) + 1) for w in errors())
            step = rate * _tree(g, h, leaves)
            model.tables[i] += step
            odds += step[at[i]]

    cells, shapes = {}, {}
    for i, j in combinations(range(width), 2):
        shapes[i, j] = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cells[i, j] = np.searchsorted(coarse[i], x[:, i]) * shapes[i, j][1] + np.searchsorted(coarse[j], x[:, j])

    def sums(pair: tuple[int, int]) -> list[np.ndarray]:
        size = shapes[pair]
        return [np.bincount(cells[pair], weights=w, minlength=size[0] * size[1]).reshape(size) for w in errors()]

    model.pairs = sorted(cells, key=lambda pair: -_pair_tree(*sums(pair))[0])[:n_pairs]
    model.pair_tables = [np.zeros(shapes[pair]) for pair in model.pairs]
    for _ in range(pair_rounds):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * _pair_tree(*sums(pair))[1]
            table += step
            odds += step.ravel()[cells[pair]]
    return model


def with_features(documents: DataFrame) -> DataFrame:
    """Each row's other columns as ``_row`` and the features of its ``text`` as ``_features``; stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "_text"):
                x = features(chunk.column("_text"))
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([chunk.column("_row"), lists], names=["_row", "_features"])

    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "text"]
    packed = documents.select(F.struct(*rest).alias("_row"), F.col("text").alias("_text"))
    schema = f"_row {packed.schema['_row'].dataType.simpleString()}, _features array<double>"
    return stored(packed.mapInArrow(run, schema), "text-features")


def fit(labelled: DataFrame, label: str, max_rows: int = MAX_ROWS) -> AdditiveModel:
    """Learns from rows with ``_features`` and a 0/1 ``label``; rows without a label are left out."""
    rows = labelled.where(F.col(label).isin(0, 1)).select("_features", F.col(label).cast("double").alias("y"))
    # Each task sends its share of the sample only; the limit is for what chance adds to it.
    share = max_rows / max(rows.count(), 1)
    picked = rows.where(F.pmod(F.xxhash64("_features"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    sample = picked.limit(max_rows).toPandas()
    x = np.array(sample["_features"].tolist(), dtype=float).reshape(len(sample), len(FEATURES))
    return train(x, sample["y"].to_numpy(dtype=float))


def predict(featured: DataFrame, model: AdditiveModel) -> DataFrame:
    """The columns of ``_row`` and ``score``, the probability of label 1, which takes the place of a column of that name.

    Repeated rows are scored each; null texts are scored as empty ones.
    """
    shipped = featured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("_features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            scores = pa.array(shipped.value.predict(x))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), scores], names=["_row", "score"])

    row = featured.schema["_row"].dataType
    kept = [F.col(f"_row.`{name}`") for name in row.names if name.lower() != "score"]
    return featured.mapInArrow(run, f"_row {row.simpleString()}, score double").select(*kept, "score")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled two thirds of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out(3, 1))
    featured = with_features(documents)
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    known = featured.where("not _row.held_out").select(F.col("_row.doc_id").alias("doc_id"), "_features").join(labels, "doc_id")
    scored = predict(featured, fit(known, "quality"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
