"""Log-bilinear language model: word classes predicted from the class before, words from their class.

The model gives each word the probability P(class | class before) * P(word | class). Frequent words
are classes of their own; all others share a class with the words of the same ending. The first
factor is a log-bilinear network: the logits are products of a context vector and a target vector
plus a bias. It is trained in numpy by noise-contrastive estimation, with the unigram distribution
as noise, and a matrix product with a softmax turns it into a table of normalised probabilities.
As the context is one class, the counts of class pairs over the whole corpus are all that the
training objective depends on: Spark counts them over every training text, and each step of the
training sees all of them at once.

Within a class, words count by add-one smoothing, with one more word for all unseen ones, so an
unseen word gains nothing over a plain unigram model but by its context.

Every text ends with an end token, which is also the context of its first word. A text that is
null or empty is just the end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.storage import stored
from gymcast.llm.words import Words, in_chunks, split_words

END = np.uint64(0)  # stands for the end token among word fingerprints
END_FORM = -1  # its ending
NO_WORD = np.uint64(2**64 - 1)  # fills the head of a model without words

# Partial counts are passed on whenever a task holds more distinct words than this.
FLUSH_WORDS = 1 << 20


@dataclass
class LanguageModel:
    """Counts and class probabilities. The counts of all words stay a table; the rest is bounded by the parameters of ``fit``."""

    head: np.ndarray  # sorted fingerprints of the most frequent words
    head_count: np.ndarray
    head_class: np.ndarray  # -1: the class of its ending
    forms: np.ndarray  # sorted endings that are classes
    form_class: np.ndarray
    other_class: int
    end_class: int
    table: np.ndarray  # log10 P(class | class before), [before, class]
    class_mass: np.ndarray  # log10 of words counted in a class plus distinct words plus one
    tokens: int  # training tokens, N
    distinct: int  # distinct training tokens, V
    counts: DataFrame  # word, n: all training counts


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and endings of all tokens, an end token after each text, and where texts end."""
    ends = words.first[1:] + np.arange(len(words.first) - 1)
    n = len(words.key) + len(ends)
    is_word = np.ones(n, dtype=bool)
    is_word[ends] = False
    key = np.full(n, END)
    key[is_word] = words.key
    form = np.full(n, END_FORM, dtype=np.int32)
    ending = np.zeros(len(words.key), dtype=np.int32)
    for back in (1, 2, 3):
        letter = words.data[np.maximum(words.end - back, 0)]
        ending = ending * 256 + np.where(words.end - back >= words.start, letter, 0)
    form[is_word] = ending
    return key, form, ends


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(parts: list[tuple]) -> tuple:
        key, form, n = (np.concatenate(x) for x in zip(*parts))
        key, at, inverse = np.unique(key, return_index=True, return_inverse=True)
        return key, form[at], np.bincount(inverse, weights=n, minlength=len(key)).astype(np.int64)

    def rows(part: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(part[0].view(np.int64)), pa.array(part[1]), pa.array(part[2])], names=["word", "form", "n"]
        )

    parts: list[tuple] = []
    held = 0
    for batch in batches:
        for chunk in in_chunks(batch, "text"):
            key, form, _ = _tokens(split_words(chunk.column("text")))
            parts.append(merged([(key, form, np.ones(len(key)))]))
            held += len(parts[-1][0])
            if held > FLUSH_WORDS:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held > FLUSH_WORDS // 2:
                    yield rows(parts[0])
                    parts, held = [], 0
    if parts:
        yield rows(merged(parts))


def _classes(model: LanguageModel, key: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class, and its index in the head or -1."""
    at = np.minimum(np.searchsorted(model.head, key), len(model.head) - 1)
    at = np.where(model.head[at] == key, at, -1)
    cls = np.where(at >= 0, model.head_class[at], -1)
    if len(model.forms):
        f = np.minimum(np.searchsorted(model.forms, form), len(model.forms) - 1)
        by_form = np.where(model.forms[f] == form, model.form_class[f], model.other_class)
    else:
        by_form = np.full(len(form), model.other_class)
    return np.where(cls >= 0, cls, by_form), at


def _contexts(model: LanguageModel, cls: np.ndarray) -> np.ndarray:
    """The class before each token. A text begins after the end token of the one before."""
    return np.concatenate([[model.end_class], cls[:-1]]).astype(np.int64) if len(cls) else cls


def train_classes(
    pairs: np.ndarray, width: int = 48, noise: int = 20, steps: int = 300, rate: float = 0.05,
    penalty: float = 10.0, seed: int = 7,
) -> np.ndarray:
    """log10 P(class | class before) of a log-bilinear model fitted to a matrix of pair counts.

    Noise-contrastive estimation: for each observed pair there are ``noise`` draws from the unigram
    distribution, taken in expectation, and the model learns to tell the two apart. ``penalty`` weighs the squares
    of the vectors against the count of pairs; it keeps a small corpus from being learnt by heart.
    """
    size = len(pairs)
    rng = np.random.default_rng(seed)
    total = max(pairs.sum(), 1.0)
    unigram = ((pairs.sum(0) + 0.5) / (total + 0.5 * size)).astype(np.float32)
    before = (pairs.sum(1) / total).astype(np.float32)
    seen = (pairs / total).astype(np.float32)
    false = noise * before[:, None] * unigram[None, :]
    offset = np.log(noise * unigram)
    decay = np.float32(penalty / total)
    weights = [rng.normal(0, 0.1, (size, width)).astype(np.float32) for _ in range(2)]
    weights.append(np.log(unigram))
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        context, target, bias = weights
        true = 1 / (1 + np.exp(np.clip(offset - context @ target.T - bias, -30, 30)))
        error = seen * (1 - true) - false * true
        gradients = [error @ target - decay * context, error.T @ context - decay * target, error.sum(0)]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weights[i] = weights[i] + pace * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    context, target, bias = (w.astype(np.float64) for w in weights)
    logits = context @ target.T + bias
    logits -= logits.max(1, keepdims=True)
    return (logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)


def class_count(tokens: int, most: int) -> int:
    """How many classes a corpus of so many tokens can teach: they grow with its cube root, from 1024 to ``most``."""
    return min(max(1024, round(6 * tokens ** (1 / 3))), most)


def fit(
    documents: DataFrame, head: int = 1 << 17, own: int | None = None, endings: int | None = None, most_classes: int = 1448
) -> LanguageModel:
    """Learns from every text of ``documents`` (column ``text``).

    ``head`` words are kept in the model with their counts, ``own`` of them as classes of their own;
    ``endings`` classes hold the words with the same last three bytes, one class holds the rest. By
    default there are more of both the larger the corpus is, up to ``most_classes`` in all. That bounds
    memory: each task counts pairs of classes in a table of 8 bytes a pair, 17 MB by default, and
    training holds about 120 bytes a pair on the driver.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    counted = texts.mapInArrow(_count_words, "word long, form int, n long")
    counts = stored(counted.groupBy("word").agg(F.first("form").alias("form"), F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    classes = class_count(totals[0], most_classes)
    own = classes // 2 if own is None else own
    endings = classes - own - 1 if endings is None else endings
    # The most frequent words, cut where counts differ by about a hundredth, so no more than ``head``
    # rows leave the tasks. Levels are few, whatever the size of the corpus.
    level = F.floor(F.log2("n") * 64)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    taken = np.cumsum([row["count"] for row in levels]) <= head
    lowest = min([row["level"] for row, fits in zip(levels, taken) if fits], default=float("inf"))
    top = counts.where(level >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own_words = top.head(own)
    taken = spark.createDataFrame([(int(w),) for w in own_words["word"]] or [(0,)], "word long")
    shared = counts.join(F.broadcast(taken), "word", "left_anti")
    by_form = shared.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    frequent = by_form.orderBy(F.desc("n"), "form").limit(endings).toPandas()

    top = top.assign(key=top["word"].to_numpy().astype(np.int64).view(np.uint64), cls=-1)
    top.loc[top.index[: len(own_words)], "cls"] = np.arange(len(own_words))
    end = top.index[top["word"] == 0]
    size = len(own_words) + len(frequent) + 1
    mass = np.ones(size)
    mass[: len(own_words)] += own_words["n"].to_numpy() + 1
    mass[len(own_words) : size - 1] += frequent["n"].to_numpy() + frequent["v"].to_numpy()
    mass[-1] += totals[0] + totals[1] - (mass[:-1] - 1).sum()
    # A class of one frequent word has no unseen words.
    mass[: len(own_words)] -= 1
    top, frequent = top.sort_values("key"), frequent.assign(cls=len(own_words) + np.arange(len(frequent))).sort_values("form")
    model = LanguageModel(
        head=top["key"].to_numpy() if len(top) else np.full(1, NO_WORD),
        head_count=top["n"].to_numpy() if len(top) else np.zeros(1, np.int64),
        head_class=top["cls"].to_numpy() if len(top) else np.full(1, -1),
        forms=frequent["form"].to_numpy(), form_class=frequent["cls"].to_numpy(), other_class=size - 1,
        end_class=int(top["cls"].loc[end[0]]) if len(end) and top["cls"].loc[end[0]] >= 0 else size - 1,
        table=np.zeros((size, size)), class_mass=np.log10(mass), tokens=int(totals[0]), distinct=int(totals[1]),
        counts=counts.select("word", "n"),
    )
    shipped = spark.sparkContext.broadcast(_without_counts(model))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        pairs = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                cls, _ = _classes(known, *_tokens(split_words(chunk.column("text")))[:2])
                pairs += np.bincount(_contexts(known, cls) * size + cls, minlength=size * size)
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(pairs[at])], names=["pair", "n"])

    # At most size * size rows come back.
    seen = texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[seen["pair"].to_numpy(dtype=np.int64)] = seen["n"].to_numpy()
    model.table = train_classes(pairs.reshape(size, size)).astype(np.float32)
    return model


def _without_counts(model: LanguageModel) -> LanguageModel:
    return LanguageModel(**{**model.__dict__, "counts": None})


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds to each row ``n_tokens``, ``n_known``, ``base_score`` and ``score``; other columns stay.

    Both scores are log10 probabilities of the whole text with its end token: by add-one unigram
    counts, and by the model. Counts of words outside the model's head are joined from the table
    of all counts; both scores need the same sum over them. Repeated rows are scored each.
    """
    spark = documents.sparkSession
    names = {c.lower() for c in documents.columns}
    extra = [c for c in ("n_tokens", "n_known", "base_score", "score") if c in names]
    kept = documents.drop(*extra)
    shipped = spark.sparkContext.broadcast(_without_counts(model))
    floor = float(np.log10(model.tokens + model.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        head_score = np.log10(known.head_count + 1.0)
        for batch in batches:
            for chunk in in_chunks(batch, "_text"):
                key, form, ends = _tokens(split_words(chunk.column("_text")))
                cls, at = _classes(known, key, form)
                first = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
                by_text = lambda x: np.add.reduceat(x, first)
                rare = at < 0
                counted = by_text(np.where(rare, 0.0, head_score[at]))
                # Of a word class with one member, the member's count over the class's mass is 1.
                fitted = known.table[_contexts(known, cls), cls].astype(np.float64) - known.class_mass[cls]
                lengths = by_text(rare.astype(np.int64))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(key[rare].view(np.int64))
                )
                tokens = by_text(np.ones(len(key), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*[chunk.column(i) for i in range(chunk.num_columns - 1)], pa.array(tokens), pa.array(tokens - lengths),
                     pa.array(counted), pa.array(by_text(fitted)), lists],
                    names=[*chunk.schema.names[:-1], "_tokens", "_known", "_counted", "_fitted", "_rare"],
                )

    # The text itself is not carried through the joins; other columns are packed to keep their names apart.
    packed = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns if c != "text"]).alias("_row"), F.col("text").alias("_text"))
    schema = f"_row {packed.schema['_row'].dataType.simpleString()}, _tokens long, _known long, _counted double, _fitted double, _rare array<long>"
    rows = stored(packed.mapInArrow(run, schema).withColumn("_id", F.monotonically_increasing_id()), "text-scores")
    sums = (
        rows.select("_id", F.explode("_rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("_id")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("_more"), F.count("*").alias("_found"))
    )
    counted = F.col("_counted") + F.coalesce("_more", F.lit(0.0))
    return rows.drop("_rare").join(sums, "_id", "left").select(
        "_row.*", F.col("_tokens").alias("n_tokens"), (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        (counted - F.col("_tokens") * F.lit(floor)).alias("base_score"), (counted + F.col("_fitted")).alias("score"),
    )


def held_out(modulus: int, remainder: int) -> Column:
    """True for rows whose ``doc_id``, hashed as text, falls into the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of all documents under a model trained on six sevenths of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    folds = documents.withColumn("held_out", held_out(7, 2))
    model = fit(folds.where("not held_out"))
    return score(folds, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
