"""Licence notices in texts, found with a positional index of rare words.

The index holds, for each telling word of some known notices, its places in them. A notice is looked
up by the rarest word of its key phrase, by how many of all texts hold the word: each place of that word
in a text says where the notice would begin. From there, the places of the notice's other words
follow, and are intersected with the places of the text's licence words. A notice is found where its
key phrase is complete and enough of its weight is in place; as no notice counts without its key phrase,
the look-up misses none, however many a text holds. The three base phrases are notices that are all
key phrase.

Everything is a DataFrame expression: texts are split once, next to their source, and only texts
with licence words take part in what follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.storage import stored

# label, phrase
BASE_PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

# label, notice, key phrase
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free"),
    ("apache", "licensed under the apache license version", "apache license"),
    ("gpl", "licensed under the gnu general public license version", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    ("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
)

# Words that join others; they hold a place in a notice but are not looked up outside key phrases.
CONNECTING = frozenset("a and any are for in is it of or the this to under use with".split())

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII, after A-Z are lower-cased; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, SEPARATORS), lambda word: word != "")


def _postings(spark: SparkSession) -> DataFrame:
    """word, notice, label, base, place, key: whether the place belongs to the key phrase."""
    rows = []
    for number, (label, notice, phrase) in enumerate([*((x, y, y) for x, y in BASE_PHRASES), *NOTICES]):
        words, key = notice.split(), phrase.split()
        begin = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        for place, word in enumerate(words):
            in_key = begin <= place < begin + len(key)
            if in_key or word not in CONNECTING:
                rows.append((word, number, label, number < len(BASE_PHRASES), place, in_key))
    return spark.createDataFrame(rows, "word string, notice int, label string, base boolean, place int, key boolean")


def scan(documents: DataFrame, least_share: float = 0.6) -> DataFrame:
    """One row per row of ``documents``: its columns in ``_row``, and the licences in its ``text``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many base phrases stand in the text and
    where the first and last of them begin (null if none); ``base_labels`` and ``found_labels``, sorted
    arrays; ``score``: the largest share of a notice's weight in place at a complete key phrase, else 0.
    ``least_share`` is the share that a notice needs. Null texts are empty; repeated rows are scanned each.
    """
    spark = documents.sparkSession
    postings = _postings(spark)
    known = sorted({row[0] for row in postings.select("word").collect()})
    places = F.filter(
        F.transform("_words", lambda word, i: F.when(word.isin(known), F.struct(word.alias("word"), i.alias("at")))), lambda x: x.isNotNull()
    )
    rows = documents.select(F.struct("*").alias("_row"), split_words(F.col("text")).alias("_words"))
    rows = rows.select(F.col("_row").dropFields("text").alias("_row") if len(documents.columns) > 1 else F.lit(None).alias("_row"), F.size("_words").cast("long").alias("n_words"), places.alias("places"))
    rows = stored(rows.withColumn("_id", F.monotonically_increasing_id()), "licence-words")

    hits = rows.select("_id", F.inline("places"))
    total = rows.count()
    texts = hits.groupBy("word").agg(F.count_distinct("_id").alias("texts"))
    weighed = stored(texts.select("word", F.log1p(F.lit(total) / F.col("texts")).alias("weight")), "licence-word-weights")
    postings = postings.join(weighed, "word", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0) + F.log1p(F.lit(float(total + 1)))))
    whole = postings.groupBy("notice").agg(F.sum("weight").alias("whole"), F.sum(F.col("key").cast("int")).alias("keys"))
    postings = stored(postings.join(whole, "notice"), "licence-postings")

    notice = ["notice", "label", "base", "whole", "keys"]
    rarest = F.max_by(F.struct("word", "place"), F.struct("weight", -F.col("place")))
    leads = postings.where("key").groupBy("notice").agg(rarest.alias("lead")).select("notice", "lead.*")
    begins = hits.join(F.broadcast(leads), "word").select("_id", "notice", (F.col("at") - F.col("place")).alias("begin"))
    expected = begins.join(F.broadcast(postings), "notice").withColumn("at", F.col("begin") + F.col("place"))
    aligned = expected.join(hits, ["_id", "at", "word"]).groupBy("_id", *notice, "begin").agg(
        F.sum("weight").alias("held"), F.sum(F.col("key").cast("int")).alias("found")
    ).where("found = keys")
    share = F.least(F.lit(1.0), F.col("held") / F.col("whole"))
    base = F.col("base")
    found = aligned.groupBy("_id").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("begin"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("begin"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(base | (share >= least_share), F.col("label")))).alias("found_labels"),
        F.max(F.when(~base, share)).alias("score"),
    )
    none = F.array().cast("array<string>")
    return rows.drop("places").join(found, "_id", "left").select(
        "_row", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("found_labels", none).alias("found_labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    found = scan(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "_row.doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("found_labels", ",").alias("labels"), "score",
    )
