"""A training corpus from raw documents: good texts, clean lines, no near-duplicates, no benchmark passages, mixed sources.

Each stage takes the documents that the one before kept, in the same columns (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars`` and any others), and is written before the next one starts. The last
stage adds the plan of the mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm import line_rules, near_duplicates, phrase_index, quality_model, source_mixing
from gymcast.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, taught by all labels, scores at least one half."""
    featured = quality_model.with_features(docs.select(F.struct("*").alias("_doc"), "doc_id", "text"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    known = featured.select(F.col("_row.doc_id").alias("doc_id"), "_features").join(labels, "doc_id")
    scored = quality_model.predict(featured, quality_model.fit(known, "quality"))
    return scored.where("score >= 0.5").select("_doc.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep most of their text under the line rules, without the lines that fail."""
    kept = line_rules.clean_lines(docs).where("kept")
    cleaned = kept.withColumn("_row", F.col("_row").withField("text", F.col("clean_text")).withField("n_chars", F.char_length("clean_text").cast("long")))
    return cleaned.select("_row.*").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return near_duplicates.group(docs, keep_text=True).where("stays").select("_row.*").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a run of ten words of a benchmark item, also with a word or two changed, or a whole shorter item."""
    found = phrase_index.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where((F.size("items") == 0) & (F.size("near_items") == 0)).select("_row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources several times, with the order in which to read them."""
    return source_mixing.mix(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("quality rules", clean_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
