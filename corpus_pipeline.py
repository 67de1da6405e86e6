"""Prepares the documents table for language-model training, stage by stage.

Every stage works on what its predecessor kept. Stages return the columns of
``documents``; the last one returns token ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm import bpe, contamination, language, lines, minhash
from recspark.llm.tables import read_corpus
from recspark.session import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not among ``ids`` (rows with a null doc_id stay)."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language of the table; those without text or letters go."""
    model = language.learn_languages(docs)
    if not model.languages:  # nothing is labelled, so nothing can be told apart
        return docs
    predicted = docs.withColumn("_language", language.language_column(spark, model)["lang_pred"])
    return predicted.where(F.col("_language") != language.UNKNOWN).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines shared with earlier documents; documents of which nothing is left go."""
    cut = lines.without_common_lines(docs)
    cut = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return _without(docs, minhash.near_duplicates(docs).where("NOT kept"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return _without(docs, contamination.benchmark_passages(docs, read_corpus(spark, sf_dir, "benchmark")))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = bpe.load_vocabulary()
    encoded = docs.select("doc_id", bpe.encode_column(spark, vocabulary).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", bpe.decode_column(spark, vocabulary).alias("decoded"))


STAGES = [
    ("language", in_known_language),
    ("common lines", without_common_lines),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each result written and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
