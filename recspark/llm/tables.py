"""Typed scans of the corpus tables and shared stage helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.sources.tables import table_path

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABELS = "doc_id BIGINT, quality INT, toxic INT"
BENCHMARK = "item_id BIGINT, text STRING"
PAGES = "page_id BIGINT, url STRING, html STRING"
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

SCHEMAS = {"documents": DOCUMENTS, "labels": LABELS, "benchmark": BENCHMARK, "pages": PAGES, "embeddings": EMBEDDINGS}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one corpus table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
