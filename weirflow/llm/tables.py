"""Schemas and a reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "pages": "page_id LONG, url STRING, html STRING",
    "conversations": "conv_id LONG, turn LONG, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
