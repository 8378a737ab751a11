"""Pipeline that turns raw documents into shuffled, tokenised training data.

Run it with ``run(spark, data_dir)``, where the directory contains ``documents.parquet`` and ``labels.parquet``. Each
stage consumes the full output of the previous stage, and all but the last preserve the input schema. Every stage
processes texts of any length without truncation and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.llm.exact_dedup import drop_exact_duplicates
from weirflow.llm.frames import column, pack_columns, stable_id, unpack_columns
from weirflow.llm.mixing import mix_sources
from weirflow.llm.near_dedup import drop_near_duplicates
from weirflow.llm.sentence_pieces import Vocabulary, add_token_ids
from weirflow.llm.tables import read_corpus_table
from weirflow.llm.toxicity import drop_toxic, fit_toxicity
from weirflow.sources.stores import VersionedTable, resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``data_dir``. Null text is treated as empty."""
    model = fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id even if rows repeat. Null text equals empty text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Null is a separate source."""
    packed_df = pack_columns(
        docs,
        doc_id=stable_id("doc_id", "text"),
        source=column("source"),
        text=column("text"),
    )
    return unpack_columns(mix_sources(packed_df))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, preserving row order. Null text yields no tokens."""
    return add_token_ids(docs, Vocabulary.load()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages in order. Each writes a Parquet table under ``out_dir``, which the next stage reads.

    All tables of a run share one new version number, so nothing is overwritten. If the last run in ``out_dir`` was
    interrupted, ``resume`` continues after its last completed stage. The input must not have changed since that run.
    """
    folder = resolve_output_folder(spark, out_dir, "corpus")
    tables = [VersionedTable(folder / name) for name, _ in STAGES]
    checkpoints = [
        (version, completed)
        for completed, table in enumerate(tables, 1)
        if (version := table.version()) is not None
    ]
    version, completed = max(checkpoints, default=(-1, len(STAGES)))
    if not resume or completed == len(STAGES):
        version, completed = version + 1, 0

    docs = (
        tables[completed - 1].read()
        if completed
        else read_corpus_table(spark, data_dir, "documents")
    )
    for (_, stage), table in zip(STAGES[completed:], tables[completed:], strict=True):
        docs = table.write(stage(spark, docs, data_dir), version)
    return docs
