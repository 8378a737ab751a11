"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.llm.tables import TABLES
from weirflow.sources.tables import create_small_dataframe

# Names that collide with the operators' temporary columns, plus some that need quoting.
CLASHING_NAMES = (
    "row id key Key_ doc hash content node size variant places cut component text_hash best rest others _salt a.b `"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id LONG, text STRING",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("kind"), F.lit("extra"))}
    )


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    rows = result.toArrow().to_pylist()
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(
        row[name] == name and row["tags"] == [("kind", "extra")]
        for row in rows
        for name in CLASHING_NAMES
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            ).fetchall()
        return conn.sql(sql).to_arrow_table()
