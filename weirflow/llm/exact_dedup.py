"""Exact deduplication of documents with byte-identical text."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.frames import column, pack_columns, text_or_empty, unpack_columns
from weirflow.operators.joins import salted_join
from weirflow.workspace import checkpoint

KeepPolicy = Literal["smallest", "largest"]


def content_hash(content: Column) -> Column:
    """Return the SHA-256 digest truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: KeepPolicy = "smallest",
    hash_function: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Add ``keep_id`` (the id retained among rows with identical text), ``group_size`` and a ``kept`` flag.

    Rows are grouped by both hash and content, so hash collisions never merge distinct texts. Duplicates are aggregated
    map-side before the shuffle, and the results are joined back on the hash alone unless a collision is detected.

    Null text is treated as empty. A null id is retained only if every id in the group is null. Identical rows are all
    counted and all receive the same result.
    """
    content = text_or_empty(text_col).cast("binary")
    hashed_docs = pack_columns(
        docs, id=column(id_col), content=content, hash=hash_function(content)
    )
    keep_id = (F.max if _keeps_largest(keep) else F.min)("id")
    groups = hashed_docs.groupBy("hash", "content").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )

    hash_lookup = checkpoint(groups.drop("content"))
    if hash_lookup.groupBy("hash").count().where("count > 1").isEmpty():
        marked = salted_join(
            hashed_docs.drop("content"), hash_lookup, ["hash"], row_count="group_size"
        )
    else:
        marked = salted_join(
            hashed_docs, groups.withColumnRenamed("content", "bytes"), ["hash"]
        ).where("content = bytes")
    return unpack_columns(
        marked,
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.expr("id <=> keep_id"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: KeepPolicy = "smallest",
    hash_function: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Deduplicate by text in a single shuffle, returning the row that ``mark_exact_duplicates`` keeps, unchanged.

    If several rows share the retained id, a hash of their other columns breaks the tie so exactly one remains.
    """
    other_cols = [name for name in docs.columns if name != text_col]
    payload = F.struct(
        F.struct(*map(column, other_cols)).alias("others"),
        column(text_col).isNotNull().alias("has_text"),
    )
    keep_largest = _keeps_largest(keep)
    sort_key = F.struct(
        column(id_col).isNull() != F.lit(keep_largest),
        column(id_col),
        F.xxhash64(payload.cast("string")),
    )
    content = text_or_empty(text_col).cast("binary")
    groups = docs.groupBy(
        hash_function(content).alias("hash"), content.alias("content")
    )
    deduplicated = groups.agg(
        (F.max_by if keep_largest else F.min_by)(payload, sort_key).alias("rest")
    )

    output_cols = {name: F.col("rest.others")[name] for name in other_cols}
    output_cols[text_col] = F.when(
        F.col("rest.has_text"), F.col("content").cast("string")
    )
    return deduplicated.select(
        *(output_cols[name].alias(name) for name in docs.columns)
    )


def _keeps_largest(keep: KeepPolicy) -> bool:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}.")
    return keep == "largest"
