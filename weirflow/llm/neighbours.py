"""Pair each document with the next one by descending ``doc_id``, without sorting the corpus in a single partition.

The order wraps around, so the last document is paired with the first. Ids must be unique and non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive
from weirflow.operators.joins import lookup_join
from weirflow.workspace import checkpoint

# Ids that differ only in these low bits share a block, which bounds window partition size for any id distribution.
BLOCK_BITS = 6


def next_doc_column(name: str) -> Column:
    """Return column ``name`` of the next document. Use this on the output of ``in_blocks``."""
    return F.lead(name).over(
        Window.partitionBy("block").orderBy("borrowed", F.desc("doc_id"))
    )


def in_blocks(docs: DataFrame) -> DataFrame:
    """Assign documents to a ``block``, and give each block a copy of the following document, flagged ``borrowed``."""
    blocked_docs = derive(
        docs, block=f"shiftright(doc_id, {BLOCK_BITS})", borrowed="false"
    )
    block_max_ids = checkpoint(
        blocked_docs.groupBy("block")
        .agg(F.max("doc_id").alias("value"))
        .select("value")
    )
    (max_id,) = block_max_ids.agg(F.max("value")).first()
    boundary_ids = _with_previous_value(block_max_ids).select(
        F.shiftright("value", BLOCK_BITS).alias("block"),
        F.coalesce("smaller", F.lit(max_id)).alias("doc_id"),
    )
    return blocked_docs.unionByName(
        derive(lookup_join(docs, boundary_ids, ["doc_id"]), borrowed="true")
    )


def _with_previous_value(values: DataFrame) -> DataFrame:
    """Pair each distinct ``value`` with the next ``smaller`` one, using range partitions and their maximum values."""
    partitioned = checkpoint(
        values.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    )
    partition_max = partitioned.groupBy("part").agg(F.max("value").alias("top"))
    previous_max = partition_max.select(
        "part", F.lag("top").over(Window.orderBy("part")).alias("below")
    )
    local_lag = F.lag("value").over(Window.partitionBy("part").orderBy("value"))
    return partitioned.join(F.broadcast(previous_max), "part").select(
        "value", F.coalesce(local_lag, "below").alias("smaller")
    )
