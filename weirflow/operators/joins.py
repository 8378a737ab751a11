"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from weirflow.functions.expressions import derive, column_list, quoted, summarize
from weirflow.functions.sizes import row_bytes
from weirflow.session import BLOCK_ROWS, BROADCAST_BYTES, setting
from weirflow.workspace import checkpoint

# Maximum number of hot keys to salt, largest first. Any other key has at most one block of rows or 1/10,000 of all rows.
MAX_SALTED_KEYS = 10_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, such as configs or per-series statistics.

    If the lookup's measured size is within the broadcast threshold, it is broadcast and ``rows`` is not shuffled.
    Otherwise, hot keys are salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup = checkpoint(lookup)
    (size_bytes,) = lookup.selectExpr(
        f"nvl(sum({row_bytes(lookup.schema)}), 0)"
    ).first()
    if size_bytes <= setting(rows.sparkSession, BROADCAST_BYTES):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys into block-sized buckets and replicates their lookup rows per salt.

    If ``lookup`` has one row per key and a column with that key's row count in ``rows``, pass the column name as
    ``row_count`` to save a pass over ``rows``.
    """
    keys = list(keys)
    block_rows = setting(rows.sparkSession, BLOCK_ROWS)
    if row_count:
        salt_counts = derive(
            lookup, _salts=f"ceil({quoted(row_count)} / {block_rows})"
        ).select(*keys, "_salts")
    else:
        salt_counts = summarize(rows, keys, _salts=f"ceil(count(*) / {block_rows})")
    hot_keys = F.broadcast(
        checkpoint(
            salt_counts.where("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, keys, how)

    # Derive the salt from row content only, so it is deterministic across task retries.
    hash_cols = column_list(
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salted_df = derive(
        rows.join(hot_keys, keys, "left"),
        _salt=f"pmod(xxhash64({hash_cols}), nvl(_salts, 1))",
    )
    replicated_df = derive(
        lookup.join(hot_keys, keys, "left"),
        _salt="explode(sequence(0, nvl(_salts, 1) - 1))",
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    partition_expr: str,
    num_partitions: int,
) -> DataFrame:
    """Apply a function to the left and right rows of each key. Groups must be bounded in size.

    Keys are partitioned by ``partition_expr`` modulo ``num_partitions``. Spark's built-in cogroup sizes partitions
    by bytes, which would put many small but expensive groups in a single task.
    """
    keys = list(map(quoted, keys))
    left_df = left.selectExpr(
        *keys, "true AS _is_left", "struct(*) AS _left"
    ).withColumn("_right", _placeholder_value(right.schema))
    right_df = right.selectExpr(*keys, "false AS _is_left", "struct(*) AS _right")
    union_df = left_df.unionByName(
        right_df.withColumn("_left", _placeholder_value(left.schema))
    )
    union_df = derive(union_df, _task=f"int(pmod({partition_expr}, {num_partitions}))")
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def apply_to_group(group: pa.Table) -> pa.Table:
        is_left = group["_is_left"].to_numpy()
        sides = (
            group[name].combine_chunks().filter(mask)
            for name, mask in (("_left", is_left), ("_right", ~is_left))
        )
        # Timestamps arrive in the session time zone, but Spark requires UTC in the output.
        return function(*map(pa.Table.from_struct_array, sides)).cast(arrow_schema)

    return (
        union_df.repartitionById(num_partitions, "_task")
        .groupBy("_task", *keys)
        .applyInArrow(apply_to_group, schema)
    )


def _placeholder_value(dtype: DataType) -> Column:
    """Build a typed placeholder with empty arrays. Sending consecutive null arrays to Python takes quadratic time."""
    if isinstance(dtype, StructType):
        return F.struct(
            *(_placeholder_value(field.dataType).alias(field.name) for field in dtype)
        )
    return (F.array() if isinstance(dtype, ArrayType) else F.lit(None)).cast(dtype)
