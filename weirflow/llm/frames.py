"""Helpers for isolating an operator's working columns from the caller's, deriving row ids and sampling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def stable_id(id_col: str, text_col: str) -> Column:
    """Return the row id as a long. Null ids fall back to a text hash offset by 2**62, so those rows sort last."""
    fallback_id = F.shiftrightunsigned(F.xxhash64(text_or_empty(text_col)), 2) + 2**62
    return F.coalesce(column(id_col).cast("long"), fallback_id)


def uniform(*seeds: Column) -> Column:
    """Hash the seeds to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_columns(df: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a struct named ``row`` and add the working columns alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_columns(df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append the results, replacing columns of the same name."""
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {name: F.col("row")[name] for name in passthrough_names} | result_cols
    return df.select(*(value.alias(name) for name, value in columns.items()))
