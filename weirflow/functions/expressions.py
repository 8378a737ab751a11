"""Putting SQL expression text to work on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """A column name as an identifier. Tag names may hold dots, spaces or any other character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Column names as a comma-separated list of identifiers."""
    return ", ".join(map(quoted, names))


def double(number: float) -> str:
    """A double literal. A bare ``0.7`` would be a decimal, whose products differ in the last digit."""
    return f"{float(number)!r}D"


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def compiled_array(expressions: Iterable[str], condition: str = "true") -> str:
    """An array of many computed entries; null unless a condition holds.

    ``transform`` would interpret every entry, and a plain array makes its stage's generated method too long for the JVM
    to compile. Beside a lambda, the entries get short methods of their own.
    """
    return f"IF(forall(array({condition}), holds -> holds), {array(expressions)}, NULL)"


def derive(
    df: DataFrame, columns: Mapping[str, str] | None = None, /, **named: str
) -> DataFrame:
    """Add or replace columns, each given as an expression over the existing ones."""
    changed = {
        name: f"{sql} AS {quoted(name)}"
        for name, sql in (dict(columns or {}) | named).items()
    }
    # The other columns get no alias: each one can double the constraints that the optimizer tracks.
    return (
        df.selectExpr(*({name: quoted(name) for name in df.columns} | changed).values())
        if changed
        else df
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str] | None = None,
    /,
    **named: str,
) -> DataFrame:
    """One row per key, with a column for each aggregate expression."""
    aggregates = dict(columns or {}) | named
    return df.groupBy(*map(quoted, keys)).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def extend_schema(df: DataFrame, fields: str) -> StructType:
    """A table's schema followed by some more fields, given in DDL."""
    return StructType([*df.schema, *StructType.fromDDL(fields)])
