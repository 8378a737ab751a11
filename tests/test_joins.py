"""Tests that lookup tables are broadcast based on their estimated in-memory size."""

import pytest

from weirflow.functions.sizes import row_bytes
from weirflow.operators.joins import lookup_join
from weirflow.session import BROADCAST_BYTES


@pytest.mark.parametrize(
    ("value", "size"),
    [
        ("1L", 16),
        ("double(NULL)", 16),
        ("'水水'", 22),
        ("string(NULL)", 16),
        ("X'00FF00'", 19),
        ("array(1D, 2D, NULL)", 56),
        ("CAST(NULL AS ARRAY<STRING>)", 32),
        ("named_struct('a.b', 'xyz', 'c`', 1)", 43),
        ("map('ab', 1D)", 82),
        ("array(array('a', 'bc'), NULL)", 99),
        ("parse_json('[1,2]')", 21),
    ],
)
def test_row_size_is_estimated_from_types_and_lengths(spark, value, size):
    df = spark.range(1).selectExpr(f"{value} AS `odd. name`")
    assert df.selectExpr(row_bytes(df.schema)).first()[0] == size


@pytest.mark.parametrize(
    ("values", "is_broadcast"),
    [
        (["id AS value"], True),
        (["array(named_struct('note', repeat('x', 200))) AS value"], False),
        ([f"double(NULL) AS value{i}" for i in range(30)], False),
    ],
    ids=["narrow", "long nested texts", "many null columns"],
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, capsys, values, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES, 1000)
    df = spark.range(100).selectExpr("id % 20 AS id")
    lookup_df = spark.range(10).selectExpr("id", *values)
    joined_df = lookup_join(df, lookup_df, ["id"])
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 50
