import pytest
from hypothesis import given
from hypothesis import strategies as st

from weirflow.functions import json_values, numeric, tags, times
from weirflow.functions.expressions import derive, quoted
from weirflow.sources.tables import create_small_dataframe


def evaluate(spark, expression, values, data_type="STRING"):
    df = create_small_dataframe(spark, ([value] for value in values), f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamp_strings_are_parsed_strictly_as_utc(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    micros_expr = f"unix_micros({times.parse_time('x')})"
    valid = [
        "1970-01-01 00:00:01",
        "1970-01-01T00:00:01.5",
        "1969-12-31 23:59:59.999999",
    ]
    assert evaluate(spark, micros_expr, valid) == [1_000_000, 1_500_000, -1]
    invalid = [
        None,
        "2025-02-30 08:15:00",
        "2025-03-07 24:00:00",
        "2025-03-07 10:00:60",
        "0000-01-01 00:00:00",
        "2025-03-07",
        " 2025-03-07 10:00:00",
        "2025-03-07 10:00:00\n",
        "2025-03-07 10:00:00Z",
        "2025-03-07 10:00:00.1234567",
    ]
    assert evaluate(spark, micros_expr, invalid) == [None] * len(invalid)
    ts_expr = times.parse_time("x")
    formatted_expr = f"concat({times.format_utc(ts_expr, 'yyyyMMddHHmmss')}, ' ', {times.utc_date(ts_expr)})"
    assert evaluate(spark, formatted_expr, ["2025-03-09 02:30:00"]) == [
        "20250309023000 2025-03-09"
    ]


def test_bucket_start_floors_pre_epoch_timestamps(spark):
    start_expr = f"unix_seconds({times.bucket_start('timestamp_micros(x)', 300)})"
    assert evaluate(spark, start_expr, [-1, 0, 299_999_999, 300_000_000], "BIGINT") == [
        -300,
        0,
        0,
        300,
    ]


def test_hours_to_steps_rounds_half_to_even(spark):
    intervals = [5.0, 60.0, 12.0, 20.0]
    assert [times.hours_to_steps(0.5, minutes) for minutes in intervals] == [6, 0, 2, 2]
    assert evaluate(spark, times.hours_to_steps(0.5, "x"), intervals, "DOUBLE") == [
        6,
        0,
        2,
        2,
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    inputs = [
        "1.5",
        "-.5",
        "+2.",
        "1e3",
        "1,5",
        " 1",
        "1d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "",
    ]
    assert (
        evaluate(spark, numeric.parse_number("x"), inputs)
        == [1.5, -0.5, 2.0, 1000.0] + [None] * 8
    )


def test_clip_preserves_nulls_and_applies_lower_bound_first(spark):
    assert evaluate(
        spark, numeric.clip("x", "1D", "2D"), [0.0, 1.5, 3.0, None], "DOUBLE"
    ) == [1.0, 1.5, 2.0, None]
    assert evaluate(spark, numeric.clip("x", "2D", "1D"), [0.0, 3.0], "DOUBLE") == [
        1.0,
        1.0,
    ]


def test_parse_document_requires_single_complete_json_value(spark):
    # Synthetic documents, most of them deliberately malformed.
    documents = [
        '{"a": 1}',
        ' {"a": 1, "a": 2} ',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1',
        "[{}]",
        "{'a': 1}",
        "",
        "null",
    ]
    documents += [
        '{"a": 7},"b":"x"',
        '{"a": 7},"closed":true} x',
        '{"a": 7},{}',
        '{"a": 7}] x',
        '{},"body":{"a": 1}',
    ]
    parsed_expr = json_values.parse_document("x", json_values.object_schema(["a"]))
    assert (
        evaluate(spark, f"{parsed_expr} IS NOT NULL", documents)
        == [True, True] + [False] * 12
    )


def test_json_accessors_do_not_coerce_types(spark):
    value_expr = (
        json_values.parse_document("x", json_values.object_schema(["a"])) + ".a"
    )
    documents = [
        f'{{"a": {literal}}}'
        for literal in ("7", "2.5", '"7"', "true", "null", "[7]", "3000000000")
    ]
    assert evaluate(spark, json_values.as_number(value_expr), documents) == [
        7.0,
        2.5,
        None,
        None,
        None,
        None,
        3e9,
    ]
    assert (
        evaluate(spark, json_values.as_integer(value_expr), documents)
        == [7] + [None] * 6
    )
    assert (
        evaluate(spark, json_values.as_string(value_expr), documents)
        == [None, None, "7"] + [None] * 4
    )
    assert (
        evaluate(spark, json_values.as_boolean(value_expr), documents)
        == [None] * 3 + [True] + [None] * 3
    )


def test_tag_resolution_matches_in_python_and_sql(spark):
    tag_lists = [["a, b", "c ", "a"], ["\tb ,t,"], []]
    expected = [["a", "b", "c ", "t"], ["b", "t", ""], ["t"]]
    assert [tags.resolve_tags(entries, "t") for entries in tag_lists] == expected
    assert (
        evaluate(spark, tags.requested_tags("x", "'t'"), tag_lists, "ARRAY<STRING>")
        == expected
    )


@given(st.lists(st.text("ab, ", max_size=6), max_size=5), st.text("ab", max_size=2))
def test_resolve_tags_is_idempotent(entries, target):
    resolved = tags.resolve_tags(entries, target)
    assert tags.resolve_tags(resolved, target) == resolved


def test_targets_default_to_outflow_tags_and_must_exist():
    assert tags.resolve_targets(["inflow", "OUTFLOW_a", "outflow_b"]) == [
        "OUTFLOW_a",
        "outflow_b",
    ]
    with pytest.raises(ValueError, match="no outflow"):
        tags.resolve_targets(["inflow"])
    with pytest.raises(ValueError, match="Unknown target: 'cod'"):
        tags.resolve_targets(["outflow"], ["cod"])


def test_tags_with_special_characters_work_as_column_names(spark):
    name = "PAC.dosing `rate` 池温"
    df = derive(derive(spark.range(1), {name: "2"}), {name: f"{quoted(name)} + 1"})
    assert df.first().asDict() == {"id": 0, name: 3}
