"""Tests that row numbering, windows, quantiles and joins are independent of how a series is partitioned."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.helpers import assert_same_rows, collect_sorted_rows
from weirflow.operators.as_of import as_of_join
from weirflow.operators.joins import cogroup, lookup_join
from weirflow.operators.quantiles import exact_quantiles
from weirflow.operators.ranking import latest_row, latest_rows_per_key
from weirflow.operators.series import LENGTH, POSITION, number_rows
from weirflow.operators.window_functions import (
    Change,
    DecayedSum,
    PreviousNonNull,
    Lag,
    NextNonNull,
    Lead,
    SumBefore,
    TrailingMean,
    TrailingSum,
)
from weirflow.operators.windows import add_windows
from weirflow.session import BLOCK_ROWS, BROADCAST_BYTES
from weirflow.sources.tables import create_small_dataframe


def test_number_rows_orders_rows_and_keeps_first_duplicate(spark, any_block_size):
    # Skewed input: most rows fall in a narrow time range, with one distant outlier.
    rows = [("busy", time // 2, 1000 - time) for time in range(100)] + [
        ("busy", 10**12, 0),
        ("single", 5, 1),
    ]
    df = create_small_dataframe(
        spark, rows, "key STRING, time BIGINT, arrival BIGINT"
    ).repartition(3)
    series = number_rows(df, ["key"], ["time"], first_by="arrival")
    expected = [
        ("busy", position, 51, 999 - 2 * position) for position in range(50)
    ] + [("busy", 50, 51, 0), ("single", 0, 1, 1)]
    assert (
        collect_sorted_rows(series.rows, "key", POSITION, LENGTH, "arrival") == expected
    )


def test_without_keys_all_rows_form_one_series(spark, any_block_size):
    lagged = add_windows(
        number_rows(spark.range(40), [], ["id"]), {"before": Lag("id", 1)}
    )
    assert lagged.to_frame().columns == ["id", "before"]
    assert collect_sorted_rows(lagged.rows, "id", "before") == [(0, None)] + [
        (row, row - 1) for row in range(1, 40)
    ]


def test_long_series_is_distributed_across_tasks(spark, configure):
    configure(BLOCK_ROWS, 500)
    series = number_rows(
        spark.range(20_000).selectExpr("1 AS key", "id"), ["key"], ["id"]
    )
    sums_df = add_windows(series, {"total": SumBefore("id")}).rows
    per_task = sums_df.selectExpr(
        "spark_partition_id() AS task", "total = id * (id - 1) / 2 AS is_right"
    ).toPandas()
    assert per_task.is_right.all()
    assert per_task.task.value_counts().max() < 20_000 / 3


def test_task_retries_do_not_change_results(spark, configure):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    configure(BLOCK_ROWS, 500)
    series = number_rows(
        inject_failure(spark.range(0, 6000, numPartitions=2)), [], ["id"]
    ).transform(inject_failure)
    sums_df = inject_failure(add_windows(series, {"total": SumBefore("id")}).to_frame())
    assert_same_rows(
        sums_df, spark.range(6000).selectExpr("id", "id * (id - 1) DIV 2 AS total")
    )


@pytest.mark.parametrize(
    "block_rows", [1000, 32, 6], ids=["whole", "blocks", "blocks_of_blocks"]
)
def test_window_functions_match_brute_force(spark, configure, block_rows):
    configure(BLOCK_ROWS, block_rows)
    rng = np.random.default_rng(1)
    constant_runs = [3.3] * 30 + [0.0] * 30
    values_by_steps = {
        0: brute_force.random_values(rng, 9),
        1: [None] * 8,
        5: constant_runs,
        20: brute_force.random_values(rng, 130, 0.02),
    }
    rows = [
        (steps, time, value)
        for steps, values in values_by_steps.items()
        for time, value in enumerate(values)
    ]
    series = number_rows(
        create_small_dataframe(spark, rows, "own INT, time INT, x DOUBLE"),
        ["own"],
        ["time"],
    )

    window_classes = {"lag": Lag, "lead": Lead, "diff": Change}
    window_classes |= {"sum": TrailingSum, "mean": TrailingMean}
    functions = {
        f"{kind}_{steps}": window_cls("x", steps)
        for kind, window_cls in window_classes.items()
        for steps in (3, "own")
    }
    functions |= {"earlier": PreviousNonNull("x"), "later": NextNonNull("x")}

    expected = []
    for series_steps, values in values_by_steps.items():
        columns = {"own": series_steps, "time": range(len(values)), "x": values}
        for kind in window_classes:
            columns[f"{kind}_3"] = brute_force.feature(values, kind, 3)
            columns[f"{kind}_own"] = brute_force.feature(values, kind, series_steps)
        float_values = pd.Series(values, dtype=float)
        pdf = pd.DataFrame(
            columns
            | {
                "earlier": float_values.shift(1).ffill(),
                "later": float_values.shift(-1).bfill(),
            }
        )
        expected.append(pdf.astype({name: float for name in ("x", *functions)}))
    result = add_windows(series, functions).rows.select("own", "time", "x", *functions)
    assert_same_rows(result, pd.concat(expected))


@pytest.mark.parametrize("steps", [5, 48])
def test_outlier_does_not_affect_mean_after_leaving_window_frame(
    spark, any_block_size, steps
):
    values = np.random.default_rng(2).normal(300, 20, 120).tolist()
    values[3], values[60] = 3.4e38, 1e15
    series = number_rows(
        create_small_dataframe(spark, enumerate(values), "time INT, x DOUBLE"),
        [],
        ["time"],
    )
    means = collect_sorted_rows(
        add_windows(series, {"mean": TrailingMean("x", steps)}).rows, "time", "mean"
    )
    expected = brute_force.feature(values, "mean", steps)
    assert [mean for _, mean in means] == [
        value and pytest.approx(value, rel=1e-13) for value in expected
    ]


def test_multiple_trailing_sums_use_same_sort_count_as_single_lag(spark, capsys):
    values = np.random.default_rng(3).normal(0, 1, 300).tolist()
    window_sizes = (1, 2, 3, 4, 15, 16, 17, 63, 64, 255, 288)
    series = number_rows(
        create_small_dataframe(spark, enumerate(values), "time INT, x DOUBLE"),
        [],
        ["time"],
    )
    sums_df = add_windows(
        series, {f"sum{steps}": TrailingSum("x", steps) for steps in window_sizes}
    ).rows

    def count_sorts(df):
        df.explain("formatted")
        return capsys.readouterr().out.count(") Sort")

    assert count_sorts(sums_df) == count_sorts(
        add_windows(series, {"previous": Lag("x", 1)}).rows
    )
    actual = sums_df.toArrow().sort_by("time")
    for steps in window_sizes:
        expected = [
            value and pytest.approx(value)
            for value in brute_force.feature(values, "sum", steps)
        ]
        assert actual[f"sum{steps}"].to_pylist() == expected


@pytest.mark.parametrize(
    "block_rows",
    [1000, 100, 16],
    ids=["whole", "frames_within_a_block", "frames_across_blocks"],
)
def test_per_series_window_frames_keep_precision_near_outliers(
    spark, configure, block_rows
):
    configure(BLOCK_ROWS, block_rows)
    values = np.random.default_rng(4).normal(300, 20, 200).tolist()
    window_sizes = (0, 1, 2, 7, 8, 31, 32, 33)
    values[3], values[120], values[190] = 3.4e38, 1e15, None
    rows = [
        (steps, time, value)
        for steps in window_sizes
        for time, value in enumerate(values)
    ]
    series = number_rows(
        create_small_dataframe(spark, rows, "own INT, time INT, x DOUBLE"),
        ["own"],
        ["time"],
    )
    sums = {"short": TrailingSum("x", "own"), "long": TrailingSum("x", "triple")}
    actual = add_windows(series.derive(triple="3 * own"), sums).rows.toArrow()
    actual = actual.sort_by([("own", "ascending"), ("time", "ascending")])
    for name, factor in (("short", 1), ("long", 3)):
        expected = [
            total
            for steps in window_sizes
            for total in brute_force.feature(values, "sum", factor * steps)
        ]
        assert actual[name].to_pylist() == [
            total and pytest.approx(total, rel=1e-13) for total in expected
        ]


def test_per_series_window_frames_use_same_sort_count_as_single_lag(spark, capsys):
    window_size_exprs = {
        f"steps{factor}": f"{factor} * (id % 3)" for factor in range(1, 6)
    }
    series = number_rows(
        spark.range(300).selectExpr("id", "id % 3 AS key"), ["key"], ["id"]
    ).derive(window_size_exprs)

    def count_sorts(functions):
        add_windows(series, functions).rows.explain("formatted")
        return capsys.readouterr().out.count(") Sort")

    assert count_sorts(
        {f"sum_{steps}": TrailingSum("id", steps) for steps in window_size_exprs}
    ) == count_sorts({"previous": Lag("id", 1)})


def test_as_of_join_includes_exact_matches_in_both_directions(spark, any_block_size):
    events_df = create_small_dataframe(
        spark,
        [("a", 6, 7), *(("a", n, n) for n in range(0, 60, 3))],
        "key STRING, ts INT, v INT",
    )
    df = create_small_dataframe(
        spark,
        [("a", -1), ("a", 6), ("a", 31), ("a", 99), ("b", 6)],
        "key STRING, time INT",
    )
    for ahead, expected in [
        (False, [None, 7, 30, 57, None]),
        (True, [0, 6, 33, None, None]),
    ]:
        actual = collect_sorted_rows(
            as_of_join(df, "time", events_df, ["key"], "v", ahead=ahead),
            "key",
            "time",
            "v",
        )
        assert [value for *_, value in actual] == expected


def test_trailing_mean_of_constant_values_is_exact(spark):
    values = [1e9 / 3] * 5 + [0.1] * 20 + [0.0] * 20
    series = number_rows(
        create_small_dataframe(spark, enumerate(values), "time INT, x DOUBLE"),
        [],
        ["time"],
    )
    means = collect_sorted_rows(
        add_windows(series, {"mean": TrailingMean("x", 7)}).rows, "time", "mean"
    )
    assert {mean for _, mean in means[12:26]} == {0.1}
    assert {mean for _, mean in means[32:]} == {0.0}


@pytest.mark.parametrize("block_rows", [5000, 1100])
def test_decayed_sums_stay_exact_when_weights_would_overflow(
    spark, configure, block_rows
):
    configure(BLOCK_ROWS, block_rows)
    values = np.random.default_rng(2).normal(100, 30, 2500).tolist()
    decays = {"none": 0.0, "fast": 1 / 3, "slow": 0.9999}
    expected = {name: [0.0] for name in decays}
    for name, decay in decays.items():
        for value in values[:-1]:
            expected[name].append(decay * expected[name][-1] + value)
    series = number_rows(
        create_small_dataframe(spark, enumerate(values), "time INT, x DOUBLE"),
        [],
        ["time"],
    )
    sums = add_windows(
        series, {name: DecayedSum("x", decay) for name, decay in decays.items()}
    )
    assert_same_rows(
        sums.rows.select("time", *decays),
        pd.DataFrame({"time": range(len(values))} | expected),
    )


def test_quantiles_of_large_groups_are_exact(spark):
    rng, n_rows = np.random.default_rng(3), 30_000
    pdf = pd.DataFrame(
        {
            "group": np.where(np.arange(n_rows) < 6, "tiny", "large"),
            "skewed": rng.lognormal(0, 3, n_rows),
            "flag": (rng.random(n_rows) < 0.25).astype(float),
            "sparse": np.where(
                rng.random(n_rows) < 0.001, rng.normal(size=n_rows), np.nan
            ),
            "absent": np.nan,
        }
    )
    value_exprs = {name: name for name in pdf.columns[1:]}
    actual = exact_quantiles(
        spark.createDataFrame(pdf).repartition(5),
        ["group"],
        value_exprs,
        (0.25, 0.5, 0.75),
    ).collect()
    assert len(actual) == 2
    for row in actual:
        for name in value_exprs:
            non_null = pdf[name][pdf.group == row.group].dropna()
            assert row[name] == (
                pytest.approx(np.quantile(non_null, [0.25, 0.5, 0.75]), rel=1e-13)
                if len(non_null)
                else None
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, configure, how):
    configure(BLOCK_ROWS, 20)
    configure(BROADCAST_BYTES, 10)
    df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 0, nullif(id % 5, 4)) AS key", "map('a', id) AS tags"
    )
    lookup_df = create_small_dataframe(
        spark, [(0, "hot"), (1, "cold"), (9, "unused")], "key BIGINT, name STRING"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        joined_df.drop("tags"), df.join(lookup_df, "key", how).drop("tags")
    )


def test_cogroup_preserves_timestamps_in_non_utc_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Shanghai")
    timestamps_df = spark.range(3).selectExpr("id", "timestamp_seconds(id) AS ts")
    result = cogroup(
        timestamps_df,
        spark.range(2),
        ["id"],
        lambda left, right: left,
        timestamps_df.schema,
        "id",
        2,
    )
    assert collect_sorted_rows(
        result.selectExpr("id", "unix_seconds(ts) AS second"), "id", "second"
    ) == [(0, 0), (1, 1), (2, 2)]


def test_latest_rows_preserve_nulls_and_break_ties_by_next_column(spark):
    rows = [("a", 1, 1, 1.0), ("a", 2, 2, 2.0), ("a", 2, 3, None), ("b", 0, 4, 4.0)]
    df = create_small_dataframe(
        spark, rows, "key STRING, time INT, id INT, x DOUBLE"
    ).repartition(3)
    assert collect_sorted_rows(latest_row(df, ["key"], ["time", "id"]), "id", "x") == [
        (3, None),
        (4, 4.0),
    ]
    assert collect_sorted_rows(
        latest_rows_per_key(df, ["key"], ["time", "id"], 2), "id", "recency"
    ) == [(2, 2), (3, 1), (4, 1)]
