import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    csv_body,
    collect_sorted_rows,
    write_tables,
)
from weirflow.operators import splits
from weirflow.operators.features import Label, add_features_and_labels
from weirflow.operators.forecasting import ForecastSpec
from weirflow.operators.recipes import adaptive_recipe, legacy_recipe
from weirflow.operators.scaling import RobustScaler
from weirflow.operators.series import number_rows
from weirflow.plans.features import dataset_features
from weirflow.schemas import MEASUREMENTS
from weirflow.sources.tables import create_small_dataframe


def test_recipes_have_expected_feature_counts():
    assert len({feature.name for feature in adaptive_recipe(MEASUREMENTS)}) == 70
    assert len({feature.name for feature in legacy_recipe()}) == 37
    assert adaptive_recipe(["temperature"]) == []


def test_forecast_spec_rejects_unknown_target_and_non_positive_horizon():
    with pytest.raises(ValueError, match="Unknown target"):
        ForecastSpec(MEASUREMENTS, ["outflow_tp"])
    with pytest.raises(ValueError, match="positive"):
        ForecastSpec(MEASUREMENTS, steps_ahead=0)


def test_training_set_contains_exactly_the_complete_rows(spark, any_block_size):
    rng = np.random.default_rng(5)
    tags = ["inflow.a", "outflow", "blower", "tank_do"]
    columns = {name: brute_force.random_values(rng, 90, null_share=0) for name in tags}
    # This reading makes a ratio's denominator zero, so one row in the middle is incomplete.
    columns["outflow"][50] = -1e-6
    input_pdf = pd.DataFrame(
        {"ts": [timestamp_at(second) for second in range(90)]} | columns
    )
    spec = ForecastSpec(tags, steps_ahead=3, interval_seconds=7200)
    labelled_df = spec.add_features_and_labels(
        number_rows(spark.createDataFrame(input_pdf), [], ["ts"])
    ).to_frame()

    result_pdf = splits.with_split(labelled_df).toPandas().sort_values("row_no")
    complete_indices = [i for i in range(12, 87) if i != 50]
    assert list(result_pdf.row_no) == list(range(1, 75))
    assert (
        list(result_pdf.split) == ["train"] * 51 + ["validation"] * 11 + ["test"] * 12
    )
    expected = brute_force.role_features(columns, 120)
    expected["outflow_lead3steps"] = brute_force.feature(columns["outflow"], "lead", 3)
    for name, values in expected.items():
        assert list(result_pdf[name]) == pytest.approx(
            [values[i] for i in complete_indices]
        ), name


def test_features_use_per_dataset_columns_and_sampling_interval(
    spark, tmp_path, any_block_size
):
    rng = np.random.default_rng(6)
    dataset_specs = {
        "plain.csv": (
            30,
            70,
            [
                "outflow_b",
                "inflow_c",
                "BLOWER_1",
                "aeration",
                "inflow_a",
                "inflow_dose",
                "mlss",
            ],
        ),
        "coarse.csv": (1500, 20, ["inflow", "end_do", "aeration"]),
        "no roles.csv": (5, 10, ["池温"]),
    }
    files = [{"file_path": "one row.csv", "body": csv_body(5, {"inflow": [1.0]})}]
    expected = []
    for name, (interval_minutes, n_rows, tags) in dataset_specs.items():
        columns = {
            tag: (
                [None] * n_rows
                if tag == "mlss"
                else brute_force.random_values(rng, n_rows)
            )
            for tag in tags
        }
        files.append(
            {
                "file_path": name,
                "body": csv_body(
                    interval_minutes, columns | {"outflow note": ["ok"] * n_rows}
                ),
            }
        )
        cleaned_columns = {
            tag: brute_force.fill_missing(brute_force.fenced(values))
            for tag, values in columns.items()
        }
        for feature, values in brute_force.role_features(
            cleaned_columns, interval_minutes
        ).items():
            expected += [
                (name, timestamp_at(60 * interval_minutes * i), feature, value)
                for i, value in enumerate(values)
            ]
    assert_same_rows(
        dataset_features(spark, write_tables(tmp_path, dataset_files=files)),
        pd.DataFrame(
            expected, columns=["dataset_name", "ts", "feature", "feature_value"]
        ),
    )


def make_numbered_rows(spark, n_rows):
    return spark.range(1, n_rows + 1).selectExpr("id AS row_no", f"{n_rows}L AS n_rows")


def test_split_sizes_use_double_precision_arithmetic(spark):
    split_counts_df = (
        splits.with_split(make_numbered_rows(spark, 90)).groupBy("split").count()
    )
    assert collect_sorted_rows(split_counts_df, "split", "count") == [
        ("test", 15),
        ("train", 62),
        ("validation", 13),
    ]


def test_expanding_folds_validate_only_on_rows_after_training_window(spark):
    validation_df = splits.build_expanding_folds(make_numbered_rows(spark, 15)).where(
        "fold_role = 'check'"
    )
    assert collect_sorted_rows(validation_df, "fold", "row_no") == [
        (0, 5),
        (0, 6),
        (1, 7),
        (1, 8),
        (2, 9),
        (2, 10),
    ]
    assert splits.build_expanding_folds(make_numbered_rows(spark, 5)).isEmpty()


def test_sequences_do_not_cross_split_boundaries(spark, any_block_size):
    series = number_rows(
        spark.range(61).selectExpr("timestamp_seconds(id) AS ts", "double(id) AS x"),
        [],
        ["ts"],
    )
    training_rows = splits.select_training_rows(
        add_features_and_labels(series, ["x"], [], [Label.steps_ahead("x", 1)], 5)
    )
    sequences = [
        row.inputs
        for row in splits.with_sequences(training_rows, ["x"])
        .dropna()
        .orderBy("ts")
        .collect()
    ]
    split_specs = [(0, 42, 8), (42, 51, 2), (51, 60, 2)]
    assert sequences == [
        [[value] for value in range(start, start + sequence_length)]
        for split_start, split_end, sequence_length in split_specs
        for start in range(split_start, split_end - sequence_length + 1)
    ]


def test_scaler_fits_on_training_rows_only(spark):
    rows = [("train", float(value), 7.0) for value in range(5)] + [
        ("test", 1000.0, 9.0)
    ]
    df = create_small_dataframe(spark, rows, "split STRING, x DOUBLE, stuck DOUBLE")
    scaler = RobustScaler.fit(df, ["x", "stuck"])
    assert collect_sorted_rows(
        scaler.transform(df).where("split = 'test'"), "x", "stuck"
    ) == [(499.0, 2.0)]
    assert RobustScaler.fit(df.where("split = 'test'"), ["x"]) is None
