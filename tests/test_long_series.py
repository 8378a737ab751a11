"""Tests that wide series split across blocks match unsplit series without chaining window operations."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from weirflow.operators.cleaning import fill_gaps
from weirflow.operators.series import number_rows
from weirflow.operators.splits import row_count_windows
from weirflow.operators.window_functions import (
    Change,
    DecayedSum,
    Lag,
    Lead,
    TrailingMean,
    TrailingSum,
)
from weirflow.operators.windows import add_windows
from weirflow.session import BLOCK_ROWS

MISSING_SHARES = {"full": 0, "holed": 0.02, "patchy": 0.5, "rare": 0.995, "absent": 1}


@pytest.fixture
def whole_and_split(spark, configure):
    rng = np.random.default_rng(3)
    lengths = [1, 2, 40, 399, 400, 401, 800, 1_250]
    columns = {
        "name": np.repeat(list("abcdefgh"), lengths),
        "time": np.arange(sum(lengths)),
    }
    for name, null_fraction in MISSING_SHARES.items():
        values = rng.normal(50, 5, sum(lengths))
        values[2_400:2_500], values[100] = 0.1, 1e18
        columns[name] = pa.array(values, mask=rng.random(len(values)) < null_fraction)
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "* EXCEPT (time)", "timestamp_seconds(time) AS ts"
    )
    whole = number_rows(df, ["name"], ["ts"])
    configure(BLOCK_ROWS, 400)
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    return whole, number_rows(df, ["name"], ["ts"])


def to_sorted_table(series):
    return series.to_frame().toArrow().sort_by("ts")


def last_stage_plan(series, capsys):
    series.rows.explain()
    return capsys.readouterr().out.partition("Exchange")[0]


def test_window_features_on_split_series_use_single_sort(whole_and_split, capsys):
    functions = row_count_windows("patchy IS NULL") | {
        f"{window_cls.__name__}_{name}_{steps}": window_cls(name, steps)
        for window_cls in (Lag, Lead, Change, TrailingSum, TrailingMean)
        for name in ("full", "holed")
        for steps in (0, 1, 23, 400)
    }
    decayed_sums = {
        f"decayed{n}": DecayedSum("least(full, 60D)", decay)
        for n, decay in enumerate((0.1, 0.5, 0.999))
    }
    whole, split = (
        add_windows(series, functions | decayed_sums) for series in whole_and_split
    )
    assert last_stage_plan(split, capsys).count("Sort [") == 1
    whole = to_sorted_table(whole)
    split = to_sorted_table(split)
    assert (
        split.drop_columns(list(decayed_sums)).to_pydict()
        == whole.drop_columns(list(decayed_sums)).to_pydict()
    )
    assert_same_rows(split, whole, 1e-12)


def test_fill_gaps_on_split_series_uses_single_sort(whole_and_split, capsys):
    whole, split = (
        fill_gaps(series, list(MISSING_SHARES)) for series in whole_and_split
    )
    assert last_stage_plan(split, capsys).count("Sort [") == 1
    assert to_sorted_table(split).to_pydict() == to_sorted_table(whole).to_pydict()
