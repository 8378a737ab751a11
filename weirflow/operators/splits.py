"""Chronological splits of labelled rows, so a model is never evaluated on data older than its training data.

Every row has a 1-based ``row_no`` and its series' ``n_rows``, so splits and folds are assigned arithmetically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.functions.expressions import array, derive, double, quoted, summarize
from weirflow.operators.series import LENGTH, POSITION, Series
from weirflow.operators.window_functions import (
    ScanFunction,
    SumAfter,
    SumBefore,
    TrailingArray,
)
from weirflow.operators.windows import add_windows

TRAIN_FRACTION = 0.7
VALIDATION_FRACTION = 0.15
SPLITS = ("train", "validation", "test")
TRAIN, VALIDATION, TEST = (f"split = '{split}'" for split in SPLITS)
N_FOLDS = 3

# The sequence length is one fifth of the split's row count, clamped to these bounds.
MIN_SEQUENCE_LENGTH = 2
MAX_SEQUENCE_LENGTH = 10

_N_TRAIN = f"floor({double(TRAIN_FRACTION)} * n_rows)"
_N_VALIDATION = f"floor({double(VALIDATION_FRACTION)} * n_rows)"

# Number of rows in a series that precede the test split.
N_BEFORE_TEST = f"({_N_TRAIN} + {_N_VALIDATION})"
# If the validation split is non-empty, so are the other two.
HAS_EVERY_SPLIT = f"{_N_VALIDATION} > 0"


def row_count_windows(condition: str) -> dict[str, ScanFunction]:
    """Return the window functions required by ``with_row_numbers``. They can share a shuffle with other windows."""
    return {
        "usable_before": SumBefore(f"IF({condition}, 1, 0)"),
        "usable_after": SumAfter(f"IF({condition}, 1, 0)"),
    }


def with_row_numbers(series: Series, condition: str) -> Series:
    """Add ``row_no``, which runs from 1 to ``n_rows`` for rows matching ``condition`` and is null otherwise."""
    numbered = series.derive(
        row_no=f"IF({condition}, usable_before + 1, NULL)",
        n_rows=f"usable_before + IF({condition}, 1, 0) + usable_after",
    )
    return numbered.drop(*row_count_windows(condition))


def with_split(rows: DataFrame) -> DataFrame:
    """Filter to numbered rows and assign ``split`` chronologically: train, then validation, then test."""
    split_expr = f"""CASE WHEN row_no <= {_N_TRAIN} THEN 'train'
                     WHEN row_no <= {N_BEFORE_TEST} THEN 'validation'
                     ELSE 'test' END"""
    return derive(rows.where("row_no IS NOT NULL"), split=split_expr)


def select_training_rows(labelled_series: Series) -> Series:
    """Filter a labelled series to its numbered rows, assign ``split`` and reindex the result."""
    return labelled_series.transform(with_split).derive(
        {POSITION: "row_no - 1", LENGTH: "n_rows"}
    )


def describe_splits(rows: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Return split sizes per key and ``baseline_rmse``, the test RMSE of predicting the mean training label."""
    train_label, test_label = (
        f"IF(split = '{split}', {quoted(label_col)}, NULL)"
        for split in ("train", "test")
    )
    count_exprs = {f"n_{split}": f"count_if(split = '{split}')" for split in SPLITS}
    rmse_expr = f"sqrt(var_pop({test_label}) + power(avg({test_label}) - avg({train_label}), 2))"
    return summarize(
        rows,
        keys,
        count_exprs,
        baseline_rmse=f"IF(least({', '.join(count_exprs.values())}) > 0, {rmse_expr}, NULL)",
    )


def fold_role_sql(fold: int | str, n_folds: int = N_FOLDS) -> str:
    """Return SQL for a row's role in an expanding-window training fold: ``fit``, ``check`` (holdout) or null if unused."""
    fold_size = f"({_N_TRAIN} DIV {n_folds + 1})"
    last_fit_row = f"({_N_TRAIN} - ({n_folds} - {fold}) * {fold_size})"
    return f"""CASE WHEN {fold_size} = 0 THEN NULL
                    WHEN row_no <= {last_fit_row} THEN 'fit'
                    WHEN row_no <= {last_fit_row} + {fold_size} THEN 'check' END"""


def build_expanding_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Explode each training row into one row per ``fold`` it belongs to, with its ``fold_role``."""
    exploded_df = derive(rows, fold=f"explode(sequence(0, {n_folds - 1}))")
    return derive(exploded_df, fold_role=fold_role_sql("fold", n_folds)).where(
        "fold_role IS NOT NULL"
    )


def sequence_length_sql(split_size: str = _N_TRAIN) -> str:
    """Return SQL for the sequence length given a split size, which defaults to that of the training split."""
    return f"int(greatest({MIN_SEQUENCE_LENGTH}, least({MAX_SEQUENCE_LENGTH}, {split_size} DIV 5)))"


def with_sequences(training_series: Series, features: Sequence[str] | str) -> DataFrame:
    """Add ``seq_len``, ``start_ts`` and ``inputs`` for the sliding window that ends at each row.

    ``features`` is a list of column names or the name of one array column. ``inputs`` holds one feature array per row,
    oldest first. Sequences never cross a split boundary, so it is null for the first rows of each split.
    """
    split_offset = f"CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN {_N_TRAIN} ELSE {N_BEFORE_TEST} END"
    split_size = f"""CASE split WHEN 'train' THEN {_N_TRAIN} WHEN 'validation' THEN {_N_VALIDATION}
                          ELSE n_rows - {N_BEFORE_TEST} END"""
    feature_array = (
        quoted(features) if isinstance(features, str) else array(map(quoted, features))
    )
    windows = {
        "_inputs": TrailingArray(feature_array, MAX_SEQUENCE_LENGTH - 1),
        "_times": TrailingArray("ts", MAX_SEQUENCE_LENGTH - 1),
    }
    windowed_df = derive(
        add_windows(training_series, windows).to_frame(),
        seq_len=sequence_length_sql(split_size),
    )
    has_full_sequence = f"row_no - {split_offset} >= seq_len"
    return derive(
        windowed_df,
        start_ts=f"IF({has_full_sequence}, element_at(_times, -seq_len), NULL)",
        inputs=f"IF({has_full_sequence}, slice(_inputs, -seq_len, seq_len), NULL)",
    ).drop(*windows)
