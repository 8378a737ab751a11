"""DuckDB reference queries for the training data jobs."""

from collections.abc import Sequence

from weirflow.plans.features_sql import (
    DERIVED_FEATURE_NAMES,
    FLAT_FEATURES,
    LEGACY_FEATURES_WITH_INTERVAL,
    legacy_steps,
    packed_columns_sql,
    with_features,
)
from weirflow.plans.historian_sql import WIDE_TABLE
from weirflow.plans.inputs_sql import clip_outliers_sql, expand_template
from weirflow.schemas import HISTORIAN_TAGS, MEASUREMENTS

_OUTFLOWS = ("outflow_cod", "outflow_nh3")


def _with_labels_and_splits(features_query: str, label_exprs: str) -> str:
    return f"""
        WITH complete AS (
            SELECT * FROM (SELECT *, {label_exprs} FROM ({features_query}) WINDOW w AS (PARTITION BY plant_id ORDER BY ts))
            WHERE COLUMNS(*) IS NOT NULL),
        numbered AS (
            SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY ts) AS row_no,
                   count(*) OVER (PARTITION BY plant_id) AS n_rows
            FROM complete)
        SELECT plant_id, ts, row_no,
               CASE WHEN row_no <= floor(0.7::DOUBLE * n_rows) THEN 'train'
                    WHEN row_no <= floor(0.7::DOUBLE * n_rows) + floor(0.15::DOUBLE * n_rows) THEN 'validation'
                    ELSE 'test' END AS split,
               * EXCLUDE (plant_id, ts, row_no, n_rows)
        FROM numbered"""


def _with_outflow_labels(features_query: str) -> str:
    return _with_labels_and_splits(
        features_query, expand_template("lead($, 8) OVER w AS $_lead8steps", _OUTFLOWS)
    )


def _select_output_columns(query: str, columns: Sequence[str]) -> str:
    return f"SELECT plant_id, ts, row_no, split, {packed_columns_sql(columns)}, {expand_template('$_lead8steps', _OUTFLOWS)} FROM ({query})"


_LABELLED_ROWS = _with_outflow_labels(FLAT_FEATURES)

TRAINING_TABLE = _select_output_columns(_LABELLED_ROWS, MEASUREMENTS)

HISTORIAN_TRAINING_TABLE = _select_output_columns(
    _with_outflow_labels(
        with_features(
            clip_outliers_sql(WIDE_TABLE, "plant_id", HISTORIAN_TAGS), HISTORIAN_TAGS
        )
    ),
    HISTORIAN_TAGS,
)

_LEGACY_LABELS = f"""
    lead(bio3_end_do_meas, {legacy_steps(0.5)}) OVER w AS bio3_end_do_meas_lead0p5h,
    {expand_template(f"lead($, {legacy_steps(8)}) OVER w AS $_lead8h", _OUTFLOWS)}"""

LEGACY_TRAINING_TABLE = f"""
    SELECT * EXCLUDE (interval_min) FROM ({_with_labels_and_splits(LEGACY_FEATURES_WITH_INTERVAL, _LEGACY_LABELS)})"""

EXPANDING_FOLDS = f"""
    WITH train AS (SELECT *, count(*) OVER (PARTITION BY plant_id) AS n FROM ({_LABELLED_ROWS}) WHERE split = 'train'),
    folds AS (SELECT plant_id, ts, row_no, n, n // 4 AS t, unnest([0, 1, 2]) AS fold FROM train)
    SELECT plant_id, fold, ts, row_no, if(row_no <= n - (3 - fold) * t, 'fit', 'check') AS fold_role
    FROM folds WHERE t > 0 AND row_no <= n - (2 - fold) * t"""

SLIDING_SEQUENCES = f"""
    SELECT plant_id, ts, split, min(ts) OVER run AS start_ts, seq_len,
           list([{expand_template("$", MEASUREMENTS)}]) OVER run AS inputs, outflow_cod_lead8steps AS label
    FROM (SELECT *, greatest(2, least(10, count(*) OVER (PARTITION BY plant_id, split) // 5))::INTEGER AS seq_len
          FROM ({_LABELLED_ROWS}))
    WINDOW run AS (PARTITION BY plant_id, split ORDER BY ts ROWS BETWEEN seq_len - 1 PRECEDING AND CURRENT ROW)
    QUALIFY count(*) OVER run = seq_len"""

_FEATURES = [*MEASUREMENTS, *DERIVED_FEATURE_NAMES]

# Compare with a tolerance: floating-point error in the sums leaves a stuck sensor's IQR slightly above zero.
_ROBUST_SCALE_TEMPLATE = (
    "($ - $_q[2]) / if($_q[3] - $_q[1] <= 1e-12 * abs($_q[2]), 1, $_q[3] - $_q[1]) AS $"
)

SCALED_FEATURES = f"""
    WITH labelled AS MATERIALIZED ({_LABELLED_ROWS}),
    quartiles AS (
        SELECT {expand_template("quantile_cont($, [0.25, 0.5, 0.75]) AS $_q", _FEATURES)}
        FROM labelled WHERE split = 'train' HAVING count(*) > 0)
    SELECT plant_id, ts, split, {packed_columns_sql(MEASUREMENTS)}
    FROM (SELECT plant_id, ts, split, {expand_template(_ROBUST_SCALE_TEMPLATE, _FEATURES)} FROM labelled, quartiles)"""
