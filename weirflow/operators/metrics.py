"""Regression metrics for evaluating predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.functions.expressions import derive, summarize
from weirflow.functions.numeric import finite_or_null

METRICS = ("rmse", "mae", "r2")


def regression_metrics(
    df: DataFrame, keys: Sequence[str], predicted: str, actual: str
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae`` and ``r2`` per key, over the rows where both values are finite.

    R2 is undefined when the actual values are constant, so it is reported as 1 for a perfect fit and 0 otherwise.
    """
    errors_df = derive(
        df, _error=f"{finite_or_null(predicted)} - {finite_or_null(actual)}"
    )
    return summarize(
        derive(errors_df, _actual=f"IF(_error IS NULL, NULL, {actual})"),
        keys,
        n_rows="count(_error)",
        rmse="sqrt(avg(_error * _error))",
        mae="avg(abs(_error))",
        r2="""IF(min(_actual) = max(_actual),
                 double(max(abs(_error)) = 0),
                 1 - try_divide(avg(_error * _error), var_pop(_actual)))""",
    )
