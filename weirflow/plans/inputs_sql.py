"""Shared SQL builders for the ``*_sql`` modules.

Those modules are plain DuckDB SQL reference implementations of the corresponding jobs. They are not built to scale and
share no logic with the jobs. They expect a view for each table. The tests compare job output against them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

REPORT_RANGE = (
    "ts BETWEEN TIMESTAMP '2025-03-08 06:02:30' AND TIMESTAMP '2025-03-14 18:00:00'"
)


def expand_template(template: str, names: Iterable[object]) -> str:
    """Build a select list by substituting each name for ``$`` in the template."""
    return ", ".join(template.replace("$", str(name)) for name in names)


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def utc_sql(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))"


def time_bucket_sql(ts: str, seconds: int | str) -> str:
    return f"make_timestamp(epoch_us({ts}) - epoch_us({ts}) % ({seconds} * 1000000::BIGINT))"


def finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def json_field(document: str, path: str, json_types: str, sql_type: str) -> str:
    """Build SQL that extracts and casts a JSON field, or yields NULL if its type is not in ``json_types``."""
    field_expr = f"try_cast({document} ->> '{path}' AS {sql_type})"
    return f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN {field_expr} END"


JSON_NUMBER = ("'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")
JSON_INTEGER = ("'BIGINT', 'UBIGINT'", "INTEGER")
JSON_STRING = ("'VARCHAR'", "VARCHAR")
JSON_BOOLEAN = ("'BOOLEAN'", "BOOLEAN")


def json_of_type(text: str, json_type: str) -> str:
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{json_type}' THEN try_cast({text} AS JSON) END"


def timestamped_records_sql(
    table: str, sequence_column: str, columns: Sequence[str]
) -> str:
    return f"""
        SELECT plant_id, {parse_timestamp_sql("ts_text")} AS ts, {sequence_column}, {expand_template(finite_or_null_sql("$") + " AS $", columns)}
        FROM {table} WHERE ts IS NOT NULL"""


def deduplicate_sql(query: str, keys: str, order_by: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {keys}, ts ORDER BY {order_by}) = 1"


def clip_outliers_sql(query: str, keys: str, columns: Sequence[str]) -> str:
    quartiles = expand_template(
        "quantile_cont($, 0.25) AS $_q1, quantile_cont($, 0.75) AS $_q3", columns
    )
    clip_template = """CASE WHEN $ IS NOT NULL THEN
        least(greatest($, $_q1 - 2.5 * ($_q3 - $_q1)), $_q3 + 2.5 * ($_q3 - $_q1)) END AS $"""
    return f"""
        WITH unclipped AS MATERIALIZED ({query})
        SELECT {keys}, ts, {expand_template(clip_template, columns)}
        FROM unclipped JOIN (SELECT {keys}, {quartiles} FROM unclipped GROUP BY ALL) USING ({keys})"""


def interpolate_sql(query: str, keys: str, columns: Sequence[str]) -> str:
    neighbours_template = """
        last_value($ IGNORE NULLS) OVER forward AS $_a, max(n) FILTER ($ IS NOT NULL) OVER forward AS $_p,
        last_value($ IGNORE NULLS) OVER backward AS $_b, min(n) FILTER ($ IS NOT NULL) OVER backward AS $_q"""
    fill_template = "coalesce($, $_a + ($_b - $_a) * least(n - $_p, 10) / ($_q - $_p), $_a, $_b) AS $"
    return f"""
        SELECT {keys}, ts, {expand_template(fill_template, columns)}
        FROM (SELECT *, {expand_template(neighbours_template, columns)}
              FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts) AS n FROM ({query}))
              WINDOW forward AS (PARTITION BY {keys} ORDER BY ts),
                     backward AS (PARTITION BY {keys} ORDER BY ts DESC))"""


def fill_forward_backward_sql(query: str, keys: str, columns: Sequence[str]) -> str:
    fill_template = "coalesce(last_value($ IGNORE NULLS) OVER forward, last_value($ IGNORE NULLS) OVER backward) AS $"
    return f"""
        SELECT {keys}, ts, {expand_template(fill_template, columns)} FROM ({query})
        WINDOW forward AS (PARTITION BY {keys} ORDER BY ts), backward AS (PARTITION BY {keys} ORDER BY ts DESC)"""


def resample_sql(query: str, columns: Sequence[str], seconds: int) -> str:
    interval = f"INTERVAL {seconds} SECONDS"
    return f"""
        WITH anchored AS (SELECT *, date_trunc('day', min(ts) OVER (PARTITION BY plant_id)) AS origin FROM ({query})),
        means AS (
            SELECT plant_id, time_bucket({interval}, ts, origin::TIMESTAMP) AS ts, count(*) AS n,
                   {expand_template("avg($) AS $", columns)}
            FROM anchored GROUP BY 1, 2),
        grid AS (SELECT plant_id, unnest(generate_series(min(ts), max(ts), {interval})) AS ts FROM means GROUP BY 1)
        SELECT plant_id, ts, coalesce(n, 0) AS n_records, {expand_template("$", columns)}
        FROM grid LEFT JOIN means USING (plant_id, ts)"""


def error_metrics_sql(error: str, actual: str) -> str:
    """Build RMSE, MAE and R2 aggregates over the rows where ``error`` is not NULL."""
    non_null_filter = f"FILTER ({error} IS NOT NULL)"
    return f"""
        sqrt(avg({error} * {error})) AS rmse, avg(abs({error})) AS mae,
        CASE WHEN count(DISTINCT {actual}) {non_null_filter} = 1 THEN (max(abs({error})) = 0)::DOUBLE
             ELSE 1 - avg({error} * {error}) / var_pop({actual}) {non_null_filter} END AS r2"""
