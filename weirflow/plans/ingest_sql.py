"""DuckDB reference queries for the dataset, payload and time range jobs."""

from weirflow.plans.cleaning_sql import TIMESTAMPED_LEGACY_RECORDS, TIMESTAMPED_RECORDS
from weirflow.plans.historian_sql import VALID_POINTS, bucket_means, pivot_tags_sql
from weirflow.plans.inputs_sql import (
    JSON_INTEGER,
    JSON_NUMBER,
    JSON_STRING,
    REPORT_RANGE,
    fill_forward_backward_sql,
    expand_template,
    finite_or_null_sql,
    json_field,
    json_of_type,
    resample_sql,
    parse_timestamp_sql,
)
from weirflow.schemas import MEASUREMENTS, RUN_FLAGS

_FILES = r"""
    SELECT file_path, body, string_split(file_path, '/')[-1] AS dataset_name,
           list_position(['data/datasets/' || dataset_name, 'datasets/' || dataset_name, dataset_name],
                         file_path) AS place,
           coalesce(place = min(place) OVER (PARTITION BY dataset_name), false) AS is_used,
           [[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ';', '((?:"[^"]*"|[^;"])*);', 1)]
            FOR line IN string_split_regex(ltrim(body, chr(65279)), '\r?\n') IF line != ''] AS lines
    FROM dataset_files"""

DATASET_PROFILES = f"""
    SELECT file_path, dataset_name, strlen(body) AS size_bytes, greatest(len(lines) - 1, 0) AS n_rows,
           coalesce(len(lines[1]), 0)::INTEGER AS n_columns, is_used
    FROM ({_FILES})"""

_FIELDS = rf"""
    WITH lines AS (
        SELECT dataset_name, lines[1] AS header, unnest(lines[2:]) AS fields,
               generate_subscripts(lines[2:], 1) AS line_no
        FROM ({_FILES})
        WHERE is_used AND list_contains(lines[1], 'timestamp') AND list_unique(lines[1]) = len(lines[1])),
    cells AS (
        SELECT *, unnest(header) AS tag, generate_subscripts(header, 1) AS column_no
        FROM lines WHERE len(fields) <= len(header))
    SELECT dataset_name, line_no, tag, column_no::INTEGER AS column_no, coalesce(fields[column_no], '') AS field,
           {parse_timestamp_sql("fields[list_position(header, 'timestamp')]")} AS ts,
           CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN {finite_or_null_sql("try_cast(field AS DOUBLE)")} END AS reading
    FROM cells"""

DATASET_READINGS = f"""
    SELECT dataset_name, line_no, tag, ts, reading FROM ({_FIELDS}) WHERE tag NOT IN ('timestamp', 'id')"""

COLUMN_ROLES = f"""
    SELECT dataset_name, tag, column_no, count(reading) AS n_numbers,
           bool_and(reading IS NOT NULL OR field IN ('', 'NaN', 'nan', 'NA', 'N/A', 'null', 'NULL')) AS is_numeric,
           tag ILIKE '%inflow%' AS is_inflow, tag ILIKE '%outflow%' AS is_outflow,
           tag ILIKE '%aeration%' OR tag ILIKE '%blower%' AS is_aeration,
           tag ILIKE '%do%' AS is_do, tag ILIKE '%mlss%' AS is_mlss
    FROM ({_FIELDS}) WHERE tag NOT IN ('timestamp', 'id') GROUP BY dataset_name, tag, column_no"""

FILE_RANGE = f"""
    SELECT dataset_name, line_no, ts,
           {expand_template("max(reading) FILTER (tag = '$') AS $", ["inflow_cod", "inflow_nh3", "outflow_cod"])}
    FROM ({_FIELDS}) WHERE {REPORT_RANGE} GROUP BY ALL"""

_CONFORMED_COLUMNS = ", ".join(
    f"""if(json_exists(record, '$.{name}'),
           {json_field("record", f"$.{name}", *(JSON_INTEGER if name in RUN_FLAGS else JSON_NUMBER))}, 0) AS {name}"""
    for name in MEASUREMENTS
)

PAYLOAD_RECORDS = f"""
    WITH messages AS (
        SELECT request_id, plant_id, json_extract({json_of_type("payload", "ARRAY")}, '$[*]') AS records
        FROM (SELECT DISTINCT * FROM predict_requests)),
    records AS (
        SELECT request_id, plant_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM messages WHERE list_bool_and([json_type(item) IS NOT DISTINCT FROM 'OBJECT' FOR item IN records]))
    SELECT request_id, record_no::INTEGER AS record_no, plant_id,
           {json_field("record", "$.id", JSON_INTEGER[0], "BIGINT")} AS record_id,
           {json_field("record", "$.timestamp", *JSON_STRING)} AS ts_text, {_CONFORMED_COLUMNS}
    FROM records"""


def _filter_report_range(source_query: str) -> str:
    return f"SELECT * FROM ({source_query}) WHERE {REPORT_RANGE}"


SENSOR_RANGE = resample_sql(
    _filter_report_range(TIMESTAMPED_RECORDS),
    ["inflow_cod", "inflow_nh3", "bio2_end_do_meas", "outflow_cod"],
    300,
)

_COMPARED = ["inflow_cod", "outflow_cod"]

NAMED_SOURCE_RESULTS = f"""
    SELECT 'historian' AS source, *
    FROM ({fill_forward_backward_sql(pivot_tags_sql(bucket_means(_filter_report_range(VALID_POINTS), 1800), _COMPARED), "plant_id", _COMPARED)})
    UNION ALL SELECT 'database', * EXCLUDE (n_records) FROM ({resample_sql(_filter_report_range(TIMESTAMPED_RECORDS), _COMPARED, 1800)})
    UNION ALL
    SELECT 'legacy', * EXCLUDE (n_records) FROM ({resample_sql(_filter_report_range(TIMESTAMPED_LEGACY_RECORDS), _COMPARED, 1800)})"""
