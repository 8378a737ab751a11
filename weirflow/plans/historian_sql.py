"""DuckDB reference queries for the historian jobs."""

from collections.abc import Sequence

from weirflow.plans.inputs_sql import (
    time_bucket_sql,
    fill_forward_backward_sql,
    expand_template,
    utc_sql,
    parse_timestamp_sql,
)
from weirflow.schemas import HISTORIAN_TAGS

VALID_POINTS = f"""
    SELECT plant_id, tag, {utc_sql("ts")} AS ts, arg_max(reading, seq) AS reading
    FROM historian_points WHERE status = 'ONLINE' AND isfinite(reading) GROUP BY 1, 2, 3"""


def bucket_means(points: str, bucket_seconds: int) -> str:
    return f"""
        SELECT plant_id, tag, {time_bucket_sql("ts", bucket_seconds)} AS ts, count(*) AS n_points, avg(reading) AS reading
        FROM ({points}) GROUP BY 1, 2, 3"""


def pivot_tags_sql(points: str, tags: Sequence[str]) -> str:
    return f"""
        SELECT plant_id, ts, {expand_template("max(reading) FILTER (tag = '$') AS $", tags)}
        FROM ({points}) WHERE tag IN ({expand_template("'$'", tags)}) GROUP BY 1, 2"""


BUCKET_MEANS = bucket_means(VALID_POINTS, 300)
PIVOTED_TAGS = pivot_tags_sql(VALID_POINTS, HISTORIAN_TAGS)
ALIGNED_TAGS = fill_forward_backward_sql(PIVOTED_TAGS, "plant_id", HISTORIAN_TAGS)
WIDE_TABLE = fill_forward_backward_sql(
    pivot_tags_sql(BUCKET_MEANS, HISTORIAN_TAGS), "plant_id", HISTORIAN_TAGS
)

_REQUEST_CELLS = f"""
    WITH requests AS (
        SELECT request_id, plant_id, {parse_timestamp_sql("start_time")} AS start_ts, {parse_timestamp_sql("end_time")} AS end_ts,
               if(sampling_interval > 0, sampling_interval, 300) AS seconds,
               CASE WHEN seconds > 3600 THEN seconds // 3600 * 3600
                    WHEN seconds > 60 THEN seconds // 60 * 60 ELSE seconds END AS width,
               flatten([if(contains(entry, ','), [trim(piece) FOR piece IN string_split(entry, ',')], [entry])
                        FOR entry IN data_tags]) || if(target_variable = '', [], [target_variable]) AS tags
        FROM train_requests WHERE dataset_name = '' AND len(data_tags) > 0),
    tags AS (
        SELECT request_id, tag, row_number() OVER (PARTITION BY request_id ORDER BY min(place))::INTEGER AS tag_no
        FROM (SELECT request_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM requests)
        GROUP BY request_id, tag),
    means AS (
        SELECT request_id, tag, {time_bucket_sql("ts", "width")} AS ts, avg(reading) AS reading
        FROM requests JOIN tags USING (request_id) JOIN ({VALID_POINTS}) points USING (plant_id, tag)
        WHERE points.ts BETWEEN start_ts AND end_ts GROUP BY 1, 2, 3)
    SELECT * FROM (SELECT DISTINCT request_id, ts FROM means)
    JOIN tags USING (request_id) LEFT JOIN means USING (request_id, tag, ts)"""

REQUESTED_READINGS = f"""
    SELECT request_id, ts, tag, tag_no, reading
    FROM ({fill_forward_backward_sql(_REQUEST_CELLS, "request_id, tag, tag_no", ["reading"])})"""
