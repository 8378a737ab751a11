"""DuckDB reference queries for the cleaning and resampling jobs."""

from weirflow.plans.inputs_sql import (
    clip_outliers_sql,
    expand_template,
    deduplicate_sql,
    interpolate_sql,
    resample_sql,
    timestamped_records_sql,
)
from weirflow.schemas import LEGACY_MEASUREMENTS, MEASUREMENTS

TIMESTAMPED_RECORDS = timestamped_records_sql("sensor_records", "id", MEASUREMENTS)
TIMESTAMPED_LEGACY_RECORDS = timestamped_records_sql(
    "legacy_records", "seq", LEGACY_MEASUREMENTS
)

DISTINCT_RECORDS = deduplicate_sql(TIMESTAMPED_RECORDS, "plant_id", "id")
CLIPPED_RECORDS = clip_outliers_sql(DISTINCT_RECORDS, "plant_id", MEASUREMENTS)
FILLED_RECORDS = interpolate_sql(DISTINCT_RECORDS, "plant_id", MEASUREMENTS)
CLEANED_RECORDS = interpolate_sql(CLIPPED_RECORDS, "plant_id", MEASUREMENTS)
RESAMPLED_RECORDS = resample_sql(TIMESTAMPED_RECORDS, MEASUREMENTS, 420)

_DISTINCT_LEGACY = deduplicate_sql(TIMESTAMPED_LEGACY_RECORDS, "plant_id", "seq")
_THREE_SIGMA_CLIP = """
    CASE WHEN $ IS NOT NULL AND stddev_samp($) OVER plant > 0
         THEN least(greatest($, avg($) OVER plant - 3 * stddev_samp($) OVER plant),
                    avg($) OVER plant + 3 * stddev_samp($) OVER plant)
         ELSE $ END AS $"""

CLEANED_LEGACY_RECORDS = interpolate_sql(
    f"""SELECT plant_id, ts, {expand_template(_THREE_SIGMA_CLIP, LEGACY_MEASUREMENTS)}
        FROM ({_DISTINCT_LEGACY}) WINDOW plant AS (PARTITION BY plant_id)""",
    "plant_id",
    LEGACY_MEASUREMENTS,
)

SAMPLING_INTERVALS = f"""
    SELECT plant_id, count(*) AS n_times, quantile_cont(gap, 0.5) / 60000000 AS interval_min,
           round_even(3 / interval_min, 0)::BIGINT AS steps_0p05h,
           round_even(30 / interval_min, 0)::BIGINT AS steps_0p5h,
           round_even(270 / interval_min, 0)::BIGINT AS steps_4p5h,
           round_even(480 / interval_min, 0)::BIGINT AS steps_8h,
           round_even(1440 / interval_min, 0)::BIGINT AS steps_24h
    FROM (SELECT plant_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY plant_id ORDER BY ts)))::DOUBLE AS gap
          FROM ({_DISTINCT_LEGACY}))
    GROUP BY plant_id"""
