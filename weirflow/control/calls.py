"""Process control calls that each specify their own sensor query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.control.configs import INSTANCE_KEYS
from weirflow.control.decisions import decide, fail_where
from weirflow.control.optimizer import with_predictions
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.tags import requested_tags
from weirflow.functions.times import (
    SECONDS_PER_DAY,
    bucket_number,
    bucket_time,
    parse_time,
)
from weirflow.operators.as_of import as_of_join
from weirflow.operators.cleaning import parse_records
from weirflow.operators.joins import lookup_join
from weirflow.operators.snapshots import pack_snapshots
from weirflow.schemas import MEASUREMENTS
from weirflow.workspace import checkpoint

DEFAULT_BUCKET_SECONDS = 60

# Bin size, in seconds, for joining buckets to their records. Binning turns the range join into an equi-join.
_PAGE_SECONDS = 900

_PLANT_KEYS = ("plant_id",)
_QUERY_KEYS = (*_PLANT_KEYS, "start_ts", "end_ts", "bucket_seconds")


def answer_calls(
    calls: DataFrame,
    controllers_df: DataFrame,
    records: DataFrame,
    bundles: DataFrame | None = None,
) -> DataFrame:
    """Compute each call's decision from the last bucket of its query, and add ``outcome``, ``ts`` and ``n_records``.

    A call has ``instance_id``, ``data_tags``, ``target_variable``, the strings ``start_time`` and ``end_time`` and a
    ``sampling_interval``. ``controllers_df`` has each instance's plant, settings, model and last setting. The outcome
    is ``BAD_QUERY`` for an invalid time bound or unknown tag, and ``NO_DATA`` for missing records or config. Both get
    the decision for a failed call. If any instances use tree models, pass those models in ``bundles``.
    """
    parsed_calls = derive(
        lookup_join(calls.drop(*_PLANT_KEYS), controllers_df, INSTANCE_KEYS, "left"),
        tags=requested_tags("data_tags", "nvl(target_variable, '')"),
        start_ts=parse_time("start_time"),
        end_ts=parse_time("end_time"),
        bucket_seconds=f"IF(sampling_interval > 0, sampling_interval, {DEFAULT_BUCKET_SECONDS})",
    )
    has_known_tags = F.forall("tags", lambda tag: tag.isin(*MEASUREMENTS)).eqNullSafe(
        True
    )
    has_time_range = F.expr("start_ts IS NOT NULL AND end_ts IS NOT NULL")
    validated_calls = checkpoint(
        parsed_calls.withColumn("is_valid", has_known_tags & has_time_range)
    )
    queries = checkpoint(
        validated_calls.where("is_valid AND plant_id IS NOT NULL")
        .select(*_QUERY_KEYS)
        .distinct()
    )
    enriched_calls = derive(
        lookup_join(
            validated_calls,
            derive(_aggregate_last_buckets(queries, records), is_valid="true"),
            [*_QUERY_KEYS, "is_valid"],
            "left",
        ),
        outcome="CASE WHEN NOT is_valid THEN 'BAD_QUERY' WHEN ts IS NULL THEN 'NO_DATA' ELSE 'OK' END",
        n_records="nvl(n_records, 0)",
        tag_values="map_filter(tag_values, (tag, reading) -> array_contains(tags, tag))",
    )
    return fail_where(
        decide(with_predictions(enriched_calls, bundles)), "outcome != 'OK'"
    )


def _aggregate_last_buckets(queries: DataFrame, records: DataFrame) -> DataFrame:
    """Average the measurements in each query's last non-empty bucket. No other bucket is aggregated.

    Buckets are aligned to midnight before the query's first record, so its first and last records are looked up first.
    """
    parsed_records = parse_records(
        lookup_join(
            records, queries.select(*_PLANT_KEYS).distinct(), _PLANT_KEYS, "left_semi"
        ),
        MEASUREMENTS,
    )
    timestamps = checkpoint(parsed_records.select(*_PLANT_KEYS, "ts"))
    query_starts = checkpoint(
        as_of_join(
            queries,
            "start_ts",
            derive(timestamps, first_ts="ts"),
            _PLANT_KEYS,
            "first_ts",
            ahead=True,
        )
    )
    query_ranges = as_of_join(
        query_starts.where("first_ts <= end_ts"),
        "end_ts",
        derive(timestamps, last_ts="ts"),
        _PLANT_KEYS,
        "last_ts",
    )

    midnight = f"({bucket_number('first_ts', SECONDS_PER_DAY)} * {SECONDS_PER_DAY})"
    bucket_start = bucket_time(
        bucket_number("last_ts", "bucket_seconds", midnight), "bucket_seconds", midnight
    )
    buckets = derive(
        query_ranges,
        bucket_ts=bucket_start,
        first_ts=f"greatest(first_ts, {bucket_start})",
    )
    first_bin, last_bin = (
        bucket_number(bound, _PAGE_SECONDS) for bound in ("first_ts", "last_ts")
    )
    bins = derive(buckets, page=f"explode(sequence({first_bin}, {last_bin}))")
    candidate_records = lookup_join(
        derive(parsed_records, page=bucket_number("ts", _PAGE_SECONDS)),
        bins,
        [*_PLANT_KEYS, "page"],
    )
    means = summarize(
        candidate_records.where("ts BETWEEN first_ts AND last_ts"),
        [*_QUERY_KEYS, "bucket_ts"],
        {name: f"avg({name})" for name in MEASUREMENTS},
        n_records="count(*)",
    )
    return pack_snapshots(means.withColumnRenamed("bucket_ts", "ts"), MEASUREMENTS)
