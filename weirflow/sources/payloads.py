"""Parse prediction messages, whose JSON payload is an array of sensor records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirflow.functions.expressions import derive
from weirflow.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    object_schema,
    parse_document,
)
from weirflow.operators.ranking import deduplicate
from weirflow.schemas import MEASUREMENTS, RUN_FLAGS

_PAYLOAD_SCHEMA = f"ARRAY<{object_schema(['id', 'timestamp', *MEASUREMENTS])}>"


def _conform_record_sql(record: str) -> str:
    """Build SQL that conforms a record to a fixed schema. Missing measurements are 0; null or mistyped are null."""
    fields = [
        f"{as_integer(f'{record}.id', 'BIGINT')} AS record_id",
        f"{as_string(f'{record}.timestamp')} AS ts_text",
    ]
    for name in MEASUREMENTS:
        value_expr = f"{record}.{name}"
        cast_expr = (
            as_integer(value_expr) if name in RUN_FLAGS else as_number(value_expr)
        )
        fields.append(f"IF({value_expr} IS NULL, 0, {cast_expr}) AS {name}")
    return f"struct({', '.join(fields)})"


def parse_messages(requests_df: DataFrame) -> DataFrame:
    """Deduplicate messages and parse each payload into ``records``, or null if it is not a JSON array of objects."""
    parsed_df = derive(
        deduplicate(requests_df, "request_id"),
        _objects=parse_document("payload", _PAYLOAD_SCHEMA),
    )
    records_expr = f"IF(forall(_objects, item -> item IS NOT NULL), transform(_objects, item -> {_conform_record_sql('item')}), NULL)"
    return derive(parsed_df, records=records_expr).drop("_objects")


def explode_message_records(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with its 1-based position in ``record_no``."""
    exploded_df = messages_df.selectExpr(
        "request_id", "plant_id", "posexplode_outer(records) AS (_index, record)"
    )
    records_df = exploded_df.where("_index IS NOT NULL")
    return records_df.selectExpr(
        "request_id", "_index + 1 AS record_no", "plant_id", "record.*"
    )


def get_malformed_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.where("records IS NULL").select(
        "request_id", "plant_id", "received_at", "payload"
    )
