import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import timestamp_at, collect_sorted_rows, table, timestamp_text_at
from weirflow.session import BUCKET_BYTES
from weirflow.sources import payloads
from weirflow.sources.stores import DatePartitionedLog, KeyedTable, VersionedTable
from weirflow.sources.tables import create_small_dataframe

# Synthetic uploads, several with deliberately malformed content or invalid paths.
UPLOADS = {
    "data/datasets/Lab Run+1.csv": (
        f'\ufeffid;timestamp;inflow;remark\r\n\r\n1;{timestamp_text_at(0)};1.5;"a;b"\r\n2;{timestamp_text_at(60)};1;2;3\r\n3;late\r\n'
    ),
    "datasets/Lab Run+1.csv": f"timestamp;inflow\n{timestamp_text_at(0)};99\n",
    "datasets/_工况 100%:a.csv.gz": f"INFLOW;timestamp\n1,5;{timestamp_text_at(0)}",
    "data/datasets/hidden.csv": "",
    "hidden.csv": f"timestamp;inflow\n{timestamp_text_at(0)};99\n",
    "archive/old.csv": f"timestamp;inflow\n{timestamp_text_at(0)};99\n",
    "../escape.csv": f"timestamp;inflow\n{timestamp_text_at(0)};99\n",
    "commas.csv": f"timestamp,inflow\n{timestamp_text_at(0)},99\n",
    "twice.csv": f"timestamp;a;a\n{timestamp_text_at(0)};1;2\n",
}


@pytest.fixture
def uploads(spark):
    return table(
        spark,
        "dataset_files",
        ({"file_path": path, "body": body} for path, body in UPLOADS.items()),
    )


def read_file_contents(folder):
    return {
        path: path.read_bytes()
        for path in Path(folder.path).parent.rglob("*")
        if path.is_file()
    }


def test_payloads_are_conformed_or_quarantined(spark):
    # Synthetic payloads, most of them deliberately malformed.
    record = {
        "id": "7",
        "timestamp": "soon",
        "inflow_cod": None,
        "inflow_nh3": "12",
        "outflow_cod": 3,
        "extra": {},
    }
    bodies = [
        json.dumps([record, {"id": 2**40, "bio2_1_blower_is_running": 0.5}]),
        "[]",
        "[{}",
        "{}",
        "[{}, 1]",
        "[null]",
        None,
        '[{"id":1}],"x":1',
        '[{"id":2}],"closed":true} junk',
        '[{"id":3}]] junk',
    ]
    requests = [
        {"request_id": request_id, "plant_id": 1, "payload": body}
        for request_id, body in enumerate(bodies)
    ]
    messages_df = payloads.parse_messages(
        table(spark, "predict_requests", requests * 2)
    )
    columns = (
        "record_no",
        "record_id",
        "ts_text",
        "inflow_cod",
        "inflow_nh3",
        "outflow_cod",
        "bio2_1_blower_is_running",
    )
    assert collect_sorted_rows(
        payloads.explode_message_records(messages_df), *columns
    ) == [
        (1, None, "soon", None, None, 3.0, 0),
        (2, 2**40, None, 0.0, 0.0, 0.0, None),
    ]
    assert collect_sorted_rows(
        payloads.get_malformed_messages(messages_df), "request_id"
    ) == [(request_id,) for request_id in range(2, 10)]


def test_failed_write_leaves_previous_version_readable(spark, folder):
    store = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        store.read()
    store.write(spark.range(3).selectExpr("id", "'old' AS state"))
    with pytest.raises(Exception, match="disk full"):
        store.upsert(
            spark.range(2).selectExpr(
                "id", "string(raise_error('disk full')) AS state"
            ),
            ["id"],
        )
    assert store.read().count() == 3
    store.upsert(spark.range(2, 4).selectExpr("id", "'new' AS state"), ["id"])
    assert collect_sorted_rows(store.read(), "id", "state") == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_keyed_table_rewrites_one_bucket_per_key_and_expires_only_its_own_versions(
    spark, folder
):
    def list_partitions():
        return set(Path(folder.path).glob("*/part=*"))

    KeyedTable(folder, "id BIGINT, state INT", ["id"]).upsert(
        spark.range(100).selectExpr("id", "0 AS state")
    )
    initial_partitions = list_partitions()
    store = KeyedTable(folder, "id BIGINT, state INT", ["id"], kept_versions=2)
    for state in range(1, 6):
        store.upsert(spark.range(1).selectExpr("7 AS id", f"{state} AS state"))
        assert initial_partitions < list_partitions() and len(
            list_partitions() - initial_partitions
        ) == min(state, 2)
    assert len(initial_partitions) == 8 and len(folder.names()) == 3
    assert len(store.read_near(spark.range(7, 8)).inputFiles()) == 1
    assert collect_sorted_rows(store.read(), "id", "state") == [
        (key, 5 * (key == 7)) for key in range(100)
    ]


@pytest.mark.parametrize("daily", [False, True])
def test_keyed_table_scales_bucket_count_to_limit_write_amplification(
    spark, configure, folder, daily
):
    def upsert(start_id, end_id, state, second=0):
        """Upsert an ID range with a new writer and return the number of rows written."""
        existing_files = set(Path(folder.path).rglob("*.parquet"))
        updates_df = spark.range(start_id, end_id).selectExpr(
            "id", f"timestamp_seconds({second}) AS ts", f"{state} AS state"
        )
        open_table().upsert(updates_df)
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(folder.path).rglob("*.parquet")) - existing_files
        )

    def open_table():
        return KeyedTable(
            folder, "id BIGINT, ts TIMESTAMP, state INT", ["id"], daily=daily
        )

    configure(BUCKET_BYTES, 20_000)
    upsert(-50, 0, 9, second=100_000)
    upsert(0, 200, 1)
    assert upsert(100, 32_000, 2) == (32_000 if daily else 32_050)
    assert upsert(7, 8, 3) < 32_000 / 50
    state_counts_df = open_table().read().groupBy("state").count()
    assert collect_sorted_rows(state_counts_df, "state", "count") == [
        (1, 99),
        (2, 31_900),
        (3, 1),
        (9, 50),
    ]


def test_log_deduplicates_appends_and_partitions_by_date(spark, folder):
    log = DatePartitionedLog(folder, "id BIGINT, ts TIMESTAMP")
    assert log.read().isEmpty()
    for ids in ([1, 2], [2, 3], []):
        log.append_once(
            create_small_dataframe(
                spark,
                [(row_id, timestamp_at(row_id * 50_000)) for row_id in ids],
                log.schema,
            ),
            "id",
        )
    assert collect_sorted_rows(log.read(), "id") == [(1,), (2,), (3,)]
    assert {"log_date=2025-03-10", "log_date=2025-03-11"} < set(folder.names())
