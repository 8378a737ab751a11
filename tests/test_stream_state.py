"""Tests that a micro-batch writes only changed state, regardless of key count or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.fleet import config, make_snapshot
from tests.helpers import timestamp_at, collect_sorted_rows, table
from weirflow.control import live
from weirflow.control.configs import INSTANCE_KEYS, controllers
from weirflow.operators.cleaning import parse_records
from weirflow.sources.stores import ChangeLog
from weirflow.sources.tables import create_small_dataframe
from weirflow.streaming.control import decision_table, start_control

KEY_VALUE_SCHEMA = "key INT, value INT"


def count_rows_by_file(folder):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder.path).rglob("*.parquet")
    }


def test_control_writes_state_only_for_updated_instances(spark, deliver, folder):
    initial_state = spark.range(100_000).selectExpr(
        "string(id) AS instance_id", "0 AS decided_seq", "20 AS setting"
    )
    ChangeLog(folder / "state", live.STATE_SCHEMA, INSTANCE_KEYS).append(initial_state)
    active_ids = [str(997 * i) for i in range(100)]
    controllers_df = controllers(
        table(spark, "controller_configs", map(config, active_ids)),
        table(spark, "model_bundles", []),
    )
    start_control(
        deliver("control_snapshots", []), controllers_df, folder
    ).awaitTermination()

    counts_before = count_rows_by_file(folder / "state")
    snapshots = [
        make_snapshot(seq, instance_id, cv=48)
        for seq, instance_id in enumerate(active_ids, start=1)
    ]
    start_control(
        deliver("control_snapshots", snapshots), controllers_df, folder
    ).awaitTermination()
    assert (
        sum(
            count
            for path, count in count_rows_by_file(folder / "state").items()
            if path not in counts_before
        )
        == 100
    )
    assert (
        collect_sorted_rows(decision_table(folder).read(), "last_mv", "mv_value")
        == [(20, 24)] * 100
    )
    setting_counts = (
        ChangeLog(folder / "state", live.STATE_SCHEMA, INSTANCE_KEYS)
        .read()
        .groupBy("setting")
        .count()
    )
    assert collect_sorted_rows(setting_counts, "setting", "count") == [
        (20, 99_900),
        (24, 100),
    ]


def test_change_log_matches_dict_semantics_and_bounds_file_count(spark, folder):
    rng = random.Random(1)
    expected = dict.fromkeys(range(60), -1)
    ChangeLog(folder, KEY_VALUE_SCHEMA, ["key"]).append(
        create_small_dataframe(spark, expected.items(), KEY_VALUE_SCHEMA)
    )
    (previous_run_entry,), log = folder.names(), ChangeLog(
        folder, KEY_VALUE_SCHEMA, ["key"], kept_versions=1
    )
    for i in range(9):
        updates = dict.fromkeys(rng.sample(range(80), 6), i or None)
        log.append(create_small_dataframe(spark, updates.items(), KEY_VALUE_SCHEMA))
        expected |= updates
    log.append(create_small_dataframe(spark, [], KEY_VALUE_SCHEMA))

    assert collect_sorted_rows(log.read(), "key", "value") == sorted(expected.items())
    assert collect_sorted_rows(
        log.read(
            of=create_small_dataframe(
                spark, [(3, 0), (3, 1), (99, 0)], KEY_VALUE_SCHEMA
            )
        ),
        "key",
    ) == [(3,)]
    assert (
        log.version() == 9
        and len(folder.names()) <= 6
        and previous_run_entry in folder.names()
    )
