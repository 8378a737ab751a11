"""Tests for job execution: scans and shuffles in query plans, scratch storage, and the CLI."""

from types import SimpleNamespace

import pytest

from weirflow.__main__ import main
from weirflow.jobs import JOBS
from weirflow.workspace import (
    CHECKPOINT_DIR,
    checkpoint,
    unique_shared_path,
    shared_dir,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_short_series_feature_pipeline_uses_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("adaptive_features")
    assert plan.count(") Exchange") == 1
    assert plan.count(") Sort") <= 5
    assert "Python" not in plan and "Arrow" not in plan


def test_unused_measurement_columns_are_pruned(plan_of):
    assert "outflow_cod" not in plan_of("ewma_features")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("pivot_tags", "EqualTo(status,ONLINE)"),
        ("pivot_tags", "In(tag"),
        ("performance_stats", "GreaterThanOrEqual(ts,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job)


def test_recent_records_apply_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 100, Partial" in plan_of("recent_control_records")


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get(CHECKPOINT_DIR)
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_under_session_shared_dir():
    session = mock_cluster_session({CHECKPOINT_DIR: "hdfs://shared/checkpoints/"})
    assert unique_shared_path(session, "models").startswith(
        "hdfs://shared/checkpoints/weirflow/models-"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_dir(mock_cluster_session({}))


def test_cli_runs_job_with_options(spark, sample_dir, folder):
    main(
        [
            "recent_control_records",
            sample_dir,
            "--set",
            "count=2",
            "--result",
            folder.path,
        ]
    )
    assert spark.read.parquet(folder.path).selectExpr("max(recency)").first()[0] == 2
