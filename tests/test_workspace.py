"""Tests for materializing intermediate results to shared storage and running actions concurrently."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillroll import workspace


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    assert Path(workspace.new_scratch_path(spark)).parent == checkpoint_dir


def test_size_estimate_stays_bounded_across_iterations(spark):
    state_df = spark.range(10)
    for _ in range(4):
        state_df = workspace.materialize_as_table(state_df.join(state_df, "id"))
    assert (
        state_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000
    )
    assert state_df.count() == 10


def test_join_with_empty_dataframe_is_pruned_from_plan(spark):
    empty_df = workspace.materialize_if_nonempty(spark.range(5).where("id > 9"))
    unmatched_df = spark.range(3).join(empty_df, "id", "anti")
    assert "Join" not in unmatched_df._jdf.queryExecution().optimizedPlan().toString()
    assert workspace.materialize_if_nonempty(unmatched_df).count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed == ["slow"]


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    custom_key = "spark.tillroll.test"
    original_value = spark.conf.get(partitions_key)
    with workspace.unless_configured(spark, {partitions_key: "99", custom_key: "on"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(custom_key)) == (
            original_value,
            "on",
        )
    assert spark.conf.get(custom_key, None) is None
