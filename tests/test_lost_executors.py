"""Tests that jobs recover from repeated shuffle file loss and store their state in the shared folder."""

import threading
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from supplyplan.catalog import jobs
from supplyplan.storage import checkpoint, get_output_folder, get_shared_folder
from tests.support.compare import (
    assert_tables_equal,
    run_reference_sql,
    run_concurrently,
)

# One job each for range partitioning, an iterative algorithm, executor-side file writes and a persisted table.
JOB_NAMES = (
    "ledger_status_history",
    "group_families",
    "vendor_file_lines",
    "ledger_apply_edits",
)


@pytest.fixture(scope="module")
def results(split_spark, awkward_dir):
    spark_env = split_spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def simulate_shuffle_loss() -> None:
        # Back off linearly so that the jobs can finish even on a slow machine.
        delays = count(0.5, 0.05)
        while not finished.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    threading.Thread(target=simulate_shuffle_loss, daemon=True).start()
    try:
        return run_concurrently(
            lambda name: jobs()[name](split_spark, awkward_dir).toArrow(), JOB_NAMES
        )
    finally:
        finished.set()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_shuffle_file_loss_does_not_affect_results(results, awkward_dir, name):
    assert_tables_equal(results[name].result(), run_reference_sql(name, awkward_dir))


def test_checkpoints_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert get_output_folder(spark, None).parent.path == checkpoint_dir


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
