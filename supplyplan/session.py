"""Spark session setup and tuning, and a helper for running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from supplyplan.storage import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configs that can only be set at session startup.
STARTUP_CONF = {
    # Reports share many stages, and the default codegen cache evicts their compiled code within a single run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
TUNING_CONF = {
    # Joins on a hot key rely on adaptive query execution (AQE) to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A sheet row unpivots into dozens of rows, so split files and skewed partitions at smaller sizes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.files.openCostInBytes": "262144",
    # Each task handles only a few exports, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.session.timeZone": "UTC",
}

LOCAL_TUNING_CONF = {"spark.sql.shuffle.partitions": str(os.cpu_count())}

# The largest shuffles are about twice the size of the data folder.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, extended or overridden by ``conf``."""
    builder = SparkSession.builder.appName("supplyplan").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    local_conf = (
        LOCAL_TUNING_CONF if spark.sparkContext.master.startswith("local") else {}
    )
    for key, value in (TUNING_CONF | local_conf).items():
        if not existing_conf.contains(key) and key not in (conf or {}):
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Increase the session's shuffle partition count if the size of ``data_dir`` requires it.

    AQE coalesces small partitions, but it cannot increase the initial partition count.
    """
    target_partitions = min(
        Folder(spark, data_dir).size() // INPUT_BYTES_PER_PARTITION,
        MAX_SHUFFLE_PARTITIONS,
    )
    if target_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", target_partitions)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config, restoring its previous state on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item in a thread pool to improve cluster utilisation.

    Waits for all items to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
