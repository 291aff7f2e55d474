"""Configure the Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on disk, and checkpoint only the keys changed in each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_SHUFFLE_PARTITIONS = 200_000

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def start_session(app_name: str) -> SparkSession:
    """Get or create the session for CLI runs. Master and memory settings come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never adds any, so Spark's default of
    200 would give each task 1/200 of the data regardless of input size.
    """
    if not any(spark.conf.get(key, None) for key in (_PARTITIONS, _INITIAL_PARTITIONS)):
        n_partitions = max(
            input_bytes // INPUT_BYTES_PER_PARTITION, int(spark.conf.get(_PARTITIONS))
        )
        spark.conf.set(_INITIAL_PARTITIONS, min(n_partitions, MAX_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
