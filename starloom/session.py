"""SparkSession configuration that the library's jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE coalesces shuffle partitions, splits skewed join partitions and uses runtime sizes to choose broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew without this setting.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state retains every change ID, so it must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads, iterative jobs and streaming queries reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by `conf`. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the parallelism to use for compute-heavy stages with small inputs."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


@contextmanager
def configured(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting for jobs started within the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Set the shuffle partition count, if given, for streaming queries started within the block."""
    return configured(
        spark, SHUFFLE_PARTITIONS, num_partitions or spark.conf.get(SHUFFLE_PARTITIONS)
    )


def small_arrow_batches(
    spark: SparkSession, max_rows: int
) -> AbstractContextManager[None]:
    """Cap Arrow batches to and from Python at `max_rows` for streaming queries started within the block."""
    current_limit = int(spark.conf.get(ARROW_BATCH_ROWS))
    return configured(
        spark,
        ARROW_BATCH_ROWS,
        current_limit if 0 < current_limit < max_rows else max_rows,
    )


def transient_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files as soon as an action completes, instead of waiting for garbage collection.

    Applies to writes within the block, and to other actions on DataFrames created within it.
    """
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )
