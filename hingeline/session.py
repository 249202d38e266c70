"""Spark session setup and temporary configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Training runs many short queries. Avoid recompiling the same generated code and recording
    # a Python call site for every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
NO_BYTE_LIMIT = 2**31 - 1
NARROW_BATCH_ROWS = 10_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_SHUFFLE_PARTITIONS = 512
SMALL_PARTITION_BYTES = 16 << 20


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` come from the cluster."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, conf: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config. Keys that were unset are unset again on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_batches_by_rows(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count alone, for jobs that send only narrow rows to Python.

    With a byte limit, Spark recomputes the batch size after every row, which costs several times
    as much as sending a narrow row.
    """
    conf = {BATCH_BYTES_KEY: NO_BYTE_LIMIT, BATCH_ROWS_KEY: NARROW_BATCH_ROWS}
    return overridden(spark, conf)


def use_small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Scale task count rather than task size with the input, for high-cardinality aggregations.

    The shuffle starts with many small partitions, which AQE coalesces by size. Repartitioning
    explicitly would instead send all rows of a hot key to one task before partial aggregation.
    """
    keys = SHUFFLE_PARTITIONS_KEY, INITIAL_PARTITIONS_KEY
    configured_counts = (int(spark.conf.get(key, "1")) for key in keys)
    conf = {
        INITIAL_PARTITIONS_KEY: max(INITIAL_SHUFFLE_PARTITIONS, *configured_counts),
        ADVISORY_PARTITION_BYTES_KEY: spark.conf.get(ADVISORY_PARTITION_BYTES_KEY, None)
        or SMALL_PARTITION_BYTES,
    }
    return overridden(spark, conf)
