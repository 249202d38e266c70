"""Streaming file ingestion and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hingeline.sources.commits import CommitLog

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using a fixed schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    commit_log: CommitLog,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, commit_name)`` for each micro-batch.

    The callback must commit ``commit_name`` as its last step. Spark may replay the last batch
    after a restart, so batches already in ``commit_log`` are skipped.
    """

    def process_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        commit_name = f"batch-{batch_id}"
        if commit_name in commit_log:
            # Upstream stateful operators only commit their state if their output is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, commit_name)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(process_if_uncommitted).trigger(**trigger)
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.option("checkpointLocation", f"{path}/checkpoint").start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Without a watermark, the set of seen keys grows without bound and must stay off the JVM heap.
    """
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
