"""Work distribution utilities: size-checked broadcasts, bounded tiles and tree reductions."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from hingeline.functions.hashing import hash_bucket
from hingeline.sources.footers import get_partition_row_bounds
from hingeline.sources.workspace import materialize

MAX_BROADCAST_ROWS = 250_000
MAX_CACHED_ROWS = 500_000
MAX_INLINED_ROWS = 1024
REDUCE_FAN_IN = 64
MAX_MERGED_BYTES = 64 << 20


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Evenly repartition a bounded number of compute-heavy rows into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work.

    A scan that already has enough partitions, as any large one does, is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(df) if 2 * df.rdd.getNumPartitions() <= cores else df
    )


class RowBounds(NamedTuple):
    """Upper bounds on the row counts of a table's largest partition and of the whole table."""

    largest: int
    total: int

    @classmethod
    def of(cls, df: DataFrame) -> RowBounds:
        """Read the bounds from Parquet footers, falling back to counting the rows."""
        row_counts = get_partition_row_bounds(df)
        return (
            cls.counted(df)
            if row_counts is None
            else cls(max(row_counts, default=0), sum(row_counts))
        )

    @classmethod
    def counted(cls, df: DataFrame) -> RowBounds:
        """Compute the exact row counts with a full scan."""
        partition_counts = df.groupBy(spark_partition_id()).count()
        largest, total = partition_counts.agg(F.max("count"), F.sum("count")).first()
        return cls(largest or 0, total or 0)


def limit_partition_size(
    df: DataFrame, weight: float = 1.0, bounds: RowBounds | None = None
) -> DataFrame:
    """Repartition if needed so that each partition, or its scores, is small enough to cache.

    Spark splits a scan by compressed size, so a partition can decompress to gigabytes. Rows are
    shuffled only if a partition is too large. Each row counts ``weight`` times towards
    ``MAX_CACHED_ROWS``. If ``bounds`` is not given, the rows are counted first.
    """
    largest, total = bounds or RowBounds.counted(df)
    if largest * weight <= MAX_CACHED_ROWS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(total * weight / MAX_CACHED_ROWS / cores))


def repartition_by_keys(
    df: DataFrame, *keys: str, at_most: int | None = None
) -> DataFrame:
    """Repartition by key with an explicit partition count, so that Spark does not coalesce.

    Intended for small but compute-heavy groups. ``at_most`` caps the partition count to avoid
    empty tasks when the number of groups is known.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(min(n_partitions, at_most or n_partitions), *keys)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def broadcast_or_materialize(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Evaluate a narrow join input and broadcast it if it is small, otherwise materialize it."""
    table = collect_if_small(df, max_rows)
    if table is None:
        return materialize(df, "lookup")
    return broadcast(df.sparkSession.createDataFrame(table, df.schema))


def cross_join_entries(
    df: DataFrame, entries: DataFrame, max_inline: int = MAX_INLINED_ROWS
) -> DataFrame:
    """Cross join ``df`` with a lookup table of entries, such as saved models or landmarks.

    A small lookup table is inlined into the plan as a literal, avoiding both a join and a shuffle.
    A larger one is replicated to each hash bucket of ``df`` and joined on the bucket.
    """
    records = entries.select(to_json(struct("*"))).take(max_inline + 1)
    if len(records) <= max_inline:
        entries_json = lit("[" + ",".join(record[0] for record in records) + "]")
        return df.select(
            "*", inline(from_json(entries_json, ArrayType(entries.schema)))
        )
    n_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    replicated = entries.withColumn(
        "_slot", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    # Include the partition id in the hash so that duplicate rows do not all go to one bucket.
    bucketed = df.withColumn(
        "_slot", hash_bucket(n_buckets, spark_partition_id(), *df.columns)
    )
    return bucketed.join(replicated.hint("merge"), "_slot").drop("_slot")


@dataclass(frozen=True)
class TileSide:
    """One input of :func:`tiles`.

    Attributes:
        rows: The input DataFrame. It is read twice, so it should be a scan or a materialized table.
        unit: The columns hashed to assign rows to blocks; rows with equal values share a block.
        block_rows: The target number of rows per tile from this input.
    """

    rows: DataFrame
    unit: Sequence[str]
    block_rows: int


def tiles(left: TileSide, right: TileSide, key: str) -> PandasCogroupedOps:
    """Cogroup two tables so that each left/right row pair with equal ``key`` occurs exactly once.

    For each key, both sides are hashed into blocks according to their row counts, and every pair
    of blocks forms one group (a tile). A small key is a single tile; a hot key is distributed
    across the cluster. Keys that are missing from either side are dropped.
    """
    left_grouped, right_grouped = (
        side.groupBy(key, "_left", "_right")
        for side in replicate_to_tiles(left, right, key)
    )
    return left_grouped.cogroup(right_grouped)


def replicate_to_tiles(
    left: TileSide, right: TileSide, key: str
) -> tuple[DataFrame, DataFrame]:
    """Replicate each side's rows to their :func:`tiles`, identified by ``_left`` and ``_right``."""
    sides = {"_left": left, "_right": right}
    left_blocks, right_blocks = (
        side.rows.groupBy(key).agg(
            ceil(count("*") / side.block_rows).alias(f"{name}_blocks")
        )
        for name, side in sides.items()
    )
    block_counts = broadcast_or_materialize(left_blocks.join(right_blocks, key))

    def replicate_side(block_col: str, other_block_col: str) -> DataFrame:
        side = sides[block_col]
        replicated = side.rows.join(block_counts, key).select(
            *side.rows.columns,
            hash_bucket(col(f"{block_col}_blocks"), *side.unit).alias(block_col),
            explode(sequence(lit(0), col(f"{other_block_col}_blocks") - 1)).alias(
                other_block_col
            ),
        )
        # New attribute ids avoid ambiguous columns when both sides come from the same table.
        replicated = replicated.toDF(*replicated.columns)
        return repartition_by_keys(replicated, key, *sides)

    return replicate_side("_left", "_right"), replicate_side("_right", "_left")


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Apply ``func`` to a few items, one thread each, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def tree_reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    fan_in: int = REDUCE_FAN_IN,
) -> np.ndarray:
    """Summarize each partition as a fixed-shape float array and tree-reduce the summaries.

    For empty input, ``summarize`` must return the identity element of ``merge``. Summaries are
    merged on the executors, up to ``fan_in`` at a time, until at most that many remain to collect.
    """
    identity = summarize(iter(()))
    shape = identity.shape
    fan_in = max(2, min(fan_in, MAX_MERGED_BYTES // max(identity.nbytes, 1)))

    def decode(blob: bytes) -> np.ndarray:
        return np.frombuffer(blob).reshape(shape)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"summary": [summarize(batches).tobytes()]})

    def merge_group(group: pa.Table) -> pa.Table:
        merged = functools.reduce(merge, map(decode, group["summary"].to_pylist()))
        return pa.table({"summary": [merged.tobytes()], "slot": group["slot"][:1]})

    summaries = df.mapInArrow(summarize_partition, "summary binary")
    remaining = summaries.rdd.getNumPartitions()
    slot_expr = "spark_partition_id()"
    while remaining > fan_in:
        grouped = summaries.withColumn(
            "slot", expr(f"{slot_expr} div {fan_in}")
        ).groupBy("slot")
        summaries = grouped.applyInArrow(merge_group, "summary binary, slot long")
        remaining = math.ceil(remaining / fan_in)
        slot_expr = "slot"
    return functools.reduce(
        merge, (decode(row.summary) for row in summaries.collect()), identity
    )
