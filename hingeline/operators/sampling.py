"""Sample rows by id rank or by hash, independently of storage order.

Ids must be unique integers but can have any distribution. They are bucketed into blocks by
quantile and ranked using the block counts, so only blocks that contain a selected row are
shuffled and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from hingeline.functions.hashing import DEFAULT_SEED, hash_bucket, stable_hash
from hingeline.functions.vectors import quoted
from hingeline.operators.distribution import broadcast_or_materialize
from hingeline.operators.features import ID
from hingeline.operators.ordering import RangeBoundaries, add_window_running_totals
from hingeline.session import use_small_shuffle_partitions
from hingeline.sources.workspace import cached, materialize, materialize_with_count

ROWS_PER_BLOCK = 512
HASH_RANGE = 2**53

# A table is split into up to PREFERRED_PARTITIONS partitions, or more if they would be too large.
MIN_ROWS_PER_PARTITION = 25_000
MAX_ROWS_PER_PARTITION = 500_000
PREFERRED_PARTITIONS = 32


@dataclass(frozen=True)
class DrawSchedule:
    """The number of steps, mini-batch size and sampling seed for stochastic training."""

    steps: int = 100
    batch_size: int = 1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.steps < 1 or self.batch_size < 1:
            raise ValueError(f"steps and batch_size must be positive, got {self}")


@dataclass(frozen=True)
class IdBlocks:
    """A table's ids, range-partitioned into blocks of about ``size`` rows.

    ``ranks`` has one row per ``population`` and ``_block``, with the columns ``_first_rank``,
    ``_last_rank``, ``_last_id`` and ``population_size``.
    """

    ranges: RangeBoundaries
    size: int
    ranks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, id_col: str = ID) -> IdBlocks:
        """Build the id blocks in one scan of ``df``, which must have a ``population`` column."""
        ids, row_count = materialize_with_count(df.select("population", id_col), "ids")
        ranges = RangeBoundaries.of(ids, id_col, row_count, ROWS_PER_BLOCK)
        blocks = ranges.assign(ids, id_col, "_block").groupBy("population", "_block")
        block_sizes = blocks.agg(
            count("*").alias("size"), F.max(id_col).alias("_last_id")
        )
        ranks = add_window_running_totals(
            block_sizes, ["population"], asc("_block"), ["size"]
        ).selectExpr(
            "population",
            "_block",
            "size_so_far - size AS _first_rank",
            "size_so_far - 1 AS _last_rank",
            "_last_id",
            "size_total AS population_size",
        )
        return cls(
            ranges, max(row_count // len(ranges), 1), materialize(ranks, "id-blocks")
        )


def take_first_rows(df: DataFrame, n: int, id_col: str = ID) -> DataFrame:
    """Return up to ``n`` rows with the lowest ids, adding a one-based ``row_no`` column."""
    blocks = IdBlocks.of(df.withColumn("population", lit(0)), id_col)
    selected_blocks = blocks.ranks.where(col("_first_rank") < n)
    (max_id,) = selected_blocks.agg(F.max("_last_id")).first()
    row_no_in_block = row_number().over(Window.partitionBy("_block").orderBy(id_col))
    return (
        blocks.ranges.assign(df.where(col(id_col) <= lit(max_id)), id_col, "_block")
        .join(
            broadcast_or_materialize(selected_blocks.select("_block", "_first_rank")),
            "_block",
        )
        .select(*df.columns, (col("_first_rank") + row_no_in_block).alias("row_no"))
        .where(col("row_no") <= n)
    )


def take_nested_subsets(
    df: DataFrame, sizes: Sequence[int], id_col: str = ID
) -> DataFrame:
    """Return the first ``max(sizes)`` rows by id, using :func:`take_first_rows`.

    Adds ``smallest_cut``, the size of the smallest subset that contains each row.
    """
    matching_sizes = (when(col("row_no") <= size, size) for size in sorted(sizes))
    return take_first_rows(df, max(sizes), id_col).withColumn(
        "smallest_cut", coalesce(*matching_sizes)
    )


def sample_rows_with_replacement(
    df: DataFrame,
    schedule: DrawSchedule,
    populations: Column | None = None,
    id_col: str = ID,
) -> DataFrame:
    """Draw a deterministic, uniform sample of rows with replacement.

    Returns ``(population, population_size, step, slot, row_rank, *row)``.
    Steps start at 1 and slots at 0. Each draw selects the row whose zero-based rank by id is
    ``stable_hash('draw', seed, step, slot)`` modulo the number of rows.

    ``populations`` is an array of the subset ids each row belongs to, such as the folds that train
    on it. Each subset is ranked and sampled separately, within the same two scans.
    """
    population = lit(0) if populations is None else explode(populations)
    population_rows = df.withColumn("population", population)
    blocks = IdBlocks.of(population_rows, id_col)
    draw_locations = broadcast_or_materialize(_locate_draws(blocks, schedule))
    block_keys = ["population", "_block"]
    offset = row_number().over(Window.partitionBy(*block_keys).orderBy(id_col)) - 1
    return (
        blocks.ranges.assign(population_rows, id_col, "_block")
        .join(draw_locations, block_keys, "left_semi")
        .withColumn("_offset", offset)
        .join(draw_locations, [*block_keys, "_offset"])
        .select(
            "population", "population_size", "step", "slot", "row_rank", *df.columns
        )
    )


def collect_sample(
    df: DataFrame, size: int, total: int, seed: int = DEFAULT_SEED, id_col: str = ID
) -> pa.Table:
    """Collect the ``size`` rows with the lowest id hashes, in hash order, out of ``total`` rows.

    Rows are pre-filtered by hash, so the tasks return about ``2 * size`` rows in total,
    regardless of the number of tasks.
    """
    id_hash = hash_bucket(HASH_RANGE, lit(seed), id_col)
    fraction = min(1.0, (2 * size + 64) / max(total, 1))
    return (
        df.where(id_hash < int(fraction * HASH_RANGE))
        .orderBy(id_hash, id_col)
        .limit(size)
        .toArrow()
    )


def shuffle_deterministically(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repartition and sort rows by a hash of their values, adding a pseudorandom ``key``.

    This lets a seeded learner produce the same model regardless of file layout or core count.
    Duplicate rows get different keys.
    """
    row_count = max(df.count(), 1)
    num_partitions = max(
        math.ceil(row_count / MAX_ROWS_PER_PARTITION),
        min(row_count // MIN_ROWS_PER_PARTITION, PREFERRED_PARTITIONS),
    )
    columns = list(map(quoted, df.columns))
    # Salt duplicate rows to avoid skew, since copies of one row may make up much of the table.
    salted = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_lot", expr(f"explode(sequence(1, least(_copies, {num_partitions})))")
        )
        .withColumn("_place", xxhash64(lit(seed), *columns, "_lot"))
    )
    return (
        salted.repartition(num_partitions, "_place")
        .sortWithinPartitions("_place")
        .withColumn(
            "_copy", expr(f"explode(sequence(_lot, _copies, {num_partitions}))")
        )
        .select(xxhash64("_place", "_copy").alias("key"), *columns)
    )


@contextmanager
def cached_in_repeatable_order(
    df: DataFrame, seed: int = DEFAULT_SEED
) -> Iterator[DataFrame]:
    """Cache the output of :func:`shuffle_deterministically` within a ``with`` block."""
    shuffled = shuffle_deterministically(df, seed)
    with ExitStack() as stack:
        with use_small_shuffle_partitions(df.sparkSession):
            stack.enter_context(cached(shuffled)).count()
        yield shuffled


def _locate_draws(blocks: IdBlocks, schedule: DrawSchedule) -> DataFrame:
    """Map each sampled rank to its block and its offset within that block."""
    rank = stable_hash("draw", schedule.seed, "step", "slot") % col("population_size")
    draws = (
        blocks.ranks.where(col("_first_rank") == 0)
        .withColumn("step", explode(sequence(lit(1), lit(schedule.steps))))
        .withColumn("slot", explode(sequence(lit(0), lit(schedule.batch_size - 1))))
        .select("population", "step", "slot", rank.alias("row_rank"))
        .withColumn("page", expr(f"row_rank div {blocks.size}"))
    )
    # Bucket the ranks to turn the range join into an equi-join. Each block spans few buckets.
    buckets = expr(
        f"sequence(_first_rank div {blocks.size}, _last_rank div {blocks.size})"
    )
    return (
        draws.join(
            blocks.ranks.withColumn("page", explode(buckets)), ["population", "page"]
        )
        .where("row_rank BETWEEN _first_rank AND _last_rank")
        .withColumn("_offset", expr("row_rank - _first_rank"))
        .select(
            "population",
            "population_size",
            "step",
            "slot",
            "row_rank",
            "_block",
            "_offset",
        )
    )
