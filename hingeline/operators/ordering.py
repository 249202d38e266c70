"""Skew-tolerant running totals and rankings that never process a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, row_number, struct

from hingeline.session import SHUFFLE_PARTITIONS_KEY
from hingeline.sources.workspace import materialize, materialize_with_count

ROWS_PER_RANGE = 100_000
# With fewer ranges than this, a plain window is faster than range partitioning.
MIN_RANGES = 8
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 32
RANGES_PER_TASK = 4


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending boundaries that split a numeric column into ranges with similar row counts."""

    cuts: list[float]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, n_rows: int, rows_per_range: int
    ) -> RangeBoundaries:
        """Compute boundaries from the quantiles of a bounded sample.

        The number of ranges is capped at ``MAX_RANGES``; beyond that, each range holds more rows.
        """
        n_ranges = min(math.ceil(n_rows / rows_per_range), MAX_RANGES)
        if n_ranges <= 1:
            return cls([])
        fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows)
        sample = (
            df.select(col(column).cast("double")).sample(fraction, seed=0).toArrow()
        )
        values = np.append(sample.column(0).to_numpy(), 0.0)
        levels = np.arange(1, n_ranges) / n_ranges
        boundaries = np.quantile(values[np.isfinite(values)], levels, method="lower")
        return cls(np.unique(boundaries + 0.0).tolist())

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def assign(
        self, df: DataFrame, column: str, output_col: str = "_range"
    ) -> DataFrame:
        """Add the zero-based index of the range that contains each value of ``column``."""
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_at", outputCol=output_col, handleInvalid="keep"
        )
        bucketed = bucketizer.transform(df.withColumn("_at", col(column) + 0.0)).drop(
            "_at"
        )
        return bucketed.withColumn(output_col, col(output_col).cast("int"))


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running sum) and ``<col>_total`` per key for ``value_cols``.

    ``order_col`` must be numeric, non-null, and unique within a key. Its values are split into
    ranges of about ``rows_per_range`` rows. Each range is summed independently and then offset by
    the total of the preceding ranges, so keys may be arbitrarily skewed. The boundaries come from a
    sample, but they only affect load balancing: the sums are exact.
    """
    materialized, n_rows = materialize_with_count(df, "running-totals")
    direction = desc if descending else asc
    if math.ceil(n_rows / rows_per_range) < MIN_RANGES:
        return add_window_running_totals(
            materialized, keys, direction(order_col), value_cols
        )

    ranges = RangeBoundaries.of(materialized, order_col, n_rows, rows_per_range)
    bucketed = ranges.assign(materialized, order_col)
    # A struct key makes the join null-safe and lets it reuse the window's partitioning.
    join_key = struct(*keys, "_range").alias("_piece")
    range_sums = bucketed.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = add_window_running_totals(
        range_sums, keys, direction("_range"), value_cols
    ).select(
        join_key,
        *(f"{name}_total" for name in value_cols),
        *(expr(f"{name}_so_far - {name} AS _{name}_before") for name in value_cols),
    )
    keyed = bucketed.select("*", join_key)
    n_partitions = math.ceil(len(ranges) / RANGES_PER_TASK)
    if n_partitions > int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)):
        keyed = keyed.repartition(n_partitions, "_piece")
    local_totals = add_window_running_totals(
        keyed, ["_piece"], direction(order_col), value_cols
    )
    local_totals = local_totals.drop(*(f"{name}_total" for name in value_cols))
    # Materialize the offsets so that Spark knows their size and broadcasts them only if small.
    return local_totals.join(materialize(offsets, "range-offsets"), "_piece").select(
        *df.columns,
        *(
            expr(f"{name}_so_far + _{name}_before AS {name}_so_far")
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def add_window_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`add_running_totals`, but use a plain window, for keys known to have few rows."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for suffix, frame in frames.items()
            for name in value_cols
        }
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their one-based rank in ``place``.

    Spark applies the limit in every map task before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by the highest ``version`` columns."""
    return top_per_group(df, keys, [desc(name) for name in version], 1).drop("place")
