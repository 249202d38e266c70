"""Isotonic calibration: convert each model's raw scores to probabilities, without binning.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose labels violate
monotonicity. Merge order does not matter, so score ranges are pooled independently and then merged
hierarchically. Labels are binary, so ``n`` rows produce at most about ``n ** (2 / 3)`` pools, and
typically ``n ** (1 / 3)``: no task needs to hold all of a model's rows.

A calibration map is a table of pools ``(key, low, high, probability)``.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from hingeline.operators.distribution import broadcast_or_materialize
from hingeline.operators.ordering import ROWS_PER_RANGE, RangeBoundaries
from hingeline.sources.workspace import materialize_with_count

MERGE_FAN_IN = 64
POOLS_PER_RANGE = 8


def fit_isotonic(
    scored_df: DataFrame, key_col: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Fit a least-squares isotonic regression from ``score`` to ``P(y = 1)`` for each key."""
    counts_df = scored_df.groupBy(key_col, (col("score") + 0.0).alias("low")).agg(
        count("*").alias("n"), count_if(col("y") > 0).alias("positives")
    )
    counts_df, n_groups = materialize_with_count(counts_df, "score-ties")
    ranges = RangeBoundaries.of(counts_df, "low", n_groups, rows_per_range)
    pools_df = ranges.assign(counts_df, "low").withColumn("high", col("low"))
    for _ in range(1 + math.ceil(math.log(len(ranges), MERGE_FAN_IN))):
        pools_df = pools_df.groupBy(key_col, "_range").applyInArrow(
            _pool_adjacent_violators, pools_df.schema
        )
        pools_df = pools_df.withColumn(
            "_range", expr(f"int(_range div {MERGE_FAN_IN})")
        )
    return pools_df.selectExpr(key_col, "low", "high", "positives / n AS probability")


def calibrate(scored_df: DataFrame, maps_df: DataFrame, key_col: str) -> DataFrame:
    """Add a calibrated ``probability`` column, which is null for keys with no calibration map.

    Probabilities are linearly interpolated between pools and clamped beyond them. Rows are matched
    to their segment by an equi-join on score range, and each range contains only a few segments.
    """
    window = Window.partitionBy(key_col).orderBy("start")
    endpoints = array_distinct(array("low", "high"))
    knots_df = maps_df.select(key_col, explode(endpoints), "probability").toDF(
        key_col, "start", "rises_from"
    )
    lower_bounds_df = knots_df.groupBy(key_col).agg(lit(-math.inf), F.min("rises_from"))
    segments_df = knots_df.union(lower_bounds_df).withColumns(
        {
            "end": lead("start", default=math.inf).over(window),
            "rise": lead("rises_from").over(window) - col("rises_from"),
        }
    )
    ranges = RangeBoundaries.of(maps_df, "low", maps_df.count(), POOLS_PER_RANGE)
    spans_df = ranges.assign(
        ranges.assign(segments_df, "start", "first"), "end", "last"
    )
    lookup_df = spans_df.withColumn("place", explode(sequence("first", "last")))
    join_condition = expr(
        f"{key_col} = map_key AND _range = place AND start <= score AND score < end"
    )
    # Halve the scores before subtracting so that very large values do not overflow.
    fraction_sql = "coalesce(try_divide(score / 2 - start / 2, end / 2 - start / 2), 0)"
    return (
        ranges.assign(scored_df, "score")
        .join(
            broadcast_or_materialize(lookup_df.withColumnRenamed(key_col, "map_key")),
            join_condition,
            "left",
        )
        .selectExpr(
            *scored_df.columns,
            f"rises_from + if(rise > 0, rise * {fraction_sql}, 0) AS probability",
        )
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    merged: list[dict] = []
    for pool in pools.sort_by("low").to_pylist():
        while (
            merged
            and merged[-1]["positives"] * pool["n"]
            >= pool["positives"] * merged[-1]["n"]
        ):
            previous = merged.pop()
            pool["low"] = previous["low"]
            pool["n"] += previous["n"]
            pool["positives"] += previous["positives"]
        merged.append(pool)
    return pa.Table.from_pylist(merged, pools.schema)
