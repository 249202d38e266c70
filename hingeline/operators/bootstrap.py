"""Bootstrap confidence intervals for ROC AUC, without replicating rows.

A resample only changes the weight of each row. The curve is split into segments, and each segment
samples the weights of its own rows for all resamples. Adjacent segments use the same seeds to
derive the number of draws above their shared boundary, so each resample has exactly as many
positives and negatives as the input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, percentile, stddev_samp
from pyspark.sql.types import StructType

from hingeline.functions.hashing import DEFAULT_SEED, hash_bucket
from hingeline.operators.curves import compute_auc_from_curve
from hingeline.operators.distribution import repartition_by_keys

POINTS_PER_SEGMENT = 8192
MIN_CLASS_ROWS = 10


def bootstrap_roc_interval(
    curve: DataFrame,
    keys: Sequence[str],
    resamples: int = 400,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
    points_per_stretch: int = POINTS_PER_SEGMENT,
) -> DataFrame:
    """Return ``(*keys, n, roc_area, std_error, roc_low, roc_high)`` for a curve of threshold counts.

    Resampling is stratified by class, with replacement. The last three columns are null for keys
    with fewer than ``MIN_CLASS_ROWS`` rows in either class.
    """

    def resample_segment(points: pa.Table) -> pa.Table:
        pair_counts = _count_concordant_pairs(points.sort_by("point_no"), resamples)
        key_values = {key: pa.repeat(points[key][0], resamples) for key in keys}
        return pa.table(
            {**key_values, "resample": np.arange(resamples), "pairs": pair_counts}
        )

    segments = curve.where(
        least("n_positive", "n_negative") >= MIN_CLASS_ROWS
    ).withColumns(
        {
            "stretch": expr(f"point_no div {points_per_stretch}"),
            "seed": hash_bucket(2**62, lit(seed), *keys),
        }
    )
    schema = StructType([curve.schema[key] for key in keys])
    tail_probability = (1 - confidence) / 2
    pair_stats = (
        repartition_by_keys(segments, *keys, "stretch")
        .groupBy(*keys, "stretch")
        .applyInArrow(
            resample_segment, schema.add("resample", "long").add("pairs", "double")
        )
        .groupBy(*keys, "resample")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy(*keys)
        .agg(
            stddev_samp("pairs").alias("std_error"),
            percentile("pairs", tail_probability).alias("roc_low"),
            percentile("pairs", 1 - tail_probability).alias("roc_high"),
        )
    )
    auc_stat_cols = [
        expr(f"try_divide({name}, double(n_positive) * n_negative) AS {name}")
        for name in pair_stats.drop(*keys).columns
    ]
    row_count = expr("n_positive + n_negative AS n")
    joined = compute_auc_from_curve(curve, keys).join(pair_stats, list(keys), "left")
    return joined.select(*keys, row_count, "roc_area", *auc_stat_cols)


def _count_concordant_pairs(points: pa.Table, resamples: int) -> np.ndarray:
    """Count concordant pairs for a segment's negatives in each resample, counting ties as half."""
    first_point = points.slice(0, 1).to_pylist()[0]
    positives = points["positives"].to_numpy()
    negatives = points["negatives"].to_numpy()
    # Order within a run of same-class points does not affect the count, so sample it as one bin.
    class_sign = np.sign(positives) - np.sign(negatives)
    run_starts = np.flatnonzero(
        (np.diff(class_sign, prepend=2) != 0) | (class_sign == 0)
    )
    draws_above, sampled_positives = _sample_class_counts(
        np.add.reduceat(positives, run_starts),
        rows_above=first_point["tp"] - first_point["positives"],
        total=first_point["n_positive"],
        seed=(first_point["seed"], 1),
        resamples=resamples,
    )
    _, sampled_negatives = _sample_class_counts(
        np.add.reduceat(negatives, run_starts),
        rows_above=first_point["fp"] - first_point["negatives"],
        total=first_point["n_negative"],
        seed=(first_point["seed"], 2),
        resamples=resamples,
    )
    placements = (
        draws_above[:, None]
        + np.cumsum(sampled_positives, axis=1)
        - sampled_positives / 2
    )
    return (sampled_negatives * placements).sum(axis=1)


def _sample_class_counts(
    counts: np.ndarray,
    rows_above: int,
    total: int,
    seed: tuple[int, int],
    resamples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one class's draw counts above the segment and within each run, per resample."""
    n_rows = int(counts.sum())
    draws_above = _count_draws_in_prefix(rows_above, total, seed, resamples)
    draws_within = (
        _count_draws_in_prefix(rows_above + n_rows, total, seed, resamples)
        - draws_above
    )
    run_draws = np.zeros((resamples, len(counts)))
    if n_rows:
        non_empty = counts > 0
        rng = np.random.default_rng([*seed, 1, rows_above])
        run_draws[:, non_empty] = rng.multinomial(
            draws_within, counts[non_empty] / n_rows
        )
    return draws_above, run_draws


def _count_draws_in_prefix(
    n_rows: int, total: int, seed: tuple[int, int], resamples: int
) -> np.ndarray:
    """Count how many of ``total`` uniform draws from ``total`` rows fall in the first ``n_rows``.

    The row range is bisected repeatedly, and each step splits the draws with a binomial sample
    seeded by the interval bounds. All tasks therefore generate the same resamples.
    """
    low, high = 0, total
    n_before = np.zeros(resamples, dtype=np.int64)
    n_within = np.full(resamples, total)
    while low < n_rows < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([*seed, 2, low, high])
        n_lower = rng.binomial(n_within, (middle - low) / (high - low))
        if n_rows < middle:
            high, n_within = middle, n_lower
        else:
            low = middle
            n_before = n_before + n_lower
            n_within = n_within - n_lower
    return n_before + n_within if n_rows == high else n_before
