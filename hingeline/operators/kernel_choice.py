"""Pairwise statistics of training rows for kernel selection, computed in linear time."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    exp,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    xxhash64,
)

from hingeline.functions.hashing import DEFAULT_SEED, hash_bucket
from hingeline.functions.kernels import Kernel
from hingeline.functions.matrices import slices, to_matrix
from hingeline.operators.distribution import repartition_by_keys, tree_reduce_partitions
from hingeline.operators.features import ID
from hingeline.sources.tables import create_local_dataframe

# A proportion estimated from this many random pairs has a standard error below 0.0005.
MIN_PAIRS = 1_000_000
ROWS_PER_RING = 8192
ROWS_PER_MATMUL = 1024


def sample_random_pairs(
    points: DataFrame, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(sq_distance, agreement)`` for random pairs of the ``n_rows`` labeled points.

    ``agreement`` is the product of the two labels. Rows are hashed into cyclically ordered buckets
    (rings), and each is paired with the next rows in its ring. Every row is sampled equally often,
    so means over these pairs are unbiased estimates of means over all pairs (an incomplete
    U-statistic). If the table has at most ``MIN_PAIRS`` pairs, each is returned exactly once.
    """
    max_offset = math.ceil(MIN_PAIRS / max(n_rows, 1))

    def generate_pairs(ring: pa.Table) -> pa.Table:
        ring = ring.sort_by("seat")
        size = len(ring)
        x, y = to_matrix(ring["x"]), ring["y"].to_numpy()
        distances = [np.empty(0)]
        agreements = [np.empty(0)]
        for offset in range(1, min(max_offset, size // 2) + 1):
            # At an offset of half the ring size, the second half duplicates the first half's pairs.
            n_pairs = offset if 2 * offset == size else size
            differences = (x - np.roll(x, offset, axis=0))[:n_pairs]
            distances.append(np.einsum("ij,ij->i", differences, differences))
            agreements.append((y * np.roll(y, offset))[:n_pairs])
        return pa.table(
            {
                "sq_distance": np.concatenate(distances),
                "agreement": np.concatenate(agreements),
            }
        )

    n_rings = max(1, n_rows // ROWS_PER_RING)
    bucketed = points.select(
        hash_bucket(n_rings, lit(seed), ID).alias("ring"),
        xxhash64(lit("seat"), lit(seed), ID).alias("seat"),
        "x",
        "y",
    )
    return (
        repartition_by_keys(bucketed, "ring", at_most=n_rings)
        .groupBy("ring")
        .applyInArrow(generate_pairs, "sq_distance double, agreement double")
    )


def estimate_distance_quantiles(
    points: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the pairwise distances as ``(level_percent, n_rows, sigma)``."""
    n_rows = points.count()
    pairs = sample_random_pairs(points.withColumn("y", lit(1.0)), n_rows)
    levels = [percentile / 100 for percentile in percentiles]
    return (
        pairs.agg(percentile_approx("sq_distance", levels, 2000).alias("quantiles"))
        .select(
            "quantiles",
            posexplode(lit(list(percentiles))).alias("position", "level_percent"),
        )
        .select(
            "level_percent",
            lit(n_rows).cast("long").alias("n_rows"),
            sqrt(get("quantiles", "position")).alias("sigma"),
        )
    )


def compute_target_alignments(
    points: DataFrame, n_features: int, kernels: Sequence[Kernel]
) -> DataFrame:
    """Return ``(kernel, n, alignment)``: the cosine similarity of each Gram matrix and ``y y'``.

    The linear and quadratic kernels are dot products of low-dimensional feature maps, so their
    alignment is exact, which is necessary when a few outliers dominate. RBF values are bounded, so
    that alignment is estimated from :func:`sample_random_pairs`. See Cristianini et al., 2001.
    """
    row_max_abs = greatest(array_max("x"), -array_min("x"))
    n_rows, max_abs = points.agg(count("*"), F.max(row_max_abs)).first()

    def compute_alignment(kernel: Kernel) -> float | None:
        if not n_rows:
            return None
        if kernel.name == "RBF":
            mean_signed, mean_squared = _estimate_pair_means(
                points, n_rows, kernel.sigma
            )
        else:
            mean_signed, mean_squared = _compute_exact_pair_means(
                points, n_rows, n_features, kernel, max_abs
            )
        return (
            min(mean_signed / math.sqrt(mean_squared), 1.0)
            if mean_squared > 0
            else None
        )

    report = [(kernel.name, n_rows, compute_alignment(kernel)) for kernel in kernels]
    return create_local_dataframe(
        points.sparkSession, report, "kernel string, n long, alignment double"
    )


def _estimate_pair_means(
    points: DataFrame, n_rows: int, sigma: float
) -> tuple[float, float]:
    """Estimate the RBF kernel means of ``y_i y_j k_ij`` and ``k_ij^2`` over all ordered pairs."""
    rbf = exp(col("sq_distance") / (-2 * sigma**2))
    means = sample_random_pairs(points, n_rows).agg(
        avg(col("agreement") * rbf), avg(rbf * rbf)
    )
    # One in every ``n_rows`` pairs lies on the diagonal, where both terms are 1.
    mean_signed, mean_squared = (
        (1 + (n_rows - 1) * (mean or 0.0)) / n_rows for mean in means.first()
    )
    return mean_signed, mean_squared


def _compute_exact_pair_means(
    points: DataFrame, n_rows: int, n_features: int, kernel: Kernel, max_abs: float
) -> tuple[float, float]:
    """Compute the exact means of ``y_i y_j k_ij`` and ``k_ij^2`` over all ordered pairs.

    The kernel is scaled by a constant factor to prevent overflow.
    """
    if kernel.name == "polynomial" and (kernel.degree != 2 or kernel.offset < 0):
        raise ValueError(
            f"alignment needs degree 2 and an offset of at least 0, got {kernel}"
        )

    def apply_feature_map(x: np.ndarray) -> np.ndarray:
        """Return the mapped features, with one column per row of ``x``."""
        if kernel.name == "linear":
            return x.T / (max_abs or 1.0)
        sqrt_offset = math.sqrt(kernel.offset)
        terms = np.vstack([np.full(len(x), sqrt_offset), x.T]) / (
            max(max_abs, sqrt_offset) or 1.0
        )
        cross_terms = [
            math.sqrt(2) * terms[i] * terms[i + 1 :] for i in range(n_features)
        ]
        return np.vstack([terms**2, *cross_terms])

    def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        size = 1 + len(apply_feature_map(np.zeros((1, n_features))))
        products = np.zeros((size, size))
        for batch in batches:
            x = to_matrix(batch["x"])
            y = batch["y"].to_numpy()
            for chunk in slices(len(y), ROWS_PER_MATMUL):
                augmented = np.vstack([y[chunk], apply_feature_map(x[chunk])])
                products += augmented @ augmented.T
        return products

    means = tree_reduce_partitions(points.select("x", "y"), sum_products) / n_rows
    return float((means[0, 1:] ** 2).sum()), float((means[1:, 1:] ** 2).sum())
