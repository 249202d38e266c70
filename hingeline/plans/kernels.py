"""Queries for kernel matrices and statistics over matrices too large to materialize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hingeline.functions.kernels import KERNEL_NAMES, Kernel
from hingeline.functions.matrices import exact_sq_distances
from hingeline.operators.distribution import cross_join_entries
from hingeline.operators.features import ID
from hingeline.operators.kernel_choice import (
    estimate_distance_quantiles,
    compute_target_alignments,
)
from hingeline.operators.neighbors import find_nearest_neighbors
from hingeline.operators.pairwise import (
    Measure,
    compute_pairwise_values,
    filter_finite_coords,
)
from hingeline.plans.inputs import (
    read_training_and_holdout,
    read_holdout,
    read_training,
)
from hingeline.sources.tables import read_table


def kernel_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dot products between the left and right matrices of each operand batch."""
    return _compute_operand_pairs(spark, data_dir, Kernel("linear").matrix)


def pairwise_sq_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared distances between the left and right matrices of each operand batch."""
    return _compute_operand_pairs(spark, data_dir, exact_sq_distances)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operand batch's Gram matrix for all three kernels, ignoring ``side``."""
    operands_df = filter_finite_coords(read_table(spark, data_dir, "kernel_operands"))
    measures = {f"{name.lower()}_value": Kernel(name).matrix for name in KERNEL_NAMES}
    return compute_pairwise_values(operands_df, operands_df, measures)


def kernel_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``(1 + dot)^2`` between each test row with finite features and each landmark."""
    return _compute_landmark_kernel(
        spark, data_dir, Kernel("polynomial", degree=2, offset=1.0)
    )


def kernel_rbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RBF kernel (sigma=1) between test rows with finite features and all landmarks."""
    return _compute_landmark_kernel(spark, data_dir, Kernel("RBF", sigma=1.0))


def rbf_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five training neighbors of each test row by RBF similarity."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    return find_nearest_neighbors(
        holdout.finite(ID), training.finite(ID), k=5
    ).selectExpr(
        "query_id AS test_id",
        "place",
        "point_id AS train_id",
        "sq_distance",
        "exp(-sq_distance / 2) AS similarity",
    )


def rbf_bandwidth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of pairwise training distances as candidate RBF bandwidths."""
    return estimate_distance_quantiles(
        read_training(spark, data_dir).finite(ID), (10, 25, 50, 75, 90)
    )


def kernel_target_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each kernel's full training Gram matrix aligns with the labels."""
    training = read_training(spark, data_dir)
    kernels = [Kernel(name) for name in KERNEL_NAMES]
    return compute_target_alignments(training.labeled(ID), training.width, kernels)


def _compute_operand_pairs(
    spark: SparkSession, data_dir: str, measure: Measure
) -> DataFrame:
    operands_df = filter_finite_coords(read_table(spark, data_dir, "kernel_operands"))
    left_df, right_df = (operands_df.where(col("side") == side) for side in ("w", "x"))
    return compute_pairwise_values(left_df, right_df, {"value": measure})


def _compute_landmark_kernel(
    spark: SparkSession, data_dir: str, kernel: Kernel
) -> DataFrame:
    holdout = read_holdout(spark, data_dir)
    pairs_df = cross_join_entries(
        holdout.finite(ID), read_table(spark, data_dir, "landmarks")
    )
    kernel_value = kernel.column("x", "coords", holdout.width)
    return pairs_df.select(ID, "landmark_id", kernel_value.alias("value"))
