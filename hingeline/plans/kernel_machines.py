"""Queries for scoring with kernel machines and evaluating saved machines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from hingeline.functions.kernels import Kernel, laplacian_kernel
from hingeline.functions.losses import predicted_class
from hingeline.learning.kernel_svm import SvmRun
from hingeline.operators.distribution import repartition_across_cores
from hingeline.operators.features import ID
from hingeline.operators.metrics import (
    add_error_sums,
    compute_error_rates,
    build_error_aggregates,
    filter_margin_violations,
)
from hingeline.operators.sampling import take_nested_subsets
from hingeline.plans.inputs import (
    TEST_SUBSET_SIZES,
    read_training_and_holdout,
    read_holdout,
    read_training,
)
from hingeline.scoring.compression import build_thinned_mean_machine
from hingeline.scoring.kernel_machines import KernelMachines

DENSE_SCORE_TOLERANCE = 0.001


def kernel_machine_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with each saved machine."""
    points = read_holdout(spark, data_dir).spread().every_row()
    scored = KernelMachines.load(spark, data_dir).score(points)
    return scored.withColumn("prediction", predicted_class(col("score")))


def custom_kernel_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows using the RBF machines' prototypes and a Laplacian kernel."""
    saved_machines = KernelMachines.load(spark, data_dir)
    laplacian_machines = replace(
        saved_machines,
        catalogue=saved_machines.catalogue.where(col("kernel") == "RBF"),
        kernel_of=lambda entry: laplacian_kernel(entry["sigma"]),
    )
    return laplacian_machines.score(read_holdout(spark, data_dir).spread().finite(ID))


def margin_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows that are misclassified or within the margin, per saved machine."""
    points = read_training(spark, data_dir).spread().labeled(ID)
    scored = KernelMachines.load(spark, data_dir).score(points)
    return filter_margin_violations(scored).select(
        ID, "machine", "y", "score", "margin"
    )


def kernel_prefix_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved machine's residuals and error rate on each nested test set.

    Each row is scored once, and partial aggregates from smaller sets roll up into the larger ones.
    """
    machines = KernelMachines.load(spark, data_dir)
    subsets = take_nested_subsets(
        read_holdout(spark, data_dir).labeled(ID), TEST_SUBSET_SIZES
    )
    points = repartition_across_cores(subsets.select("smallest_cut", "x", "y"))
    keys = ["machine", "cut"]
    subset_size = explode(lit(list(TEST_SUBSET_SIZES))).alias("cut")
    partial_sums = (
        machines.score(points)
        .groupBy("machine", "smallest_cut")
        .agg(*build_error_aggregates())
    )
    sums = add_error_sums(
        partial_sums.select("*", subset_size).where("smallest_cut <= cut"), keys
    )
    machine_subsets = machines.catalogue.select("machine", subset_size)
    return machine_subsets.join(compute_error_rates(sums, keys), keys, "left").fillna(
        {"n": 0}
    )


def kernel_svm_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved machine's soft-margin training objective with default regularization."""
    points = read_training(spark, data_dir).spread().labeled()
    return KernelMachines.load(spark, data_dir).objective(points, SvmRun().reg)


def single_precision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each saved machine's test scores change with single-precision inputs."""
    points = read_holdout(spark, data_dir).spread().finite()
    return KernelMachines.load(spark, data_dir).single_precision_report(points)


def dense_kernel_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with an RBF machine that weights each of the n training rows by y/n.

    The machine is first compressed in linear time, keeping scores within 0.001 of the original.
    """
    training, holdout = read_training_and_holdout(spark, data_dir)
    kernel = Kernel("RBF", sigma=1.0)
    prototypes = build_thinned_mean_machine(
        training.labeled(ID), kernel, DENSE_SCORE_TOLERANCE
    )
    machine = KernelMachines.of(
        {"dense": kernel}, prototypes.withColumn("machine", lit("dense"))
    )
    return machine.score(holdout.spread().finite(ID)).drop("machine")
