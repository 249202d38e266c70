"""Training, evaluation and hyperparameter tuning queries for kernel SVMs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from hingeline.functions.kernels import KERNEL_NAMES, Kernel
from hingeline.functions.losses import predicted_class
from hingeline.jobs.kernel_svm import train_and_test_kernel_svm
from hingeline.learning.basis_svm import fit_basis_svm
from hingeline.learning.kernel_svm import (
    SvmRun,
    evaluate_by_step_count,
    train_kernel_svms,
)
from hingeline.learning.tuning import search_kernel_svm
from hingeline.operators.curves import compute_auc_from_scores
from hingeline.operators.features import ID
from hingeline.operators.metrics import build_error_report
from hingeline.operators.sampling import DrawSchedule
from hingeline.operators.scaling import Scaler
from hingeline.plans.inputs import (
    TEST_TABLE,
    TRAIN_TABLE,
    read_training_and_holdout,
    read_training,
)
from hingeline.scoring.kernel_machines import KernelMachines
from hingeline.sources.tables import create_local_dataframe, table_path
from hingeline.sources.workspace import materialize, new_scratch_path

ONE_RUN_PER_KERNEL = {name: SvmRun(Kernel(name)) for name in KERNEL_NAMES}
MINIBATCHES = DrawSchedule(steps=100, batch_size=64)


def kernel_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default kernel SVM residuals and error rate on the first 10,000 valid test rows."""
    train_path = table_path(data_dir, TRAIN_TABLE)
    test_path = table_path(data_dir, TEST_TABLE)
    return train_and_test_kernel_svm(spark, train_path, test_path)


def kernel_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one SVM per kernel for 100 single-sample steps and return the prototype weights."""
    models = train_kernel_svms(
        read_training(spark, data_dir).labeled(ID), ONE_RUN_PER_KERNEL
    )
    return models.prototypes.selectExpr(
        "machine AS kernel", "proto_id AS row_id", "weight"
    )


def kernel_svm_minibatch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an RBF SVM on mini-batches of 64 with checkpointing, save it and return its weights."""
    output_dir = new_scratch_path(spark, "minibatch-svm")
    train_kernel_svms(
        read_training(spark, data_dir).labeled(ID),
        {"svm": SvmRun(Kernel("RBF"), reg=0.001)},
        MINIBATCHES,
        state_path=f"{output_dir}/state",
        steps_per_save=25,
    ).save(f"{output_dir}/model")
    loaded_model = KernelMachines.load(spark, f"{output_dir}/model")
    return loaded_model.prototypes.selectExpr(
        "proto_id AS row_id", "weight", "n_updates"
    )


def kernel_svm_kernel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size, test error rate and ROC AUC across kernels, using scaled features."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    scaler = Scaler.fit(training.labeled(), training.width)
    train_df = scaler.transform(training.labeled(ID))
    test_df = scaler.transform(holdout.spread().labeled())
    models = train_kernel_svms(train_df, ONE_RUN_PER_KERNEL, MINIBATCHES)
    scored_df = materialize(models.score(test_df), "kernel-scores")
    model_sizes_df = models.prototypes.groupBy("machine").agg(
        count("*").alias("n_prototypes")
    )
    return (
        models.catalogue.join(model_sizes_df, "machine", "left")
        .join(build_error_report(scored_df, ["machine"]), "machine", "left")
        .join(compute_auc_from_scores(scored_df, ["machine"]), "machine", "left")
        .selectExpr(
            "kernel", "n_prototypes", "n AS n_test", "zero_one_loss", "roc_area"
        )
        .fillna(0, ["n_prototypes", "n_test", "roc_area"])
    )


def kernel_svm_step_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default kernel SVM's test ROC AUC at 25 to 6,400 steps to show convergence."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    train_df = training.labeled(ID)
    test_df = holdout.spread().labeled()
    return evaluate_by_step_count(
        train_df, test_df, SvmRun(), 1, (25, 100, 400, 1600, 6400)
    )


def kernel_svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RBF SVM's cross-validated ROC AUC on a 3x3 bandwidth and regularization grid."""
    param_grid = list(product((1.0, 2.0, 4.0), (0.0001, 0.001, 0.1)))
    search_result = search_kernel_svm(
        read_training(spark, data_dir).spread().in_folds(),
        [SvmRun(Kernel("RBF", sigma), reg) for sigma, reg in param_grid],
        DrawSchedule(steps=10, batch_size=64),
    )
    schema = "grid_no int, sigma double, reg double, cv_roc double, is_best boolean"
    return create_local_dataframe(spark, search_result.rows(param_grid), schema)


def rbf_svm_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF SVM (sigma=4) on all scaled training rows and score the test rows."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    scaler = Scaler.fit(training.labeled(), training.width)
    train_df = scaler.transform(training.spread().labeled(ID))
    model = fit_basis_svm(train_df, Kernel("RBF", sigma=4.0), reg=0.001)
    scored_df = model.score(scaler.transform(holdout.labeled(ID)))
    return scored_df.select(
        ID, "y", "score", predicted_class(col("score")).alias("prediction")
    )
