"""Test kernel SVM training against a row-by-row reference implementation of the update rule."""

import numpy as np
import pytest

from hingeline.functions.kernels import Kernel, laplacian_kernel
from hingeline.learning.basis_svm import fit_basis_svm
from hingeline.learning.kernel_svm import SvmRun, train_kernel_svms, train_on_samples
from hingeline.operators.metrics import build_error_report
from hingeline.operators.sampling import DrawSchedule, sample_rows_with_replacement
from hingeline.plans import kernel_training
from hingeline.sources.commits import CommitLog
from tests.brute_force import (
    Points,
    deviations,
    fit_kernel_svm,
    make_synthetic_points,
    rbf,
    read_points,
    roc_area,
)


def assert_weights(actual_df, points, weights):
    expected = dict(zip(points.ids[weights != 0].tolist(), weights[weights != 0]))
    assert dict(actual_df.collect()) == pytest.approx(expected, rel=1e-9)


def compute_kernel_scores(kernel, x, points, weights):
    return (kernel(x, points.x[weights != 0]) * weights[weights != 0]).sum(axis=1)


def test_training_matches_hand_computed_example(spark):
    # Step 6 has a margin of exactly 1 and does not update; step 7 does, but too late to affect the weights.
    x = np.array([[1.0, 0.0], [0.0, 1.0], [2.0, 1.0], [1.0, 2.0]])
    points = Points(np.arange(4), x, np.array([1.0, -1.0, 1.0, -1.0]))
    samples_df = points.where([0, 1, 2, 0, 2, 0, 3]).frame(
        spark, step=np.arange(1, 8, dtype=np.int32), slot=[0] * 7, population=[0] * 7
    )
    models = train_on_samples(
        samples_df, {"svm": SvmRun(Kernel("linear"), 0.5)}, DrawSchedule(7)
    )
    weights = np.array([223 / 490, -153 / 490, 319 / 1470, 0])
    assert_weights(models.prototypes.select("proto_id", "weight"), points, weights)
    report = build_error_report(models.score(points.frame(spark))).first()
    assert tuple(report) == pytest.approx(
        (4, 0.793878, 3.175510, 1.045686, 0.25), abs=1e-6
    )


def test_multi_task_batch_with_custom_kernel_matches_reference(spark):
    points = make_synthetic_points(200)
    kernel = laplacian_kernel(3.0)
    schedule = DrawSchedule(4, 50)
    samples_df = sample_rows_with_replacement(points.frame(spark), schedule)
    models = train_on_samples(
        samples_df, {"svm": SvmRun(kernel, 0.01)}, schedule, draws_per_task=16
    )
    weights, _ = fit_kernel_svm(points, kernel.matrix, 0.01, 4, 50)
    assert_weights(models.prototypes.select("proto_id", "weight"), points, weights)


def test_training_resumes_from_last_checkpoint(spark, tmp_path):
    points = make_synthetic_points(200)
    path = str(tmp_path)
    df = points.frame(spark)
    runs = {"svm": SvmRun(Kernel("RBF", 2.0), 0.01)}
    train_kernel_svms(df, runs, DrawSchedule(7, 8), path, steps_per_save=5)
    checkpoints = CommitLog(spark, path).folders()
    resumed = train_kernel_svms(df, runs, DrawSchedule(12, 8), path, steps_per_save=5)
    assert list(CommitLog(spark, path).folders().items())[:-1] == list(
        checkpoints.items()
    )
    weights, _ = fit_kernel_svm(points, rbf(2.0), 0.01, 12, 8)
    assert_weights(resumed.prototypes.select("proto_id", "weight"), points, weights)
    with pytest.raises(ValueError, match="other settings"):
        train_kernel_svms(df, {"svm": SvmRun()}, DrawSchedule(12, 8), path)


def test_resuming_with_different_custom_kernel_or_data_raises(spark, tmp_path):
    df = make_synthetic_points(60).frame(spark)
    path = str(tmp_path)
    narrow_runs, wide_runs = (
        {"svm": SvmRun(laplacian_kernel(sigma))} for sigma in (1.0, 50.0)
    )
    train_kernel_svms(df, narrow_runs, DrawSchedule(3, 4), path)
    with pytest.raises(ValueError, match="other settings"):
        train_kernel_svms(df, wide_runs, DrawSchedule(6, 4), path)
    with pytest.raises(ValueError, match="other rows"):
        train_kernel_svms(
            df.withColumn("y", -df.y), narrow_runs, DrawSchedule(6, 4), path
        )


def test_single_step_yields_empty_model_with_zero_scores(spark):
    df = make_synthetic_points(20).frame(spark)
    models = train_kernel_svms(df, {"svm": SvmRun()}, DrawSchedule(steps=1))
    assert models.prototypes.count() == 0
    assert [row.score for row in models.score(df).collect()] == [0.0] * 20


def test_rejects_invalid_hyperparameters_and_empty_input(spark):
    with pytest.raises(ValueError, match="reg"):
        SvmRun(reg=0.0)
    with pytest.raises(ValueError, match="steps"):
        DrawSchedule(steps=0)
    with pytest.raises(ValueError, match="empty"):
        train_kernel_svms(
            make_synthetic_points(5).frame(spark).limit(0), {"svm": SvmRun()}
        )


def test_full_basis_svm_converges_to_dual_bound(spark):
    points, reg = make_synthetic_points(120), 0.01
    signed_gram = rbf(3.0)(points.x, points.x) * np.outer(points.y, points.y)
    duals = np.zeros(120)
    for row in np.tile(np.arange(120), 500):
        duals[row] = np.clip(
            duals[row] + 1 - signed_gram[row] @ duals, 0, 1 / (reg * 120)
        )
    dual_bound = reg * (duals.sum() - duals @ signed_gram @ duals / 2)
    df = points.frame(spark).coalesce(2)
    objective = (
        fit_basis_svm(df, Kernel("RBF", 3.0), reg).objective(df, reg).first().objective
    )
    assert dual_bound <= objective <= dual_bound + 0.001


def test_svm_trained_on_all_rows_has_high_test_auc(spark, medium_data):
    scored = (
        kernel_training.rbf_svm_all_rows(spark, medium_data)
        .orderBy("row_id")
        .toPandas()
    )
    assert scored.row_id.tolist() == read_points(medium_data, "crime_test").ids.tolist()
    assert roc_area(scored.score, scored.y) > 0.8
