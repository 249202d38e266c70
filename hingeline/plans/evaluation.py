"""Ranking, classification and agreement metrics for the score log, and drift in live data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from hingeline.functions.vectors import is_finite
from hingeline.learning.calibration import calibrate, fit_isotonic
from hingeline.operators.bootstrap import bootstrap_roc_interval
from hingeline.operators.comparisons import compute_feature_drift, run_delong_tests
from hingeline.operators.curves import (
    find_best_f1_threshold,
    compute_auc_from_scores,
    compute_curve_rates,
    compute_threshold_counts,
)
from hingeline.operators.features import filter_valid_rows
from hingeline.operators.metrics import (
    build_calibration_report,
    build_confusion_report,
    build_error_report,
    get_labeled_scores,
    compute_scorer_agreement,
)
from hingeline.plans.inputs import read_training
from hingeline.scoring.current import get_latest_deliveries
from hingeline.sources.tables import read_table
from hingeline.sources.workspace import materialize

BY_SCORER = ["scorer"]
CLASS_COUNT_COLUMNS = ["n_positive", "n_negative"]


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer."""
    auc = compute_auc_from_scores(_read_labeled_scores(spark, data_dir), BY_SCORER)
    return auc.select("scorer", *CLASS_COUNT_COLUMNS, "roc_area")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall AUC for each scorer."""
    auc = compute_auc_from_scores(_read_labeled_scores(spark, data_dir), BY_SCORER)
    return auc.select("scorer", *CLASS_COUNT_COLUMNS, "pr_area")


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each scorer's ROC and precision-recall AUC using at most 1,000 score bins."""
    auc = compute_auc_from_scores(
        _read_labeled_scores(spark, data_dir), BY_SCORER, max_bins=1000
    )
    n_bins = col("n_points").cast("int").alias("n_bins")
    return auc.select("scorer", *CLASS_COUNT_COLUMNS, n_bins, "roc_area", "pr_area")


def station_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall AUC per scorer and station to show where a model fails."""
    station_log = read_table(spark, data_dir, "score_log").where(
        col("station_id").isNotNull()
    )
    scores = get_labeled_scores(station_log, "station_id")
    return compute_auc_from_scores(scores, ["scorer", "station_id"]).drop("n_points")


def curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each scorer's ROC and precision-recall curves."""
    return compute_curve_rates(_build_scorer_curves(spark, data_dir), BY_SCORER)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes F1 for each scorer."""
    return find_best_f1_threshold(_build_scorer_curves(spark, data_dir), BY_SCORER)


def roc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each scorer's ROC AUC."""
    return bootstrap_roc_interval(_build_scorer_curves(spark, data_dir), BY_SCORER)


def residual_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's mean residual, residual sum and MSE against the signed label."""
    return build_error_report(_read_labeled_scores(spark, data_dir), BY_SCORER).drop(
        "zero_one_loss"
    )


def zero_one_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's error rate and confusion matrix at threshold zero."""
    return build_confusion_report(_read_labeled_scores(spark, data_dir), BY_SCORER)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's margins, converted to probabilities, with observed positive rates."""
    return build_calibration_report(_read_labeled_scores(spark, data_dir), BY_SCORER)


def score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each pair of scorers on their shared cases."""
    return compute_scorer_agreement(read_table(spark, data_dir, "score_log"))


def paired_roc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC of each pair of scorers on their shared cases using DeLong's test."""
    return run_delong_tests(
        get_labeled_scores(read_table(spark, data_dir, "score_log"), "case_id")
    )


def probability_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibrator per scorer, then write each scored case's probability."""
    calibration_maps = materialize(
        fit_isotonic(_read_labeled_scores(spark, data_dir), "scorer"),
        "calibration-maps",
    )
    finite_scores = read_table(spark, data_dir, "score_log").where(is_finite("score"))
    cases = finite_scores.select("case_id", "scorer", "score").dropDuplicates(
        ["case_id", "scorer"]
    )
    return materialize(
        calibrate(cases, calibration_maps, "scorer"), "calibrated-scores"
    )


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift between the live observations and the training table."""
    training = read_training(spark, data_dir)
    latest = get_latest_deliveries(read_table(spark, data_dir, "live_rows"))
    live = latest.dropna(subset="observed_at").withColumn(
        "obs_month", trunc("observed_at", "MM")
    )
    baseline = filter_valid_rows(training.table, training.features)
    return compute_feature_drift(baseline, live, "obs_month", training.features)


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labeled_scores(read_table(spark, data_dir, "score_log"))


def _build_scorer_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_threshold_counts(_read_labeled_scores(spark, data_dir), BY_SCORER)
