"""Queries that fit, save and apply the classifiers as standard MLlib models."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hingeline.learning.estimator import KernelSVM
from hingeline.learning.pipelines import (
    forest_classifier,
    evaluate_holdout_auc,
    logistic_classifier,
    predict,
    scaled_pipeline,
    svm_classifier,
    training_examples,
)
from hingeline.operators.sampling import cached_in_repeatable_order
from hingeline.plans.inputs import (
    Observations,
    read_training_and_holdout,
    read_training,
)
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import materialize, new_scratch_path


def scaled_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression pipeline and return its feature scales and coefficients."""
    return _build_coefficient_table(
        spark, _fit(read_training(spark, data_dir), logistic_classifier())
    )


def fit_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload an assembler, scaler and logistic regression pipeline.

    Score every test row with the reloaded model and return the materialized scores.
    """
    training, holdout = read_training_and_holdout(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    _fit(training, logistic_classifier()).save(model_path)
    return materialize(
        predict(PipelineModel.load(model_path), holdout.spread().table), "scores"
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an assembler, scaler and kernel SVM pipeline and score every test row."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    model = _fit(training, KernelSVM(sigma=4.0, regParam=0.01, steps=100, batchSize=16))
    return predict(model, holdout.spread().table).drop("probability")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test AUC metrics for MLlib logistic regression with default hyperparameters."""
    return _fit_and_evaluate(spark, data_dir, logistic_classifier())


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test AUC metrics for an MLlib linear SVM with default hyperparameters."""
    return _fit_and_evaluate(spark, data_dir, svm_classifier())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test AUC metrics for an MLlib random forest with default hyperparameters."""
    return _fit_and_evaluate(spark, data_dir, forest_classifier())


def _build_coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    assembler, scaler, classifier = model.stages
    coefs = classifier.coefficients.toArray().tolist()
    terms = list(zip(assembler.getInputCols(), scaler.std.tolist(), coefs))
    terms.append(("intercept", None, classifier.intercept))
    return create_local_dataframe(
        spark, terms, "term string, scale double, coef double"
    )


def _fit(training: Observations, classifier: Estimator) -> PipelineModel:
    examples_df = training_examples(training.table, training.features)
    with cached_in_repeatable_order(examples_df) as ordered_df:
        return scaled_pipeline(training.features, classifier).fit(ordered_df)


def _fit_and_evaluate(
    spark: SparkSession, data_dir: str, classifier: Estimator
) -> DataFrame:
    training, holdout = read_training_and_holdout(spark, data_dir)
    return evaluate_holdout_auc(_fit(training, classifier), holdout.spread().table)
