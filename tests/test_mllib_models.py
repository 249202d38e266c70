"""Test the standard MLlib models and the kernel SVM pipeline stage."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from hingeline.learning.estimator import KernelSVM, KernelSVMModel
from hingeline.plans import mllib
from hingeline.sources.tables import read_table, table_path
from tests.brute_force import (
    deviations,
    fit_logistic,
    fit_svm,
    make_synthetic_points,
    pr_area,
    rbf,
    read_points,
    roc_area,
)


def test_classifiers_match_reference_models_in_session_with_observation(
    spark, small_data
):
    spark.range(1).observe(Observation(), count("*")).collect()
    train = read_points(small_data, "crime_train")
    test = read_points(small_data, "crime_test")
    reference_models = {
        mllib.logistic_regression: (fit_logistic(train, 0.1, 0.1), 1e-4),
        mllib.linear_svm: (fit_svm(train, 0.01)[0], 2e-3),
    }
    for query, (model, tolerance) in reference_models.items():
        scores = model.scores(test.x)
        expected = {
            "roc_area": roc_area(scores, test.y),
            "pr_area": pr_area(scores, test.y),
        }
        assert dict(query(spark, small_data).collect()) == pytest.approx(
            expected, abs=tolerance
        )


def test_random_forest_is_independent_of_file_layout(spark, small_data, tmp_path):
    for name in ("crime_train", "crime_test"):
        read_table(spark, small_data, name).repartition(7).write.parquet(
            table_path(tmp_path, name)
        )
    metrics = dict(mllib.random_forest(spark, small_data).collect())
    assert metrics["roc_area"] > 0.7 and metrics["pr_area"] > 0.35
    assert dict(mllib.random_forest(spark, tmp_path).collect()) == pytest.approx(
        metrics, abs=1e-12
    )


def test_scaled_kernel_svm_meets_minimum_holdout_auc(spark, small_data):
    test = read_points(small_data, "crime_test")
    scores = mllib.batch_predict(spark, small_data).toPandas().set_index("row_id").score
    assert roc_area(scores[test.ids], test.y) > 0.7


@pytest.mark.parametrize(
    ("features", "label", "message"),
    [
        ("x", "if(row_id = last, 2, y)", "labels must be"),
        ("if(row_id = last, array(double('nan')), x)", "y", "must be finite"),
    ],
)
def test_estimator_rejects_invalid_row_even_if_not_sampled(
    spark, features, label, message
):
    points = make_synthetic_points(400)
    df = points.frame(spark, last=[points.ids[-1]] * 400)
    with pytest.raises(Exception, match=message):
        KernelSVM(steps=1).fit(
            df.selectExpr("row_id", f"{features} features", f"{label} label")
        )


def test_unknown_kernel_and_unfitted_model_raise_errors(spark):
    df = make_synthetic_points(5).frame(spark).toDF("row_id", "features", "label")
    with pytest.raises(ValueError, match="unknown kernel"):
        KernelSVM(kernel="rbf").fit(df)
    with pytest.raises(RuntimeError, match="not been fitted"):
        KernelSVMModel().transform(df)
