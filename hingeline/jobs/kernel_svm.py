"""Train and evaluate a kernel SVM, without feature scaling or hyperparameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hingeline.jobs.inputs import InputOptions, read_datasets
from hingeline.jobs.scoring import save_feature_names
from hingeline.learning.kernel_svm import SvmRun, train_on_samples
from hingeline.operators.features import LABEL
from hingeline.operators.metrics import build_error_report
from hingeline.operators.sampling import (
    DrawSchedule,
    sample_rows_with_replacement,
    take_first_rows,
)
from hingeline.sources.files import require_path_absent
from hingeline.sources.workspace import cached

TEST_ROWS = 10_000
PARQUET_INPUT = InputOptions("parquet", LABEL)


def train_and_test_kernel_svm(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str | None = None,
    run: SvmRun = SvmRun(),
    schedule: DrawSchedule = DrawSchedule(),
    test_rows: int | None = TEST_ROWS,
    options: InputOptions = PARQUET_INPUT,
) -> DataFrame:
    """Train on all valid training rows and score the first ``test_rows`` valid test rows by id.

    ``test_rows=None`` scores the whole test table. Ids must be unique; tables without ids are
    read in storage order.

    Returns one row: ``(n_train, n_prototypes, n_scored, mean_residual, sum_residual, mse,
    zero_one_loss)``.
    """
    if model_path is not None:
        require_path_absent(spark, model_path)
    datasets = read_datasets(spark, train_path, test_path, options)
    with cached(sample_rows_with_replacement(datasets.train, schedule)) as samples_df:
        model = train_on_samples(samples_df, {"svm": run}, schedule)
        n_train = samples_df.first().population_size
    if model_path is not None:
        model.save(model_path)
        save_feature_names(spark, model_path, datasets.features)
    test_df = (
        datasets.test
        if test_rows is None
        else take_first_rows(datasets.test, test_rows)
    )
    return build_error_report(model.score(test_df.select("x", "y"))).select(
        lit(n_train).cast("long").alias("n_train"),
        lit(model.prototypes.count()).cast("long").alias("n_prototypes"),
        col("n").alias("n_scored"),
        "mean_residual",
        "sum_residual",
        "mse",
        "zero_one_loss",
    )
