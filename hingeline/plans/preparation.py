"""Data preparation queries: validation, vector assembly, scaling, splitting and sampling."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from hingeline.functions.hashing import assign_fold
from hingeline.learning.pipelines import assembler
from hingeline.operators.features import (
    ID,
    LABEL,
    has_finite_features,
    split_features_and_label,
)
from hingeline.operators.sampling import (
    DrawSchedule,
    sample_rows_with_replacement,
    take_nested_subsets,
)
from hingeline.operators.scaling import Scaler, fold_deviations
from hingeline.operators.validation import (
    build_column_report,
    infer_column_types,
    build_line_report,
)
from hingeline.plans.inputs import (
    CSV_FORMAT,
    TEST_SUBSET_SIZES,
    read_training_and_holdout,
    read_holdout,
    read_training,
)
from hingeline.sources.tables import union_train_test, read_table


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw training and test tables, adding a ``dataset`` column."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    return union_train_test(training.table, holdout.table)


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both tables for nulls, invalid values, ranges and constant columns before fitting."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    return union_train_test(
        build_column_report(training.table), build_column_report(holdout.table)
    )


def csv_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV file's lines by validation status, based on the first failed check."""
    return build_line_report(read_table(spark, data_dir, "csv_lines"), CSV_FORMAT)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type per file and across the whole dataset."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))


def feature_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's ID, features cast to double, and last column as ``label``."""
    return split_features_and_label(read_training(spark, data_dir).table)


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble MLlib vectors for training rows with finite features and return them as arrays."""
    training = read_training(spark, data_dir)
    finite_df = training.table.where(
        has_finite_features(training.table, training.features)
    )
    assembled_df = assembler(training.features).transform(finite_df)
    return assembled_df.select(
        ID, vector_to_array("features").cast("array<double>").alias("features")
    )


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid training rows as ``(row_id, x, y)``; quarantine and count invalid rows."""
    training = read_training(spark, data_dir)
    training.set_unusable_aside()
    return training.labeled(ID)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale valid test rows by dividing each feature by its training standard deviation."""
    training, holdout = read_training_and_holdout(spark, data_dir)
    scaled_df = Scaler.fit(training.labeled(), training.width).transform(
        holdout.labeled(ID)
    )
    feature_cols = (
        get("x", index).alias(name) for index, name in enumerate(holdout.features)
    )
    return scaled_df.select(ID, *feature_cols)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a cross-validation fold based only on its ID."""
    return read_training(spark, data_dir).table.select(
        ID, assign_fold(ID).alias("fold")
    )


def fold_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature standard deviations for each fold, excluding its validation rows."""
    training = read_training(spark, data_dir)
    return fold_deviations(training.in_folds(), training.features)


def head_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take nested test subsets in ID order, tagging each row with the smallest that contains it."""
    test_df = read_holdout(spark, data_dir).table.select(ID, "station_id", LABEL)
    return take_nested_subsets(test_df, TEST_SUBSET_SIZES).select(
        ID, "row_no", "smallest_cut", "station_id", LABEL
    )


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 mini-batches of 64 training rows uniformly with replacement."""
    points_df = read_training(spark, data_dir).labeled(ID).select(ID, "y")
    sampled_df = sample_rows_with_replacement(
        points_df, DrawSchedule(steps=100, batch_size=64)
    )
    return sampled_df.drop("population", "population_size")
