"""Readers for the labeled tables in a data directory, and settings shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from hingeline.functions.hashing import assign_fold
from hingeline.learning.linear import Penalty
from hingeline.operators.distribution import spread
from hingeline.operators.features import (
    ID,
    get_feature_columns,
    to_feature_points,
    build_feature_vector,
    to_labeled_points,
    filter_invalid_rows,
)
from hingeline.scoring.forest import ForestSize
from hingeline.sources.csv import CsvFormat
from hingeline.sources.tables import read_table
from hingeline.sources.workspace import quarantine_rows

TRAIN_TABLE = "crime_train"
TEST_TABLE = "crime_test"

# Feature columns, in the order used by the tables, the CSV files and the saved models.
FEATURES = (
    "f_hour_sin",
    "f_hour_cos",
    "f_weekend",
    "f_routes",
    "f_underground",
    "f_east",
    "f_north",
    "f_entries",
    "f_exits",
    "f_temp",
    "f_rain",
    "f_humidity",
    "f_delay",
    "f_patrols",
    "f_recent",
    "f_fare",
)
CSV_FORMAT = CsvFormat((ID, *FEATURES, "Crime"))

# Default hyperparameters for each model family, used when it is not tuned.
LOGISTIC_PENALTY = Penalty(reg=0.1, mix=0.1)
SVM_PENALTY = Penalty(reg=0.01)
FOREST_SIZE = ForestSize(trees=80, depth=2)

# The sizes of the nested test sets.
TEST_SUBSET_SIZES = (10_000, 50_000, 100_000, 200_000)


@dataclass(frozen=True)
class Observations:
    """A table of labeled observations, with the views used as query inputs."""

    table: DataFrame
    features: list[str]

    @property
    def width(self) -> int:
        return len(self.features)

    def spread(self) -> Observations:
        """Distribute the rows across all cores for expensive per-row work."""
        return Observations(spread(self.table), self.features)

    def labeled(self, *keep_cols: Column | str) -> DataFrame:
        """Return ``(*keep_cols, x, y)`` for rows with finite features and a known label."""
        return to_labeled_points(self.table, keep_cols, self.features)

    def in_folds(self) -> DataFrame:
        """Return ``(row_id, fold, x, y)`` for rows with finite features and a known label."""
        return self.labeled(ID, assign_fold(ID).alias("fold"))

    def finite(self, *keep_cols: Column | str) -> DataFrame:
        """Return ``(*keep_cols, x)`` for rows with finite features, regardless of label."""
        return to_feature_points(self.table, keep_cols, self.features)

    def every_row(self) -> DataFrame:
        """Return ``(row_id, x)`` for all rows, with a null ``x`` if any feature is invalid."""
        return self.table.select(ID, build_feature_vector(self.table, self.features))

    def set_unusable_aside(self) -> int:
        """Quarantine rows that are invalid for training, then log and return their count."""
        return quarantine_rows(filter_invalid_rows(self.table, self.features), "rows")


def read_training(spark: SparkSession, data_dir: str) -> Observations:
    """Read the training table."""
    table = read_table(spark, data_dir, TRAIN_TABLE)
    return Observations(table, get_feature_columns(table))


def read_holdout(spark: SparkSession, data_dir: str) -> Observations:
    """Read the test table."""
    table = read_table(spark, data_dir, TEST_TABLE)
    return Observations(table, get_feature_columns(table))


def read_training_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[Observations, Observations]:
    """Read the training and test tables, using the training table's feature columns for both."""
    training = read_training(spark, data_dir)
    return training, Observations(
        read_table(spark, data_dir, TEST_TABLE), training.features
    )
