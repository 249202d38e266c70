"""Data quality reports for observation tables and raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    split,
    when,
)

from hingeline.functions.losses import is_known_label
from hingeline.functions.vectors import is_finite, literal_at, quoted
from hingeline.operators.distribution import broadcast_or_materialize
from hingeline.operators.features import LABEL, get_feature_columns
from hingeline.operators.scaling import moments_of, sample_std
from hingeline.sources.csv import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    SHORT_NUMBER_PATTERN,
    CsvFormat,
    matches,
)
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import materialize

# From narrowest to widest: each type can hold every value of the ones before it.
CSV_TYPES = ("int", "bigint", "double", "string")

MAX_BROADCAST_HEADERS = 50_000


def build_column_report(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Profile each feature and the label with null, invalid and valid counts and summary stats.

    Columns are validated independently. NaN or infinite features and unknown labels are invalid.
    """
    names = [*get_feature_columns(df.drop(label_col)), label_col]
    doubles = expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in names) + ")"
    )
    value = col("value")
    is_label = col("position") == len(names) - 1
    is_valid = when(is_label, is_known_label(value)).otherwise(is_finite(value))
    column_stats = (
        df.select(posexplode(doubles).alias("position", "value"))
        .withColumn("valid", when(is_valid, value))
        .groupBy("position")
        .agg(
            (count("*") - count("value")).alias("n_null"),
            (count("value") - count("valid")).alias("n_invalid"),
            *moments_of("valid"),
        )
    )
    columns = create_local_dataframe(
        df.sparkSession, enumerate(names), "position int, column_name string"
    )
    return (
        columns.join(column_stats, "position", "left")
        .select(
            "column_name",
            "n_null",
            "n_invalid",
            col("n").alias("n_valid"),
            col("low").alias("min_value"),
            col("high").alias("max_value"),
            "mean",
            when(col("n") > 1, sample_std()).alias("std"),
            (col("low") == col("high")).alias("is_constant"),
        )
        .fillna({"n_null": 0, "n_invalid": 0, "n_valid": 0, "is_constant": False})
    )


def build_line_report(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Count lines ``(file_id, dataset, line_no, line_text)`` by file and status.

    A line is a header if it equals line 1 of its own file.
    """
    status = csv_format.status("line_text", header=col("header"))
    return (
        lines.drop("dataset")
        .join(_get_file_headers(lines), "file_id")
        .groupBy("file_id", status.alias("status"), "dataset")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column, both per file and per dataset.

    Uses all data lines with the same field count as their file's header. A column with no values
    gets a null type, and a ``string`` column cannot be used as a feature.
    """
    headers = _get_file_headers(lines)
    fields = split("line_text", ",")
    field = col("field")
    file_stats = (
        lines.join(headers, "file_id")
        .where((col("line_text") != col("header")) & (size(fields) == col("n_columns")))
        .select("file_id", posexplode(fields).alias("position", "field"))
        .groupBy("file_id", "position")
        .agg(
            count_if(field == "").alias("n_empty"),
            count_if(field != "").alias("n_values"),
            F.max(when(field != "", _infer_type_rank(field))).alias("rank"),
        )
    )
    columns = headers.select(
        "file_id",
        "dataset",
        posexplode(split("header", ",")).alias("position", "column_name"),
    )
    file_types = materialize(
        columns.join(file_stats, ["file_id", "position"], "left"), "column-types"
    )
    dataset_types = file_types.groupBy("dataset", "column_name").agg(
        F.max("rank").alias("dataset_rank")
    )
    return file_types.join(dataset_types, ["dataset", "column_name"]).select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        "dataset",
        "column_name",
        coalesce("n_empty", lit(0)).alias("n_empty"),
        coalesce("n_values", lit(0)).alias("n_values"),
        literal_at(CSV_TYPES, "rank").alias("file_type"),
        literal_at(CSV_TYPES, "dataset_rank").alias("dataset_type"),
    )


def _get_file_headers(lines: DataFrame) -> DataFrame:
    headers = lines.where(col("line_no") == 1).select(
        "file_id",
        "dataset",
        col("line_text").alias("header"),
        size(split("line_text", ",")).alias("n_columns"),
    )
    return broadcast_or_materialize(headers, MAX_BROADCAST_HEADERS)


def _infer_type_rank(field: Column) -> Column:
    """Return the index in ``CSV_TYPES`` of the narrowest type that fits a non-empty field."""
    as_long = field.try_cast("long")
    is_number = matches(field, SHORT_NUMBER_PATTERN) | (
        matches(field, NUMBER_PATTERN) & is_finite(field.try_cast("double"))
    )
    integer_rank = when(as_long.between(-(2**31), 2**31 - 1), 0).otherwise(1)
    return (
        when(matches(field, INTEGER_PATTERN) & as_long.isNotNull(), integer_rank)
        .when(is_number, 2)
        .otherwise(3)
    )
