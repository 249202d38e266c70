"""Convert flat observation tables into feature vectors for training and scoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from hingeline.functions.losses import is_known_label, signed_label
from hingeline.functions.vectors import quoted

ID = "row_id"
LABEL = "crime"

# Metadata columns that identify an observation and where and when it was recorded or delivered.
CONTEXT_COLUMNS = (
    "station_id",
    "observed_at",
    "delivery_id",
    "obs_id",
    "revision",
    "arrived_at",
    "file",
)


def get_feature_columns(
    df: DataFrame, exclude: Iterable[str] = (ID, LABEL, *CONTEXT_COLUMNS)
) -> list[str]:
    """Return the columns not in ``exclude``, in schema order. Each must be numeric or boolean."""
    excluded = {name.lower() for name in exclude}
    return _validate_features(
        df, [name for name in df.columns if name.lower() not in excluded]
    )


def split_features_and_label(
    df: DataFrame, label_col: str | None = None, id_col: str = ID
) -> DataFrame:
    """Select the id, the features as doubles, and ``label`` (by default the last column)."""
    label_col = label_col or df.columns[-1]
    features = get_feature_columns(df, (id_col, label_col, *CONTEXT_COLUMNS))
    cast_exprs = [f"double({name}) AS {name}" for name in map(quoted, features)]
    return df.selectExpr(
        quoted(id_col), *cast_exprs, f"double({quoted(label_col)}) AS label"
    )


def has_finite_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Return a predicate: true if no feature is null, NaN or infinite, otherwise false or null."""
    checks = [
        (
            f"abs({quoted(name)}) < double('inf')"
            if isinstance(df.schema[name].dataType, FloatType | DoubleType)
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in features
    ]
    return expr(" AND ".join(checks))


def build_feature_vector(
    df: DataFrame, features: Sequence[str] | None = None
) -> Column:
    """Build the ``array<double>`` column ``x``; null if any feature is null, NaN or infinite."""
    features = _resolve_features(df, features)
    return when(has_finite_features(df, features), _to_double_array(features)).alias(
        "x"
    )


def to_feature_points(
    df: DataFrame,
    keep: Sequence[Column | str] = (ID,),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``(*keep, x)`` for the rows whose features are all finite, regardless of label."""
    features = _resolve_features(df, features)
    return df.where(has_finite_features(df, features)).select(
        *keep, _to_double_array(features).alias("x")
    )


def to_labeled_points(
    df: DataFrame,
    keep: Sequence[Column | str] = (ID,),
    features: Sequence[str] | None = None,
    label_col: str = LABEL,
) -> DataFrame:
    """Return ``(*keep, x, y)`` for the rows that pass :func:`filter_valid_rows`."""
    features = _resolve_features(df, features)
    return filter_valid_rows(df, features, label_col).select(
        *keep,
        _to_double_array(features).alias("x"),
        signed_label(col(label_col)).alias("y"),
    )


def filter_valid_rows(
    df: DataFrame, features: Sequence[str] | None = None, label_col: str = LABEL
) -> DataFrame:
    """Return the rows that are valid for training: finite features and a known label."""
    features_valid = has_finite_features(df, _resolve_features(df, features))
    return df.where(features_valid & is_known_label(col(label_col)))


def filter_invalid_rows(
    df: DataFrame, features: Sequence[str] | None = None, label_col: str = LABEL
) -> DataFrame:
    """Return invalid rows with a ``reason``: ``bad_feature`` (takes priority) or ``bad_label``."""
    features_valid = coalesce(
        has_finite_features(df, _resolve_features(df, features)), lit(False)
    )
    label_valid = coalesce(is_known_label(col(label_col)), lit(False))
    reason = when(features_valid, "bad_label").otherwise("bad_feature")
    return df.where(~(features_valid & label_valid)).withColumn("reason", reason)


def _resolve_features(df: DataFrame, features: Sequence[str] | None) -> list[str]:
    return (
        get_feature_columns(df)
        if features is None
        else _validate_features(df, features)
    )


def _validate_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    if not features:
        raise ValueError("the table has no feature columns")
    missing = [name for name in features if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks the feature columns {missing}")
    invalid_types = {
        name: df.schema[name].dataType.simpleString()
        for name in features
        if not isinstance(df.schema[name].dataType, NumericType | BooleanType)
    }
    if invalid_types:
        raise TypeError(
            f"feature columns must be numeric or boolean, got {invalid_types}"
        )
    return list(features)


def _to_double_array(features: Sequence[str]) -> Column:
    return expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in features) + ")"
    )
