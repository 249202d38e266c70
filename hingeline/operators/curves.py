"""Exact ROC and precision-recall curves per key, computed from ``(score, y)`` rows.

Tied scores are aggregated before sorting and running totals are computed per range partition, so
hot keys and heavily tied scores do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    lit,
    when,
)

from hingeline.operators.ordering import (
    ROWS_PER_RANGE,
    add_window_running_totals,
    add_running_totals,
    top_per_group,
)
from hingeline.session import use_small_shuffle_partitions

_COUNT_COLUMNS = ("point", "positives", "negatives")
_CURVE_COLUMN_RENAMES = {
    "point_so_far": "point_no",
    "point_total": "n_points",
    "positives_so_far": "tp",
    "negatives_so_far": "fp",
    "positives_total": "n_positive",
    "negatives_total": "n_negative",
}


def compute_threshold_counts(
    scores: DataFrame, keys: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Build the *curve* used by the other functions, with one row per key and distinct score.

    ``positives`` and ``negatives`` count the rows at the ``threshold``, ``tp`` and ``fp`` count
    those at or above it, and ``n_positive`` and ``n_negative`` are the totals for the key.
    ``point_no`` runs from 1 at the highest score to ``n_points``.
    """
    # Adding zero normalises -0.0 to 0.0.
    counts = scores.groupBy(*keys, (col("score") + 0.0).alias("threshold")).agg(
        lit(1).alias("point"),
        count_if(col("y") > 0).alias("positives"),
        count_if(col("y") <= 0).alias("negatives"),
    )
    with use_small_shuffle_partitions(scores.sparkSession):
        totals = add_running_totals(
            counts,
            keys,
            "threshold",
            _COUNT_COLUMNS,
            descending=True,
            rows_per_range=rows_per_range,
        )
    return totals.withColumnsRenamed(_CURVE_COLUMN_RENAMES).drop("point")


def build_curve_from_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a curve from bounded-size histograms of ``(*keys, threshold, positives, negatives)``."""
    points = bins.withColumn("point", lit(1))
    totals = add_window_running_totals(points, keys, desc("threshold"), _COUNT_COLUMNS)
    return totals.withColumnsRenamed(_CURVE_COLUMN_RENAMES).drop("point")


def compute_curve_rates(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute recall (``tpr``), false-positive rate (``fpr``) and precision (``ppv``) per point."""
    return curve.selectExpr(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, n_positive) AS tpr",
        "try_divide(fp, n_negative) AS fpr",
        "tp / (tp + fp) AS ppv",
    )


def compute_auc_from_curve(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, n_positive, n_negative, n_points, roc_area, pr_area)`` by the trapezoid rule.

    ROC AUC is the probability that a positive scores higher than a negative, counting ties as half.
    The precision-recall curve starts at recall 0 with the precision of its first point; its area
    is not the same as average precision.
    """
    precision = expr("tp / (tp + fp)")
    previous_precision = expr(
        "try_divide(tp - positives, tp - positives + fp - negatives)"
    )
    mean_precision = (precision + coalesce(previous_precision, precision)) / 2
    totals = curve.groupBy(*keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        count("*").alias("n_points"),
        F.sum(expr("negatives * (tp - positives / 2)")).alias("ordered_pairs"),
        F.sum(col("positives") * mean_precision).alias("precision_sum"),
    )
    return totals.select(
        *keys,
        "n_positive",
        "n_negative",
        "n_points",
        compute_roc_auc_from_pairs(col("ordered_pairs")).alias("roc_area"),
        _handle_single_class(col("precision_sum") / col("n_positive")).alias("pr_area"),
    )


def compute_auc_from_scores(
    scores: DataFrame, keys: Sequence[str], max_bins: int | None = None
) -> DataFrame:
    """Compute ROC AUC and PR AUC per key, either exactly or from at most ``max_bins`` score bins."""
    curve = compute_threshold_counts(scores, keys)
    return compute_auc_from_curve(
        curve if max_bins is None else downsample_curve(curve, keys, max_bins), keys
    )


def downsample_curve(curve: DataFrame, keys: Sequence[str], max_bins: int) -> DataFrame:
    """Merge adjacent points into at most ``max_bins`` points per key, all on the original curve.

    Bins have equal length along the ROC curve, where both classes have equal weight, which
    preserves resolution for a minority class. Points are binned by their midpoint, so a large group
    of tied scores gets its own bin.
    """
    if max_bins < 1:
        raise ValueError(f"max_bins must be positive, got {max_bins}")
    midpoint = expr(
        "((tp - positives / 2) / greatest(n_positive, 1)"
        " + (fp - negatives / 2) / greatest(n_negative, 1)) / 2"
    )
    return curve.groupBy(*keys, floor(midpoint * max_bins).alias("bin_no")).agg(
        F.min("threshold").alias("threshold"),
        *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        *(
            F.max(name).alias(name)
            for name in ("point_no", "tp", "fp", "n_positive", "n_negative")
        ),
    )


def find_best_f1_threshold(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the point with the highest F1 score per key, breaking ties by highest threshold."""
    candidates = curve.selectExpr(
        *keys,
        "threshold",
        "tp",
        "fp",
        "n_positive - tp AS fn",
        "2 * tp / (tp + fp + n_positive) AS f1",
    )
    return top_per_group(candidates, keys, [desc("f1"), desc("threshold")], 1).drop(
        "place"
    )


def compute_roc_auc_from_pairs(concordant_pairs: Column) -> Column:
    """Compute ROC AUC from the concordant pair count, ``n_positive`` and ``n_negative``."""
    return _handle_single_class(
        concordant_pairs / expr("double(n_positive) * n_negative")
    )


def _handle_single_class(auc: Column) -> Column:
    """Set the AUC to 0 if there are no positives, or else to 1 if no negatives, as MLlib does."""
    return (
        when(col("n_positive") == 0, 0.0)
        .when(col("n_negative") == 0, 1.0)
        .otherwise(auc)
    )
