"""Error metrics for scored rows ``(score, y)``. Each is one aggregation, combined map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, least, lit

from hingeline.functions.losses import (
    is_known_label,
    log_loss,
    sigmoid,
    signed_label,
    zero_one_error,
)
from hingeline.functions.vectors import is_finite
from hingeline.operators.features import LABEL
from hingeline.sources.workspace import materialize

ERROR_SUM_COLUMNS = ("n", "sum_residual", "sum_sq_residual", "n_errors")


def get_labeled_scores(score_log: DataFrame, *keep: str) -> DataFrame:
    """Return ``(scorer, *keep, score, y)`` for rows with a finite score and a known label.

    Deduplicates by case and scorer; rows that share both are exact duplicates. On a stream, state
    is kept for every case, so a duplicate is dropped no matter how late it arrives.
    """
    case_id = col("case_id").alias("_case")
    y = signed_label(col(LABEL)).alias("y")
    valid_scores = score_log.where(is_finite("score") & is_known_label(col(LABEL)))
    labeled_scores = valid_scores.select(case_id, "scorer", *keep, "score", y)
    return labeled_scores.dropDuplicates(["_case", "scorer"]).drop("_case")


def build_error_aggregates() -> list[Column]:
    """Build the ``ERROR_SUM_COLUMNS`` aggregates, which are additive across groups or batches."""
    residual = col("score") - col("y")
    aggregates = (
        count("*"),
        F.sum(residual),
        F.sum(residual * residual),
        F.sum(zero_one_error(col("y") * col("score"))),
    )
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, ERROR_SUM_COLUMNS)
    ]


def add_error_sums(error_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the partial results of :func:`build_error_aggregates` by key."""
    return error_sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ERROR_SUM_COLUMNS)
    )


def compute_error_rates(error_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics from the results of :func:`build_error_aggregates`.

    Returns ``(*keys, n, mean_residual, sum_residual, mse, zero_one_loss)``.
    """
    return error_sums.selectExpr(
        *keys,
        "n",
        "try_divide(sum_residual, n) AS mean_residual",
        "sum_residual",
        "try_divide(sum_sq_residual, n) AS mse",
        "try_divide(n_errors, n) AS zero_one_loss",
    )


def build_error_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report the residuals ``score - y`` (mean, sum and mean square) and the error rate per key."""
    return compute_error_rates(
        scored.groupBy(*keys).agg(*build_error_aggregates()), keys
    )


def build_confusion_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report the error rate, zero-score count and confusion matrix for predicting ``score > 0``."""
    predicted_positive = col("score") > 0
    actual_positive = col("y") > 0
    return scored.groupBy(*keys).agg(
        count("*").alias("n"),
        avg(zero_one_error(col("y") * col("score"))).alias("zero_one_loss"),
        count_if(col("score") == 0).alias("n_zero"),
        count_if(predicted_positive & actual_positive).alias("tp"),
        count_if(predicted_positive & ~actual_positive).alias("fp"),
        count_if(~predicted_positive & ~actual_positive).alias("tn"),
        count_if(~predicted_positive & actual_positive).alias("fn"),
    )


def filter_margin_violations(scored: DataFrame) -> DataFrame:
    """Add a ``margin`` column and return the rows where it is strictly below 1."""
    return scored.withColumn("margin", col("y") * col("score")).where(col("margin") < 1)


def build_calibration_report(
    scored: DataFrame, keys: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width bins of logistic probability."""
    probability = sigmoid(col("score"))
    bin_no = least(floor(probability * n_bins), lit(n_bins - 1)).cast("int")
    return scored.groupBy(*keys, bin_no.alias("bin_no")).agg(
        count("*").alias("n"),
        avg(probability).alias("mean_probability"),
        avg((col("y") > 0).cast("double")).alias("positive_rate"),
        avg(log_loss(col("y") * col("score"))).alias("log_loss"),
    )


def compute_scorer_agreement(score_log: DataFrame) -> DataFrame:
    """Compare each pair of scorers on the cases where both produced a finite score.

    The log is deduplicated first, so a case has at most one row per scorer, and the work per case
    depends on the number of scorers rather than on the size of the log.
    """
    finite_scores = score_log.where(is_finite("score")).select(
        "case_id", "scorer", "score"
    )
    scores = materialize(
        finite_scores.dropDuplicates(["case_id", "scorer"]), "distinct-scores"
    )
    scorer_counts = scores.groupBy("scorer").count()
    a, b = (scores.toDF("case_id", f"scorer_{side}", f"score_{side}") for side in "ab")
    abs_diff = F.abs(col("score_a") - col("score_b"))
    pair_stats = (
        a.join(b.hint("merge"), "case_id")
        .where(col("scorer_a") < col("scorer_b"))
        .groupBy("scorer_a", "scorer_b")
        .agg(
            count("*").alias("n_shared"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
            count_if((col("score_a") > 0) != (col("score_b") > 0)).alias("n_flipped"),
        )
    )
    return (
        pair_stats.join(scorer_counts.toDF("scorer_a", "n_a"), "scorer_a")
        .join(scorer_counts.toDF("scorer_b", "n_b"), "scorer_b")
        .selectExpr(
            "scorer_a",
            "scorer_b",
            "n_shared",
            "n_a - n_shared AS n_only_a",
            "n_b - n_shared AS n_only_b",
            "mean_abs_diff",
            "max_abs_diff",
            "n_flipped",
        )
    )
