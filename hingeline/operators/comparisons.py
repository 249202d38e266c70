"""Exact rank statistics for comparing two scorers or two distributions.

Tied values are aggregated first and running totals are computed per range partition, so hot keys
and heavy ties do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, var_samp, when

from hingeline.functions.vectors import is_finite, quoted
from hingeline.operators.curves import (
    compute_roc_auc_from_pairs,
    compute_threshold_counts,
)
from hingeline.operators.ordering import add_running_totals
from hingeline.sources.workspace import materialize

SCORER_PAIR_KEYS = ["scorer_a", "scorer_b"]


def run_delong_tests(scores: DataFrame) -> DataFrame:
    """Run DeLong's test on the shared cases of each scorer pair in ``(case_id, scorer, score, y)``.

    Returns ``scorer_a``, ``scorer_b``, ``n_positive``, ``n_negative``, ``roc_a``, ``roc_b``, and the
    ``std_error`` and ``z_score`` of the AUC difference. The last two are null unless each class has
    at least two cases; the z-score is also null if the standard error is zero. Each case has one
    row per scorer, so the work per case depends on the number of scorers, not the table size.
    """
    case_scores = materialize(
        scores.select("case_id", "y", "scorer", "score"), "case-scores"
    )
    a, b = (
        case_scores.toDF("case_id", "y", f"scorer_{side}", f"score_{side}")
        for side in "ab"
    )
    paired = a.join(b.hint("merge"), ["case_id", "y"]).where("scorer_a < scorer_b")
    joined = paired = materialize(paired.drop("case_id"), "shared-cases")
    for side in "ab":
        curve = compute_threshold_counts(
            paired.withColumnRenamed(f"score_{side}", "score"), SCORER_PAIR_KEYS
        )
        # Unnormalised placement values: concordant pair counts for a negative and for a positive.
        placements = curve.selectExpr(
            *SCORER_PAIR_KEYS,
            f"threshold AS score_{side}",
            "array(tp - positives / 2, n_negative - fp + negatives / 2) AS beaten",
        )
        joined = joined.join(
            materialize(placements, "placements"), [*SCORER_PAIR_KEYS, f"score_{side}"]
        )
        joined = joined.withColumn(side, expr("beaten[int(y > 0)]")).drop("beaten")

    is_positive = col("y") > 0
    difference = col("a") - col("b")
    stats = joined.groupBy(*SCORER_PAIR_KEYS).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
        *(F.sum(when(is_positive, col(side))).alias(side) for side in "ab"),
        var_samp(when(is_positive, difference)).alias("of_positives"),
        var_samp(when(~is_positive, difference)).alias("of_negatives"),
    )
    variance = "(of_positives / n_negative + of_negatives / n_positive) / n_positive / n_negative"
    return stats.select(
        *SCORER_PAIR_KEYS,
        "n_positive",
        "n_negative",
        *(compute_roc_auc_from_pairs(col(side)).alias(f"roc_{side}") for side in "ab"),
        expr(
            f"if(least(n_positive, n_negative) > 1, sqrt({variance}), NULL) AS std_error"
        ),
    ).withColumn(
        "z_score", expr("if(std_error > 1e-12, (roc_a - roc_b) / std_error, NULL)")
    )


def compute_feature_drift(
    baseline: DataFrame, live: DataFrame, period_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from a finite-valued baseline per feature and period.

    Returns ``period_col``, ``feature``, ``n_train``, ``n_live``, ``n_missing`` and ``ks_distance``,
    which is null if either side has no values. Two empirical CDFs differ most at or just below a
    step of either one, so the baseline is evaluated only at the live values and is not replicated
    for each period.
    """

    def count_values(df: DataFrame, *keys: str) -> DataFrame:
        quoted_names = list(map(quoted, features))
        doubles = df.selectExpr(
            *keys, *(f"double({name}) + 0D AS {name}" for name in quoted_names)
        )
        unpivoted = doubles.unpivot(list(keys), quoted_names, "feature", "value")
        finite_value = when(is_finite("value"), col("value")).alias("value")
        return unpivoted.groupBy(*keys, "feature", finite_value).count()

    group_keys = [period_col, "feature"]
    live_counts = materialize(
        count_values(live, period_col).withColumnRenamed("count", "live"), "live-values"
    )
    valid_counts = live_counts.where("value IS NOT NULL")
    train_counts = count_values(baseline).union(
        valid_counts.select("feature", "value", lit(0))
    )
    train_counts = train_counts.groupBy("feature", "value").agg(
        F.sum("count").alias("train")
    )
    joined = add_running_totals(valid_counts, group_keys, "value", ["live"]).join(
        add_running_totals(train_counts, ["feature"], "value", ["train"]),
        ["feature", "value"],
    )
    gap_at = "live_so_far / live_total - try_divide(train_so_far, train_total)"
    gap_below = "(live_so_far - live) / live_total - try_divide(train_so_far - train, train_total)"
    gaps = joined.selectExpr(
        *live_counts.columns, f"greatest(abs({gap_at}), abs({gap_below})) AS gap"
    )
    all_values = gaps.unionByName(
        live_counts.where("value IS NULL"), allowMissingColumns=True
    )
    return all_values.groupBy(*group_keys).agg(
        lit(baseline.count()).cast("long").alias("n_train"),
        F.sum(expr("if(value IS NULL, 0, live)")).alias("n_live"),
        F.sum(expr("if(value IS NULL, live, 0)")).alias("n_missing"),
        F.max("gap").alias("ks_distance"),
    )
