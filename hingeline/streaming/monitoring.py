"""Streaming quality metrics over score-log rows, which may be late or duplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from hingeline.operators.curves import compute_auc_from_curve
from hingeline.operators.histograms import (
    build_curve_from_histograms,
    update_histograms,
)
from hingeline.operators.metrics import (
    add_error_sums,
    compute_error_rates,
    build_error_aggregates,
    get_labeled_scores,
)
from hingeline.sources.commits import CommitLog
from hingeline.sources.keyed_table import KeyedTable
from hingeline.sources.workspace import cached
from hingeline.streaming.batches import start_foreach_batch

DAILY_KEYS = ("scorer", "obs_day")


def start_daily_losses(
    score_log: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that accumulates error and residual sums per scorer and observation date."""
    table = _get_daily_sums_table(score_log.sparkSession, path)

    def merge_batch(batch_df: DataFrame, commit_name: str) -> None:
        daily_groups = batch_df.groupBy(
            "scorer", to_date("observed_at").alias("obs_day")
        )
        table.merge(commit_name, daily_groups.agg(*build_error_aggregates()))

    scores = get_labeled_scores(
        score_log.where(col("observed_at").isNotNull()), "observed_at"
    )
    return start_foreach_batch(scores, path, table.loads, merge_batch, interval)


def read_daily_losses(spark: SparkSession, path: str) -> DataFrame:
    """Return daily metrics as ``(scorer, obs_day, n, zero_one_loss, mean_residual, mse)``."""
    rates = compute_error_rates(_get_daily_sums_table(spark, path).read(), DAILY_KEYS)
    return rates.select(*DAILY_KEYS, "n", "zero_one_loss", "mean_residual", "mse")


def _get_daily_sums_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/daily", partial(add_error_sums, keys=DAILY_KEYS))


def start_running_auc(
    score_log: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that commits each scorer's score histograms, ROC AUC and PR AUC per batch."""
    commit_log = CommitLog(score_log.sparkSession, f"{path}/areas")

    def update_auc(batch_df: DataFrame, commit_name: str) -> None:
        with cached(
            update_histograms(batch_df, "scorer", commit_log.read_latest())
        ) as histograms:
            auc_df = compute_auc_from_curve(
                build_curve_from_histograms(histograms, "scorer"), ["scorer"]
            )
            commit_log.commit(commit_name, histograms.join(auc_df, "scorer"))

    return start_foreach_batch(
        get_labeled_scores(score_log), path, commit_log, update_auc, interval
    )


def read_running_auc(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(scorer, n_positive, n_negative, roc_area, pr_area)``. The counts are exact."""
    latest_df = CommitLog(spark, f"{path}/areas").require_latest()
    return latest_df.select(
        "scorer", "n_positive", "n_negative", "roc_area", "pr_area"
    ).distinct()
