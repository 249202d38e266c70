"""Incremental feature statistics over a stream of training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hingeline.operators.features import get_feature_columns, to_labeled_points
from hingeline.operators.scaling import feature_moments, named_statistics, pool_moments
from hingeline.sources.commits import CommitLog
from hingeline.streaming.batches import start_foreach_batch


def start_scaler_updates(
    observations: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges the moments of each batch's valid rows into the stored moments."""
    feature_columns = get_feature_columns(observations)
    commit_log = CommitLog(observations.sparkSession, f"{path}/statistics")

    def merge_batch(batch_df: DataFrame, commit_name: str) -> None:
        moments = feature_moments(batch_df)
        stored_stats = commit_log.read_latest()
        if stored_stats is not None:
            previous_moments = stored_stats.where(col("n") > 0).select(*moments.columns)
            moments = pool_moments(moments.unionByName(previous_moments))
        commit_log.commit(commit_name, named_statistics(moments, feature_columns))

    points = to_labeled_points(observations, keep=())
    return start_foreach_batch(points, path, commit_log, merge_batch, interval)


def read_scaler_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(feature, n, mean, std)`` over all valid rows processed so far."""
    stored_stats = CommitLog(spark, f"{path}/statistics").require_latest()
    return stored_stats.select("feature", "n", "mean", "std")
