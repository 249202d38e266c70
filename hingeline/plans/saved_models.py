"""Scoring and holdout evaluation queries for saved linear models and forests."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, to_date

from hingeline.functions.losses import round_score
from hingeline.operators.curves import compute_auc_from_scores
from hingeline.operators.features import get_feature_columns
from hingeline.operators.ordering import top_per_group
from hingeline.plans.inputs import read_holdout
from hingeline.scoring.current import (
    to_delivery_points,
    get_latest_deliveries,
    split_monthly_loads,
    open_score_table,
)
from hingeline.scoring.forest import ForestSize, score_forests, size_report
from hingeline.scoring.linear import build_ablation_report, score_linear
from hingeline.sources.tables import read_table
from hingeline.sources.workspace import materialize, new_scratch_path


def linear_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with each linear model and return the materialized scores."""
    holdout = read_holdout(spark, data_dir)
    models_df = read_table(spark, data_dir, "linear_models")
    scored_df = score_linear(holdout.every_row(), models_df, holdout.width)
    return materialize(scored_df.drop("family"), "linear-scores")


def forest_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with each forest."""
    points_df = read_holdout(spark, data_dir).spread().every_row()
    return score_forests(points_df, read_table(spark, data_dir, "forest_nodes"))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test ROC AUC and precision-recall AUC for every linear model and forest."""
    holdout = read_holdout(spark, data_dir).spread()
    points_df = holdout.labeled()
    linear_models_df = read_table(spark, data_dir, "linear_models")
    nodes_df = read_table(spark, data_dir, "forest_nodes")
    keys = ["family", "model"]
    forest_family = lit("forest").alias("family")
    scored_df = score_linear(points_df, linear_models_df, holdout.width).unionByName(
        score_forests(points_df, nodes_df).select(forest_family, "*")
    )
    auc_df = compute_auc_from_scores(
        scored_df.withColumn("score", round_score("score")), keys
    )
    models_df = linear_models_df.select(*keys).unionByName(
        nodes_df.select(forest_family, "model").distinct()
    )
    return (
        models_df.join(auc_df, keys, "left")
        .selectExpr(*keys, "n_positive + n_negative AS n", "roc_area", "pr_area")
        .fillna(0)
    )


def daily_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by maximum score for each linear model and day."""
    holdout = read_holdout(spark, data_dir)
    points_df = holdout.finite("station_id", to_date("observed_at").alias("obs_day"))
    valid_df = points_df.where("station_id IS NOT NULL AND obs_day IS NOT NULL")
    stations_df = (
        score_linear(
            valid_df, read_table(spark, data_dir, "linear_models"), holdout.width
        )
        .groupBy("model", "obs_day", "station_id")
        .agg(F.max(round_score("score")).alias("top_score"), count("*").alias("n_rows"))
    )
    top_df = top_per_group(
        stations_df, ["model", "obs_day"], [desc("top_score"), "station_id"], 10
    )
    return top_df.select(
        "model", "obs_day", "place", "station_id", "top_score", "n_rows"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each linear model's test ROC AUC with one feature removed at a time."""
    holdout = read_holdout(spark, data_dir).spread()
    models_df = read_table(spark, data_dir, "linear_models")
    return build_ablation_report(holdout.labeled(), models_df, holdout.features)


def forest_size_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forest's test ROC AUC when truncated to different tree counts and depths."""
    points_df = read_holdout(spark, data_dir).spread().labeled()
    sizes = [ForestSize(*size) for size in product((10, 50, 100), (2, 5, 10, 30))]
    return size_report(points_df, read_table(spark, data_dir, "forest_nodes"), sizes)


def score_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live rows and upsert them into a current-score table, batched by arrival month."""
    deliveries_df = read_table(spark, data_dir, "live_rows")
    models_df = read_table(spark, data_dir, "linear_models")
    n_features = len(get_feature_columns(deliveries_df))
    output_cols = ["obs_id", "model", "revision", "delivery_id", "station_id", "score"]
    score_table = open_score_table(
        spark, new_scratch_path(spark, "current-scores"), "model"
    )
    for month, load_df in split_monthly_loads(
        to_delivery_points(deliveries_df, "station_id", "arrived_at")
    ):
        scored_df = score_linear(get_latest_deliveries(load_df), models_df, n_features)
        score_table.merge(month, scored_df.select(*output_cols), resolved=True)
    return score_table.read()
