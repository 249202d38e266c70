"""Persistent table of each observation's current score, updated incrementally from deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from hingeline.operators.features import build_feature_vector
from hingeline.operators.ordering import latest_per_key
from hingeline.sources.files import glob
from hingeline.sources.keyed_table import KeyedTable
from hingeline.sources.workspace import new_scratch_path

VERSION_COLUMNS = ["revision", "delivery_id"]


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate by observation, keeping the highest revision, then the highest delivery ID."""
    return latest_per_key(deliveries_df, ["obs_id"], VERSION_COLUMNS)


def to_delivery_points(deliveries_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``(obs_id, revision, delivery_id, *extra_cols, x)``; ``x`` is null if invalid."""
    return deliveries_df.select(
        "obs_id",
        "revision",
        "delivery_id",
        *extra_cols,
        build_feature_vector(deliveries_df),
    )


def split_monthly_loads(df: DataFrame) -> list[tuple[str, DataFrame]]:
    """Partition rows by the calendar month of ``arrived_at`` in one pass, dropping that column.

    Return ``(month, DataFrame)`` pairs, each reading only its own partition's files.
    """
    spark = df.sparkSession
    payload_df = df.drop("arrived_at")
    staging_dir = new_scratch_path(spark, "monthly-loads")
    with_month_df = df.select(
        *payload_df.columns, date_format("arrived_at", "yyyy-MM").alias("month")
    )
    with_month_df.write.partitionBy("month").parquet(staging_dir)
    loads = [
        (path.rsplit("=", 1)[1], spark.read.schema(payload_df.schema).parquet(path))
        for path in glob(spark, f"{staging_dir}/month=*")
    ]
    return loads or [("nothing", payload_df.limit(0))]


def open_score_table(spark: SparkSession, path: str, model_col: str) -> KeyedTable:
    """Open a table of scored deliveries with one row per observation and model.

    Upserts keep the highest revision, breaking ties by the highest delivery ID, so they are
    idempotent and independent of load order.
    """
    deduplicate = partial(
        latest_per_key, keys=["obs_id", model_col], version=VERSION_COLUMNS
    )
    return KeyedTable(spark, path, deduplicate)
