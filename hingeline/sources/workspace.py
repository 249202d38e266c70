"""Intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss, and every reader sees the same rows. Lazily evaluated results
may read them at any later time, so the library never deletes them.
"""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
LOCAL_SCRATCH_ENV_VAR = "HINGELINE_LOCAL_SCRATCH"

logger = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory (also shared).

    In local mode, ``HINGELINE_LOCAL_SCRATCH`` takes precedence over the warehouse fallback.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir and re.fullmatch(r"local(\[.*\])?", sc.master):
        shared_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    return (shared_dir or spark.conf.get(WAREHOUSE_SETTING)).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/hingeline/{prefix}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fail if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and write it to the shared directory, truncating its lineage."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def materialize_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and also return the row count, which comes from Parquet footers."""
    materialized = materialize(df, prefix)
    return materialized, materialized.count()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def quarantine_rows(
    rejected: DataFrame, description: str, path: str | None = None
) -> int:
    """Write rejected rows for inspection, then log and return their count.

    ``path`` defaults to a new location in the shared directory.
    """
    path = path or new_scratch_path(rejected.sparkSession, "set-aside")
    count = write_table(rejected, path).count()
    level = logging.WARNING if count else logging.INFO
    logger.log(level, "set aside %d unusable %s at %s", count, description, path)
    return count
