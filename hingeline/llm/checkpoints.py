"""Checkpoint intermediate results of corpus jobs to shared storage to survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hingeline.session import overridden
from hingeline.sources.workspace import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    Upstream shuffle files are never read again, so Spark cleans them up immediately. A multi-step
    job then only needs enough local disk for its largest step.
    """
    with overridden(df.sparkSession, {SHUFFLE_CLEANUP: "true"}):
        return materialize(df, label)
