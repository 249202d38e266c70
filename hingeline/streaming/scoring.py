"""Score streams of CSV files and observations with saved models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hingeline.scoring.current import (
    to_delivery_points,
    get_latest_deliveries,
    open_score_table,
)
from hingeline.scoring.kernel_machines import KernelMachines
from hingeline.scoring.linear import score_linear
from hingeline.sources.commits import CommitLog
from hingeline.sources.csv import CsvFormat, rejected_lines, usable_points
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import cached
from hingeline.streaming.batches import start_foreach_batch

CSV_OUTPUT_SCHEMA = (
    "file string, row_id long, model string, family string, score double, probability double, "
    "prediction int, line string, reason string"
)


def start_csv_scoring(
    lines: DataFrame,
    csv_format: CsvFormat,
    models: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores a ``watch_lines`` stream with linear models, ignoring labels.

    Each batch's scores and quarantined lines are written atomically in a single commit.
    """
    csv_format = replace(csv_format, check_label=False)
    commit_log = CommitLog(lines.sparkSession, f"{path}/output")

    def append_batch(batch_df: DataFrame, commit_name: str) -> None:
        with cached(csv_format.judged(batch_df)) as validated_df:
            scored_df = score_linear(
                usable_points(validated_df).drop("y"), models, len(csv_format.features)
            )
            output_df = scored_df.unionByName(
                rejected_lines(validated_df), allowMissingColumns=True
            )
            commit_log.commit(commit_name, output_df)

    return start_foreach_batch(lines, path, commit_log, append_batch, interval)


def read_csv_scores(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per scored line and model, including the line's ``file`` and ``row_id``."""
    return _read_csv_output(spark, path).where("reason IS NULL").drop("line", "reason")


def read_csv_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, line, reason)`` for every line that could not be scored."""
    return (
        _read_csv_output(spark, path)
        .where("reason IS NOT NULL")
        .select("file", "line", "reason")
    )


def _read_csv_output(spark: SparkSession, path: str) -> DataFrame:
    output_df = CommitLog(spark, f"{path}/output").read_all()
    return (
        create_local_dataframe(spark, [], CSV_OUTPUT_SCHEMA)
        if output_df is None
        else output_df
    )


def start_kernel_scoring(
    deliveries: DataFrame,
    machines: KernelMachines,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each machine's score for every observation's latest revision.

    The target table holds the state, so deliveries are never dropped for arriving late.
    """
    table = open_score_table(deliveries.sparkSession, f"{path}/scores", "machine")

    def upsert_batch(batch_df: DataFrame, commit_name: str) -> None:
        latest_df = get_latest_deliveries(to_delivery_points(batch_df))
        table.merge(commit_name, machines.score(latest_df), resolved=True)

    return start_foreach_batch(deliveries, path, table.loads, upsert_batch, interval)


def read_kernel_scores(spark: SparkSession, path: str) -> DataFrame:
    """Return the current scores as ``(obs_id, machine, revision, delivery_id, score)``."""
    scores = open_score_table(spark, f"{path}/scores", "machine").read()
    return scores.select("obs_id", "machine", "revision", "delivery_id", "score")
