"""Read row counts from Parquet footers without scanning the data."""

from __future__ import annotations

import math
from contextlib import closing
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hingeline.sources.files import MAX_PEEKED_FILES, peek_files


def get_partition_row_bounds(df: DataFrame) -> list[int] | None:
    """Return an upper bound on each partition's row count, including rows a filter may drop.

    Return None unless ``df`` is a Parquet scan followed only by filters, projections or
    round-robin repartitioning.
    """
    return _get_plan_row_bounds(df.sparkSession, df._jdf.queryExecution().sparkPlan())


def _get_plan_row_bounds(spark: SparkSession, plan: JavaObject) -> list[int] | None:
    node_name = plan.nodeName()
    if node_name in ("Filter", "Project"):
        return _get_plan_row_bounds(spark, plan.child())
    if node_name == "Exchange" and plan.outputPartitioning().toString().startswith(
        "RoundRobin"
    ):
        child_bounds = _get_plan_row_bounds(spark, plan.child())
        n_partitions = plan.outputPartitioning().numPartitions()
        return (
            child_bounds
            and [sum(math.ceil(n_rows / n_partitions) for n_rows in child_bounds)]
            * n_partitions
        )
    # A partition filter may contain a subquery, in which case the files are unknown until it runs.
    if node_name.startswith("Scan parquet") and plan.partitionFilters().isEmpty():
        return _get_scan_row_counts(spark, plan)
    return None


def _get_scan_row_counts(spark: SparkSession, scan: JavaObject) -> list[int] | None:
    if len(scan.relation().inputFiles()) > MAX_PEEKED_FILES:
        return None
    session_state = spark._jsparkSession.sessionState()
    parquet = spark._jvm.org.apache.parquet
    hadoop_conf = session_state.newHadoopConfWithOptions(scan.relation().options())
    new_options = parquet.HadoopReadOptions.builder
    new_reader = parquet.hadoop.ParquetFileReader
    new_input_file = parquet.hadoop.util.HadoopInputFile.fromPath

    def count_split_rows(split: JavaObject) -> int:
        path, start = split.toPath(), split.start()
        options = (
            new_options(hadoop_conf, path)
            .withRange(start, start + split.length())
            .build()
        )
        with closing(new_reader(new_input_file(path, hadoop_conf), options)) as reader:
            return reader.getRecordCount()

    partitions = [list(partition.files()) for partition in scan.inputRDD().partitions()]
    split_counts = peek_files(
        [split for splits in partitions for split in splits], count_split_rows
    )
    if split_counts is None:
        return None
    counts_iter = iter(split_counts)
    return [sum(islice(counts_iter, len(splits))) for splits in partitions]
