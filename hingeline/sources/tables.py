"""Helpers for Parquet tables in a data directory and small DataFrames built from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both splits by name, adding a leading ``dataset`` column of ``train`` or ``test``."""
    return train.select(lit("train").alias("dataset"), "*").unionByName(
        test.select(lit("test").alias("dataset"), "*")
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as a parameter grid or fitted coefficients.

    Converting through Arrow produces a local relation, so reading it launches no Python tasks.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
