"""Fit one linear model per group, for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hingeline.learning.linear import FitRequest, FitResult, Penalty, fit_requests
from hingeline.learning.packed import PackedPoints, split_into_blocks
from hingeline.operators.distribution import (
    repartition_by_keys,
    broadcast_or_materialize,
)
from hingeline.sources.tables import create_local_dataframe

MAX_ROWS_PER_TASK = 100_000
LARGE_GROUPS_PER_PASS = 1024


def fit_per_group(
    points: DataFrame,
    key_col: str,
    n_features: int,
    family: str,
    penalty: Penalty,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fit a linear model for each value of the integer column ``key_col``.

    Each group is scaled and fitted independently; null keys and single-class groups are skipped.
    Group sizes are counted first. Each small group is shuffled to a single task and fitted there.
    Large groups stay distributed and are fitted together in shared passes.

    Returns ``(<key_col>, n_train, n_positive, scales, coefs, intercept, objective)``.
    """
    spark = points.sparkSession
    schema = (
        f"{key_col} long, n_train long, n_positive long, scales array<double>, coefs array<double>, "
        "intercept double, objective double"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fit_small_group(table: pa.Table) -> pa.Table:
        group_id = table[key_col][0].as_py()
        blocks = split_into_blocks(group_id, table)
        request = {group_id: FitRequest({group_id}, [penalty])}
        fits = fit_requests(
            lambda summarize, _: summarize(blocks), n_features, family, request
        )
        records = [dict(zip(arrow_schema.names, row)) for row in _model_rows(fits)]
        return pa.Table.from_pylist(records, arrow_schema)

    points = points.where(col(key_col).isNotNull()).select(key_col, "x", "y")
    group_sizes = points.groupBy(key_col).count()
    large_keys = broadcast_or_materialize(
        group_sizes.where(col("count") > max_rows_per_task).select(key_col)
    )
    small_groups = repartition_by_keys(
        points.join(large_keys, key_col, "left_anti"), key_col
    )
    models = small_groups.groupBy(key_col).applyInArrow(fit_small_group, schema)
    for group_ids in batched(
        (row[key_col] for row in large_keys.toLocalIterator()), LARGE_GROUPS_PER_PASS
    ):
        requests = {
            group_id: FitRequest({group_id}, [penalty]) for group_id in group_ids
        }
        with PackedPoints(
            points.where(col(key_col).isin(*group_ids)), col(key_col)
        ) as packed:
            fits = fit_requests(packed.run_pass, n_features, family, requests)
        models = models.unionByName(
            create_local_dataframe(spark, _model_rows(fits), schema)
        )
    return models


def _model_rows(fits: Mapping[int, FitResult]) -> list[tuple]:
    return [
        (
            group_id,
            moments.n,
            moments.n_positive,
            m.scales,
            m.coefs,
            m.intercept,
            m.objective,
        )
        for group_id, (moments, models) in fits.items()
        for m in models
    ]
