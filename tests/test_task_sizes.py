"""Test that per-task input size and memory stay bounded regardless of input partition size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from hingeline.functions.matrices import split_by, to_list_array
from hingeline.learning import packed
from hingeline.operators import curves, distribution, neighbors, sampling
from hingeline.operators.ordering import add_running_totals, top_per_group
from hingeline.session import overridden
from hingeline.sources.tables import table_path
from tests.brute_force import make_synthetic_points, roc_area


def partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def most_tasks(spark):
    """Target 1 KB shuffle partitions and yield a function returning max tasks per stage so far."""
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    keys = "advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"
    with overridden(spark, {f"spark.sql.adaptive.{key}": "1k" for key in keys}):
        yield get_max_task_count


def test_packing_yields_first_blocks_without_buffering_all_input():
    x = to_list_array(np.zeros((8192, 16)))
    batch = pa.record_batch({"cell": np.arange(8192) % 12, "x": x, "y": np.ones(8192)})
    batches = iter([batch] * 40)
    next(packed._pack_blocks(batches))
    assert len(list(batches)) >= 35


def test_packing_splits_oversized_partition(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_CACHED_ROWS", 100)
    with packed.PackedPoints(
        make_synthetic_points(750).frame(spark).coalesce(1)
    ) as points:
        sizes = partition_sizes(points.scores(lambda block: block.x))
    assert sum(sizes) == 750
    assert max(sizes) <= 100


def test_small_partitions_are_not_shuffled(spark):
    for df in (spark.range(0), spark.range(1000)):
        assert distribution.limit_partition_size(df) is df


def test_only_points_with_excess_duplicates_are_sorted(spark, monkeypatch):
    points = make_synthetic_points(300)
    ranked_counts = []
    points.x[::10] = points.x[0]

    def top_per_group_spy(df, *args):
        ranked_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(neighbors, "top_per_group", top_per_group_spy)
    points_df = points.frame(spark).selectExpr("row_id AS point_id", "x")
    retained_ids = sorted(
        row.point_id
        for row in neighbors._drop_excess_duplicates(points_df, 3).collect()
    )
    assert retained_ids == np.delete(points.ids, slice(30, None, 10)).tolist()
    assert ranked_counts == [30]


def test_split_by_is_zero_copy_for_single_key():
    table = pa.table({"cell": np.zeros(1000, int), "value": np.arange(1000)})
    ((key, group),) = split_by(table, "cell")
    assert key.as_py() == 0
    assert np.shares_memory(group["value"].to_numpy(), table["value"].to_numpy())


def test_caching_preserves_deterministic_partitioning_and_order(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_ROWS_PER_PARTITION", 100)
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS value")
    expected = (
        sampling.shuffle_deterministically(df)
        .select("*", spark_partition_id())
        .collect()
    )
    with sampling.cached_in_repeatable_order(df.repartition(3)) as ordered_df:
        assert ordered_df.select("*", spark_partition_id()).collect() == expected
    assert not ordered_df.is_cached


def test_aggregation_parallelism_scales_with_distinct_scores(spark, most_tasks):
    scored_df = spark.range(5000, numPartitions=2).selectExpr(
        "0 model", "sin(id) score", "id % 2 y"
    )
    assert len(curves.compute_threshold_counts(scored_df, ["model"]).collect()) == 5000
    assert most_tasks() >= 40


def test_running_totals_parallelism_scales_with_range_count(spark):
    df = spark.range(10_000).selectExpr("id", "1 AS amount")
    totals_df = add_running_totals(df, [], "id", ["amount"], rows_per_range=50)
    actual = totals_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(actual.amount_so_far - actual.id) == [1] * 10_000
    assert actual.task.value_counts().max() <= 800
