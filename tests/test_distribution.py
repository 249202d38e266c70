"""Test that the code paths for large and small inputs return the same rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, desc, expr, lit

from hingeline.operators.distribution import (
    TileSide,
    broadcast_or_materialize,
    tree_reduce_partitions,
    tiles,
    cross_join_entries,
)
from hingeline.operators.ordering import add_window_running_totals, add_running_totals
from hingeline.operators.sampling import (
    DrawSchedule,
    IdBlocks,
    collect_sample,
    sample_rows_with_replacement,
    take_nested_subsets,
)
from tests.brute_force import make_synthetic_points, text_hash
from tests.comparison import assert_same_rows


def test_inlined_entries_match_cross_join_and_avoid_exchange(spark, capsys):
    df = spark.range(50)
    entries_df = spark.range(5).selectExpr(
        "id AS entry", "array(id / 3, 1e-310) AS numbers"
    )
    inlined_df = cross_join_entries(df, entries_df)
    joined_df = cross_join_entries(df, entries_df, max_inline=4)
    assert_same_rows(inlined_df, joined_df.to(inlined_df.schema))
    assert inlined_df.count() == 250
    inlined_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_join_side_is_broadcast_only_within_row_limit(spark):
    assert not broadcast_or_materialize(spark.range(10), max_rows=10).inputFiles()
    materialized_df = broadcast_or_materialize(spark.range(11), max_rows=10)
    assert materialized_df.inputFiles()
    assert materialized_df.count() == 11


def test_hot_key_is_split_into_tiles_covering_each_pair_once(spark):
    df = spark.range(900).selectExpr("id", "if(id < 600, -1, id % 30) AS key")
    side = TileSide(df, ["id"], 50)

    def get_tile_shape(left, right):
        return pa.table({"down": [len(left)], "across": [len(right)]})

    shapes = (
        tiles(side, side, "key")
        .applyInArrow(get_tile_shape, "down long, across long")
        .collect()
    )
    assert sum(row.down * row.across for row in shapes) == 600**2 + 30 * 10**2
    assert max(row.down for row in shapes) < 100


def test_tree_reduce_merges_partition_summaries(spark):
    def summarize(batches):
        return sum(
            (np.array([len(b), b["id"].sum().as_py()]) for b in batches), np.zeros(2)
        )

    total = tree_reduce_partitions(spark.range(0, 1000, 1, 20), summarize, fan_in=3)
    assert total.tolist() == [1000, 499_500]


@pytest.mark.parametrize("direction", [asc, desc])
def test_range_partitioned_running_totals_match_single_window(spark, direction):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id % 7) AS key",
        "1000 + id * 1e-9 AS at",
        "id % 5 AS amount",
    )
    totals_df = add_running_totals(
        df, ["key"], "at", ["amount"], direction is desc, 100
    )
    assert_same_rows(
        totals_df, add_window_running_totals(df, ["key"], direction("at"), ["amount"])
    )


def test_nested_subsets_follow_row_id_order(spark):
    points = make_synthetic_points(500)
    rows = (
        take_nested_subsets(points.frame(spark).repartition(5), [10, 123])
        .orderBy("row_no")
        .collect()
    )
    assert [(row.row_no, row.row_id) for row in rows] == list(
        enumerate(points.ids[:123], 1)
    )
    assert [row.smallest_cut for row in rows] == [10] * 10 + [123] * 113


def test_sampling_ranks_each_population_independently(spark):
    points = make_synthetic_points(300)
    ids_by_population = {0: points.ids, 1: points.ids[points.y > 0]}
    populations = expr("if(y > 0, array(0, 1), array(0))")
    df = points.frame(spark).repartition(5)
    samples = sample_rows_with_replacement(
        df, DrawSchedule(7, 30), populations
    ).collect()
    assert len(samples) == 2 * 7 * 30
    for sample in samples:
        ids = ids_by_population[sample.population]
        assert (
            sample.row_id
            == ids[text_hash(f"draw:42:{sample.step}:{sample.slot}") % len(ids)]
        )


def test_large_sparse_ids_are_sampled_correctly_with_few_blocks(spark):
    ids = np.concatenate([np.arange(10_000) * 1000, 2**62 + np.arange(10_000)])
    df = spark.createDataFrame(pa.table({"row_id": ids}))
    assert 20 < IdBlocks.of(df.withColumn("population", lit(0))).ranks.count() <= 40
    samples = sample_rows_with_replacement(df, DrawSchedule(50)).collect()
    assert len(samples) == 50
    assert all(
        row.row_id == ids[text_hash(f"draw:42:{row.step}:0") % len(ids)]
        for row in samples
    )


def test_sampling_empty_input_returns_no_rows(spark):
    empty_df = make_synthetic_points(5).frame(spark).limit(0)
    assert (
        sample_rows_with_replacement(empty_df, DrawSchedule()).count()
        == take_nested_subsets(empty_df, [3]).count()
        == 0
    )


def test_sample_is_independent_of_partitioning(spark):
    df = make_synthetic_points(2000).frame(spark)
    first, second = (
        collect_sample(df.repartition(n), 20, 2000)["row_id"] for n in (1, 9)
    )
    assert len(first) == 20
    assert first == second
