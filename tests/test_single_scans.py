"""Test that saved-model reports size tasks from Parquet footers and scan the test table once."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from hingeline.operators import distribution
from hingeline.operators.distribution import RowBounds, limit_partition_size
from hingeline.operators.features import to_labeled_points
from hingeline.plans import saved_models
from hingeline.scoring import linear
from hingeline.session import overridden
from hingeline.sources import files
from hingeline.sources.footers import get_partition_row_bounds
from hingeline.sources.tables import create_local_dataframe, read_table
from hingeline.sources.workspace import materialize

NODE_SCHEMA = (
    "model string, tree_no int, node_no int, feature_no int, threshold double,"
    " left_no int, right_no int, positive_share double"
)


def partition_sizes(df):
    return dict(df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def uneven_scan(spark, tmp_path):
    """Return 1,000 rows from four files: one large (many row groups), two small and one empty."""
    for num_rows in (970, 20, 10, 0):
        table = pa.table({"id": pa.array(range(num_rows), pa.int64())})
        pq.write_table(table, tmp_path / f"{num_rows}.parquet", row_group_size=70)
    return spark.read.parquet(str(tmp_path))


@pytest.fixture
def odd_points(spark):
    """Build points from four valid rows (including a duplicate and a null ID) and four invalid."""
    valid_rows = [(1, 2.0, 1), (1, 2.0, 1), (None, 0.0, 0), (2, 2.0, -1)]
    invalid_rows = [(3, None, 1), (4, math.nan, 0), (5, 9.0, None), (6, 9.0, 7)]
    df = create_local_dataframe(
        spark, valid_rows + invalid_rows, "row_id long, f_a double, crime int"
    )
    return to_labeled_points(materialize(df, "odd-rows"))


def test_footer_row_counts_match_partitions_of_split_and_combined_files(
    spark, uneven_scan
):
    settings = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with overridden(spark, {**settings, "spark.sql.files.minPartitionNum": 1}):
        actual = {
            partition_id: size
            for partition_id, size in enumerate(get_partition_row_bounds(uneven_scan))
            if size
        }
        assert actual == partition_sizes(uneven_scan)
    assert max(actual.values()) < 970


def test_row_bounds_need_no_scan_after_filter_and_repartition(uneven_scan, rows_read):
    filtered_df = uneven_scan.where("id % 2 = 0").selectExpr("id + 1")
    assert RowBounds.of(filtered_df) == (970, 1000)
    assert RowBounds.of(filtered_df.repartition(5)) == (200, 1000)
    assert rows_read() == 0


def test_row_bounds_fall_back_to_counting_when_footers_are_insufficient(
    uneven_scan, monkeypatch
):
    assert RowBounds.of(uneven_scan.selectExpr("explode(array(id, id))")) == (
        1940,
        2000,
    )
    assert RowBounds.of(uneven_scan.repartition(5, col("id") < 0)) == (1000, 1000)
    assert RowBounds.of(uneven_scan.limit(0)) == (0, 0)
    monkeypatch.setattr(files, "MAX_PEEKED_FILES", 3)
    assert RowBounds.of(uneven_scan.where("id % 2 = 0")) == (485, 500)


def test_skewed_file_sizes_trigger_repartition(uneven_scan, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_CACHED_ROWS", 600)
    sizes = partition_sizes(
        limit_partition_size(uneven_scan, bounds=RowBounds.of(uneven_scan))
    )
    assert sum(sizes.values()) == 1000
    assert max(sizes.values()) <= 600


def test_forest_size_depth_curve_uses_single_scan(spark, medium_data, rows_read):
    saved_models.forest_size_depth_curve(spark, medium_data).collect()
    num_rows_read = rows_read()
    test_df, nodes_df = (
        read_table(spark, medium_data, name) for name in ("crime_test", "forest_nodes")
    )
    assert (
        test_df.count() <= num_rows_read < 1.1 * test_df.count() + 3 * nodes_df.count()
    )


def test_feature_ablation_uses_single_scan(spark, medium_data, rows_read):
    saved_models.feature_ablation(spark, medium_data).collect()
    num_rows_read = rows_read()
    num_rows = read_table(spark, medium_data, "crime_test").count()
    assert num_rows <= num_rows_read < 1.1 * num_rows


def test_ablation_handles_edge_case_rows_and_multiple_passes(
    spark, odd_points, monkeypatch
):
    monkeypatch.setattr(linear, "ABLATED_MODELS_PER_PASS", 2)
    rising = ("rising", "svm", 0.0, [1.0], [1.0])
    constant = ("constant", "svm", 1.0, [0.0], [1.0])
    models_df = create_local_dataframe(
        spark, [rising, constant, rising], linear.LINEAR_MODEL_SCHEMA
    )
    expected = [("constant", "f_a", 0.5, 0.5), *[("rising", "f_a", 0.75, 0.5)] * 2]
    assert (
        sorted(linear.build_ablation_report(odd_points, models_df, ["f_a"]).collect())
        == expected
    )
    empty_input_report = linear.build_ablation_report(
        odd_points.where("row_id < 0"), models_df, ["f_a"]
    )
    assert sorted(empty_input_report.collect()) == [
        (*row[:2], 0.0, 0.0) for row in expected
    ]
    assert linear.build_ablation_report(
        odd_points, models_df.limit(0), ["f_a"]
    ).isEmpty()
