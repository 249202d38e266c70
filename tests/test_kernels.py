"""Test kernel values and the statistics derived from full kernel matrices."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, zip_with

from hingeline.functions.kernels import (
    KERNEL_NAMES,
    ColumnKernel,
    CustomKernel,
    Kernel,
    laplacian_kernel,
)
from hingeline.operators import neighbors
from hingeline.operators.distribution import tiles
from hingeline.operators.kernel_choice import (
    estimate_distance_quantiles,
    sample_random_pairs,
    compute_target_alignments,
)
from hingeline.operators.neighbors import find_nearest_neighbors
from hingeline.operators.pairwise import (
    compute_pairwise_native,
    compute_pairwise_values,
)
from hingeline.scoring.kernel_machines import score_native
from hingeline.sources.tables import create_local_dataframe
from tests.brute_force import Points, make_synthetic_points, sq_distances

FOUR_POINTS = np.array([[1.0, 0.0], [0.0, 1.0], [2.0, 1.0], [1.0, 2.0]])
FIRST_ROWS = {
    "linear": [1, 0, 2, 1],
    "polynomial": [4, 1, 9, 4],
    "RBF": np.exp([0, -1, -1, -2]),
}


def matrices(max_abs_value):
    elements = st.floats(-max_abs_value, max_abs_value)
    return arrays(float, array_shapes(min_dims=2, max_dims=2), elements=elements)


@pytest.mark.parametrize("name", KERNEL_NAMES)
def test_all_kernel_implementations_match_known_values(spark, name):
    kernel = Kernel(name)
    expected = pytest.approx(FIRST_ROWS[name])
    assert kernel.matrix(FOUR_POINTS, FOUR_POINTS)[0] == expected
    assert kernel.against(FOUR_POINTS)(FOUR_POINTS)[0] == expected
    rows = [([1.0, 0.0], other) for other in (*FOUR_POINTS.tolist(), [1.0])]
    pairs_df = create_local_dataframe(spark, rows, "a array<float>, b array<double>")
    for n_features in (None, 2):
        column = kernel.column("a", "b", n_features)
        *values, length_mismatch_value = (
            row[0] for row in pairs_df.select(column).collect()
        )
        assert (values, length_mismatch_value) == (expected, None)


@pytest.mark.parametrize("arguments", [("rbf",), ("RBF", 0.0), ("polynomial", 1.0, 0)])
def test_rejects_unknown_kernels_and_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        Kernel(*arguments)


@settings(deadline=None, database=None)
@given(matrices(10), st.sampled_from(KERNEL_NAMES))
def test_gram_matrices_are_symmetric_and_positive_semidefinite(points, name):
    gram = Kernel(name).matrix(points, points)
    assert (gram == gram.T).all()
    assert np.linalg.eigvalsh(gram).min() >= -1e-9 * max(gram.max(), 1)
    assert name != "RBF" or (gram.diagonal() == 1).all()


@settings(deadline=None, database=None)
@given(matrices(1e12))
def test_fast_rbf_values_stay_accurate_far_from_the_origin(points):
    kernel, nearby = Kernel("RBF", 0.5), points + 0.25
    fast = kernel.against(points)(nearby)
    direct = kernel.matrix(nearby, points)
    np.testing.assert_allclose(fast, direct, rtol=1e-9, atol=1e-300)


def test_custom_kernel_accepts_non_vectorized_function():
    scalar_kernel = CustomKernel(
        "plain", lambda a, b: np.exp(-sum(abs(u - v) for u, v in zip(a, b)) / 2)
    )
    a, b = FOUR_POINTS[:3], FOUR_POINTS
    np.testing.assert_allclose(
        scalar_kernel.matrix(a, b), laplacian_kernel(2.0).matrix(a, b)
    )


def test_custom_gram_matrix_is_complete_with_empty_tiles(spark):
    points = make_synthetic_points(12)
    kernel = laplacian_kernel(5.0)
    operands_df = points.frame(spark).selectExpr(
        "row_id AS point_id", "1 AS batch_id", "x AS coords"
    )
    gram_df = compute_pairwise_values(
        operands_df, operands_df, {"value": kernel.matrix}, points_per_block=1
    )
    values = [row.value for row in gram_df.orderBy("left_id", "right_id").collect()]
    distances = np.abs(points.x[:, None] - points.x).sum(axis=2)
    assert values == pytest.approx(np.exp(-distances / 5).ravel())


def test_column_kernel_computes_scores_and_matrices_without_python_udfs(spark, capsys):
    def laplacian(a, b):
        abs_diffs = zip_with(a, b, lambda u, v: F.abs(u - v))
        return exp(-aggregate(abs_diffs, lit(0.0), lambda acc, diff: acc + diff) / 5)

    points = make_synthetic_points(12)
    kernel = ColumnKernel(laplacian)
    df = points.frame(spark)
    gram = laplacian_kernel(5.0).matrix(points.x, points.x)
    prototypes_df = df.selectExpr("'own' AS machine", "x AS coords", "y AS weight")
    operands_df = df.selectExpr("row_id AS point_id", "1 AS batch_id", "x AS coords")
    scores_df = score_native(df, prototypes_df, kernel)
    matrix_df = compute_pairwise_native(
        operands_df, operands_df, kernel, points_per_block=5
    )
    for actual_df, expected in (
        (scores_df, gram @ points.y),
        (matrix_df, gram.ravel()),
    ):
        assert [row[-1] for row in sorted(actual_df.collect())] == pytest.approx(
            expected
        )
        actual_df.explain()
        assert not re.search(
            "Python|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
        )


def assert_exact_neighbors(actual_df, queries, points, k):
    distances = sq_distances(queries.x, points.x)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    query_ids, ranks, point_ids, actual_distances = zip(
        *sorted(row[:4] for row in actual_df.collect())
    )
    assert query_ids == tuple(np.repeat(queries.ids, nearest.shape[1]))
    assert ranks == tuple(range(1, nearest.shape[1] + 1)) * len(nearest)
    assert point_ids == tuple(points.ids[nearest].ravel())
    assert actual_distances == pytest.approx(
        np.take_along_axis(distances, nearest, 1).ravel()
    )


def test_neighbors_are_exact_across_many_cells_and_tiles(spark):
    points = make_synthetic_points(3000)
    queries = make_synthetic_points(600, seed=1)
    points.x[::3], queries.x[::3] = points.x[0], points.x[0]
    points.x[1], queries.x[1] = 1e9, -1e5
    actual_df = find_nearest_neighbors(
        queries.frame(spark),
        points.frame(spark),
        4,
        points_per_cell=150,
        rows_per_tile=60,
    )
    assert_exact_neighbors(actual_df, queries, points, 4)


def test_oversized_cells_are_split_until_within_size_limit(spark, monkeypatch):
    points = make_synthetic_points(3000)
    queries = make_synthetic_points(200, seed=1)
    searched_dfs = []

    def tiles_spy(left, right, key):
        searched_dfs.append(right.rows)
        return tiles(left, right, key)

    monkeypatch.setattr(neighbors, "tiles", tiles_spy)
    actual_df = find_nearest_neighbors(
        queries.frame(spark),
        points.frame(spark),
        3,
        points_per_cell=50,
        cells_per_cut=3,
    )
    assert_exact_neighbors(actual_df, queries, points, 3)
    assert searched_dfs[-1].groupBy("cell").count().where("count > 200").isEmpty()


def test_all_points_are_neighbors_when_fewer_than_k(spark):
    points = make_synthetic_points(3)
    queries = make_synthetic_points(10, seed=1)
    actual_df = find_nearest_neighbors(
        queries.frame(spark), points.frame(spark), 5, points_per_cell=1
    )
    assert_exact_neighbors(actual_df, queries, points, 5)
    assert (
        find_nearest_neighbors(
            queries.frame(spark), points.frame(spark).limit(0), 5
        ).count()
        == 0
    )


@pytest.mark.parametrize("rows", [7, 8])
def test_pair_sampling_returns_each_pair_once_for_small_table(spark, rows):
    points = make_synthetic_points(rows)
    actual = sorted(
        row.sq_distance
        for row in sample_random_pairs(points.frame(spark), rows).collect()
    )
    expected = sq_distances(points.x, points.x)[np.triu_indices(rows, 1)]
    assert actual == pytest.approx(sorted(expected))


def test_single_row_at_origin_has_null_sigma_and_linear_alignment(spark):
    single_row_df = Points(np.array([1]), np.zeros((1, 2)), np.ones(1)).frame(spark)
    assert estimate_distance_quantiles(single_row_df, [50]).first().sigma is None
    alignments_df = compute_target_alignments(
        single_row_df, 2, [Kernel(name) for name in KERNEL_NAMES]
    )
    assert [row.alignment for row in alignments_df.collect()] == [None, 1.0, 1.0]
