"""Test scoring with models that are too large to broadcast."""

from dataclasses import replace

import numpy as np
import pytest

from hingeline.functions.kernels import Kernel, weighted_kernel_sums
from hingeline.plans.kernel_machines import dense_kernel_predict
from hingeline.scoring.compression import build_thinned_mean_machine
from hingeline.sources.tables import read_table
from tests.brute_force import make_synthetic_points
from tests.comparison import assert_same_rows


def test_thinning_preserves_scores_with_outlier_clusters_and_many_duplicates(spark):
    points = make_synthetic_points(40_000)
    points.x[::3], points.y[::3] = points.x[0], 1.0
    for cluster, indices in enumerate(np.split(np.arange(1, 9000, 3), 20)):
        points.x[indices], points.y[indices] = (
            0.05 * points.x[indices] + 100 * (cluster + 1),
            1.0,
        )
    prototypes_df = build_thinned_mean_machine(
        points.frame(spark).repartition(3), Kernel(), 0.001
    )
    assert_same_rows(
        prototypes_df, build_thinned_mean_machine(points.frame(spark), Kernel(), 0.001)
    )
    _, coords, weights = map(np.array, zip(*prototypes_df.collect()))
    assert len(weights) < 16_000
    x_query = points.x[:9000:2]
    expected = weighted_kernel_sums(
        Kernel(), x_query, points.x, points.y / len(points.y)
    )
    assert (
        np.abs(
            weighted_kernel_sums(Kernel(), x_query, coords, weights) - expected
        ).max()
        < 0.001
    )
