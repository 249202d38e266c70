"""Test exact, binned, streaming and bootstrapped AUC, and isotonic calibration."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from hingeline.learning.calibration import fit_isotonic
from hingeline.operators.bootstrap import bootstrap_roc_interval
from hingeline.operators.curves import (
    compute_auc_from_curve,
    compute_auc_from_scores,
    compute_threshold_counts,
)
from hingeline.operators.histograms import (
    BIN_FRACTION,
    Histogram,
    build_curve_from_histograms,
    merge_histograms,
    update_histograms,
)
from tests.brute_force import pr_area, roc_area
from tests.comparison import assert_same_rows


def make_scored_df(spark, scorers):
    tables = [
        pa.table({"scorer": [name] * len(y), "score": scores, "y": y})
        for name, (scores, y) in scorers.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


@pytest.fixture(scope="module")
def scorers():
    rng = np.random.default_rng(1)
    y = np.where(rng.random(6000) < 0.2, 1.0, -1.0)
    smooth = rng.normal(y * 0.7)
    imbalanced_y = np.where(np.arange(6000) < 15, 1.0, -1.0)
    return {
        "smooth": (smooth, y),
        "tied": (np.trunc(smooth), y),
        "narrow": (1000 + smooth * 1e-7, y),
        "spiked": (np.where((smooth > 0) & (smooth < 3), 2.0, smooth), y),
        "rare": (rng.normal(imbalanced_y * 1.5), imbalanced_y),
        "saturated": (1 / (1 + np.exp(-8 * smooth)), y),
    }


def assert_auc_within_tolerance(rows, scorers, roc_tolerance, pr_tolerance):
    assert {row.scorer for row in rows} == set(scorers)
    for row in rows:
        scores, y = scorers[row.scorer]
        assert (row.n_positive, row.n_negative) == ((y > 0).sum(), (y < 0).sum())
        assert row.roc_area == pytest.approx(
            roc_area(scores, y), abs=roc_tolerance
        ), row.scorer
        assert row.pr_area == pytest.approx(
            pr_area(scores, y), abs=pr_tolerance
        ), row.scorer


def test_auc_matches_mllib_on_tied_scores_and_single_class_labels(spark):
    df = make_scored_df(
        spark,
        {
            "tied": ([0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1.0, 1.0, -1.0, 1.0, -1.0, -1.0]),
            "positive": ([0.1, 0.2], [1.0, 1.0]),
            "negative": ([0.1, 0.2], [-1.0, -1.0]),
        },
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="y", numBins=0
    )
    for row in compute_auc_from_scores(df, ["scorer"]).collect():
        scorer_df = df.where(df.scorer == row.scorer)
        for metric, auc in (
            ("areaUnderROC", row.roc_area),
            ("areaUnderPR", row.pr_area),
        ):
            assert auc == pytest.approx(
                evaluator.setMetricName(metric).evaluate(scorer_df)
            )


def test_auc_is_exact_with_range_partitioned_scores(spark, scorers):
    curve_df = compute_threshold_counts(
        make_scored_df(spark, scorers), ["scorer"], rows_per_range=500
    )
    assert_auc_within_tolerance(
        compute_auc_from_curve(curve_df, ["scorer"]).collect(), scorers, 1e-12, 1e-12
    )


def test_binned_auc_approximates_exact_auc(spark, scorers):
    rows = compute_auc_from_scores(
        make_scored_df(spark, scorers), ["scorer"], max_bins=1000
    ).collect()
    assert 500 < max(row.n_points for row in rows) <= 1000
    assert_auc_within_tolerance(rows, scorers, 0.001, 0.003)


def make_clustered_scores(n_rows, positive_rate):
    """Return scores and labels, with half the scores widely spread and half clustered near 0.3."""
    rng = np.random.default_rng(0)
    y = np.where(rng.random(n_rows) < positive_rate, 1.0, -1.0)
    margins = rng.normal(0.7 * y)
    return np.where(np.arange(n_rows) % 2, margins, 0.3 + 1e-4 * margins), y


@pytest.mark.parametrize("arrival", ["sorted", "shuffled"])
@pytest.mark.parametrize("bin_share", [BIN_FRACTION, 0.005])
def test_histogram_size_and_auc_error_are_bounded_for_clustered_scores(
    spark, arrival, bin_share
):
    scores, y = make_clustered_scores(100_000, 0.3)
    histograms = None
    for indices in np.split(
        scores.argsort() if arrival == "sorted" else np.arange(len(y)), 4
    ):
        batch_df = make_scored_df(spark, {"crowded": (scores[indices], y[indices])})
        histograms = update_histograms(batch_df, "scorer", histograms, bin_share)
    (actual,) = compute_auc_from_curve(
        build_curve_from_histograms(histograms, "scorer"), ["scorer"]
    ).collect()
    assert actual.n_points < 150 / bin_share
    assert_auc_within_tolerance([actual], {"crowded": (scores, y)}, 0.001, 0.01)


@pytest.mark.parametrize("positive_share", [0.3, 0.0001])
def test_merged_histograms_have_bounded_size_and_rank_error(positive_share):
    scores = make_clustered_scores(2_000_000, positive_share)[0]
    histograms = (
        Histogram(0, batch, np.ones(len(batch), int)) for batch in np.split(scores, 100)
    )
    tiers, values, counts = zip(*merge_histograms(histograms))
    assert sum(map(len, values)) < len(scores) / 10
    binned = np.sort(np.concatenate(values).repeat(np.concatenate(counts)))
    exact = np.sort(scores)
    actual, expected = (
        len(ordered) - ordered.searchsorted(exact) for ordered in (binned, exact)
    )
    np.testing.assert_allclose(actual, expected, rtol=max(tiers) * BIN_FRACTION)


def reference_isotonic(scores, y):
    """Return the distinct scores and their isotonic fit, computed with the max-min formula."""
    distinct, inverse = np.unique_inverse(scores)
    n, positives = (
        np.append(0, np.bincount(inverse, weights).cumsum())
        for weights in (None, y > 0)
    )
    means = (positives[1:] - positives[:-1, None]) / (n[1:] - n[:-1, None]).clip(1)
    suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return distinct, np.triu(suffix_min).max(axis=0)


def test_isotonic_fit_is_independent_of_range_partitioning(spark, scorers):
    df = make_scored_df(spark, scorers)
    partitioned_fit = fit_isotonic(df, "scorer", rows_per_range=df.count() // 300)
    assert_same_rows(partitioned_fit, fit_isotonic(df, "scorer"))


def test_bootstrap_interval_matches_stratified_row_resampling(spark, scorers):
    subset = {
        name: [values[:800] for values in scorers[name]]
        for name in ("smooth", "tied", "rare")
    }
    perfect = (np.arange(600.0), np.repeat([-1.0, 1.0], 300))
    df = make_scored_df(spark, {**subset, "perfect": perfect})

    def compute_intervals(scored_df):
        return bootstrap_roc_interval(
            compute_threshold_counts(scored_df, ["scorer"]),
            ["scorer"],
            points_per_stretch=100,
        )

    assert_same_rows(compute_intervals(df), compute_intervals(df.repartition(3)))
    actual = {row.scorer: row for row in compute_intervals(df).collect()}
    assert actual["perfect"].roc_low == pytest.approx(1.0, abs=1e-12)
    rng = np.random.default_rng(2)
    for name, (scores, y) in subset.items():
        class_indices = [np.flatnonzero(y == label) for label in (1, -1)]
        resamples = (
            np.hstack([rng.choice(c, len(c)) for c in class_indices])
            for _ in range(2000)
        )
        aucs = [roc_area(scores[indices], y[indices]) for indices in resamples]
        bounds = actual[name].roc_low, actual[name].roc_high
        assert actual[name].std_error == pytest.approx(np.std(aucs), rel=0.15)
        assert bounds == pytest.approx(
            np.quantile(aucs, [0.025, 0.975]), abs=0.7 * np.std(aucs)
        )
