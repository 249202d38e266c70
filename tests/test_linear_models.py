"""Test linear models trained in shared data passes against reference solvers and MLlib."""

import numpy as np
import pytest

from hingeline.functions.hashing import assign_fold
from hingeline.learning import shared_passes
from hingeline.learning.linear import Penalty, fit_linear, fit_on_all_cells
from hingeline.learning.packed import PackedPoints
from hingeline.learning.per_group import fit_per_group
from hingeline.learning.resumable_search import ResumableSearch
from tests.brute_force import (
    Linear,
    fit_logistic,
    fit_svm,
    make_synthetic_points,
    roc_area,
)


def assert_is_minimum(model, points, reg, l1_ratio):
    expected = fit_logistic(points, reg, l1_ratio)
    assert model.coefs == pytest.approx(expected.coefs, abs=1e-4)
    assert [coef == 0 for coef in model.coefs] == (expected.coefs == 0).tolist()
    actual = Linear(expected.scales, model.coefs, model.intercept)
    for fitted in (actual, expected):
        objective = fitted.log_loss(points) + fitted.penalty(reg, l1_ratio)
        assert model.objective == pytest.approx(objective, abs=1e-10)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(shared_passes, "MAX_PASSES", 1)
    with pytest.raises(shared_passes.ConvergenceError):
        fit_linear(make_synthetic_points(100).frame(spark), 4, "svm", [Penalty(0.01)])


@pytest.mark.parametrize("rows", [6, 200])
def test_svm_converges_for_all_penalties_even_on_separable_data(spark, rows):
    points = make_synthetic_points(rows, width=6)
    regs = (0.001, 0.1, 10.0)
    fit = fit_linear(
        points.frame(spark).coalesce(2), 6, "svm", [Penalty(reg) for reg in regs]
    )
    for reg, model in zip(regs, fit.models, strict=True):
        assert model.objective == pytest.approx(fit_svm(points, reg)[1], abs=3e-5)


def test_fit_is_stable_with_large_feature_offset(spark):
    points = make_synthetic_points(300)
    shifted = points._replace(x=points.x + [1e8, 0, 0, 0])
    (model,) = fit_linear(
        shifted.frame(spark), 4, "logistic", [Penalty(0.01, 0.5)]
    ).models
    assert model.coefs == pytest.approx(fit_logistic(points, 0.01, 0.5).coefs, abs=1e-5)


def test_fit_is_unaffected_by_cache_eviction_between_passes(spark):
    points = make_synthetic_points(300)
    with PackedPoints(points.frame(spark).repartition(3)) as packed:

        def run_uncached_pass(summarize, merge):
            spark.catalog.clearCache()
            return packed.run_pass(summarize, merge)

        (model,) = fit_on_all_cells(
            run_uncached_pass, 4, "logistic", [Penalty(0.1, 0.1)]
        ).models
    assert_is_minimum(model, points, 0.1, 0.1)


def test_fit_rejects_single_class_input(spark):
    positives_df = make_synthetic_points(50).frame(spark).where("y > 0")
    with pytest.raises(ValueError, match="both classes"):
        fit_linear(positives_df, 4, "logistic", [Penalty(0.1)]).require_models()


def test_oversized_groups_are_fitted_in_shared_passes(spark):
    points = make_synthetic_points(600)
    groups = np.repeat([-1, 2, 3, 4], [300, 200, 60, 40])
    df = points.frame(spark, site=groups).repartition(4)
    models = fit_per_group(df, "site", 4, "logistic", Penalty(0.1, 0.1), 100).collect()
    assert sorted(row.site for row in models) == [-1, 2, 3, 4]
    for row in models:
        assert_is_minimum(row, points.where(groups == row.site), 0.1, 0.1)


def test_resumed_search_skips_completed_fits(spark, tmp_path):
    df = (
        make_synthetic_points(300)
        .frame(spark)
        .withColumn("fold", assign_fold("row_id"))
        .coalesce(2)
    )

    def make_search():
        return ResumableSearch(
            df, 4, "logistic", [Penalty(0.1), Penalty(1.0)], str(tmp_path)
        )

    assert make_search().run(max_fits=3) == 7
    with pytest.raises(RuntimeError, match="not finished"):
        make_search().report()
    assert make_search().run() == make_search().run() == 0
    fits_df = spark.read.parquet(f"{tmp_path}/logistic/fits/*")
    assert fits_df.count() == fits_df.select("reg", "fold").distinct().count() == 10
    assert (
        make_search().best_model().count()
        == len(list(tmp_path.glob("logistic/model/*")))
        == 1
    )
