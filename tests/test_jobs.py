"""End-to-end tests for the CLI and training jobs, from input files to saved models."""

import numpy as np
import pandas as pd
import pytest

from hingeline.cli import main
from hingeline.scoring.kernel_machines import KernelMachines
from hingeline.scoring.linear import score_linear
from hingeline.sources.tables import read_table
from tests.brute_force import (
    KERNELS,
    deviations,
    fit_kernel_svm,
    fit_logistic,
    make_synthetic_points,
    pr_area,
    roc_area,
)

# A third of the training rows are duplicates of a single row.
TRAIN = make_synthetic_points(400).where(np.r_[0:400, [7] * 200])
TEST = make_synthetic_points(300, seed=1)

# Synthetic CSV lines that are deliberately invalid.
BAD_LINES = [
    "1,2,3",
    "1,NaN,1,1,1,0",
    "1,1,1,1,1,9",
    "1,1,word,1,1,0",
    "row_id,b,a,c,d,Crime",
]


@pytest.fixture
def paths(tmp_path):
    for name, points in (("train", TRAIN), ("test", TEST)):
        lines = [
            ",".join(map(str, [row_id, *x, int(y > 0)]))
            for row_id, x, y in zip(*points)
        ]
        text = "\n".join(["row_id,a,b,c,d,Crime", *lines, "", *BAD_LINES])
        (tmp_path / f"{name}.csv").write_text(text)
    return [str(tmp_path / name) for name in ("train.csv", "test.csv", "model")]


def cross_validate_auc(fit):
    folds = TRAIN.folds()
    splits = (
        (TRAIN.where(folds != fold), TRAIN.where(folds == fold)) for fold in range(5)
    )
    return np.mean(
        [roc_area(fit(train).scores(holdout.x), holdout.y) for train, holdout in splits]
    )


def assert_reports_saved_model(rows, scored_df):
    assert [row.grid_no for row in rows] == list(range(len(rows)))
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.cv_roc)
    ]
    scores = scored_df.orderBy("row_id").toPandas().score.to_numpy()
    expected = (
        roc_area(scores, TEST.y),
        pr_area(scores, TEST.y),
        len(TRAIN.y),
        len(TEST.y),
    )
    for row in rows:
        assert (row.roc_area, row.pr_area, row.n_train, row.n_test) == pytest.approx(
            expected
        )
    return scores


def test_cli_logistic_regression_matches_reference(spark, paths, tmp_path):
    report_path = str(tmp_path / "report")
    rejects_path = str(tmp_path / "rejects")
    main(
        [
            "logistic-regression",
            *paths,
            "--output",
            report_path,
            "--rejects",
            rejects_path,
        ]
    )
    rows = spark.read.parquet(report_path).orderBy("grid_no").collect()
    assert len(rows) == 25
    for row in rows:
        expected_auc = cross_validate_auc(
            lambda points, row=row: fit_logistic(points, row.reg, row.mix)
        )
        assert row.cv_roc == pytest.approx(expected_auc)
    models_df = read_table(spark, paths[2], "linear_models")
    scores = assert_reports_saved_model(
        rows, score_linear(TEST.frame(spark), models_df, 4)
    )
    best = next(row for row in rows if row.is_best)
    assert scores == pytest.approx(
        fit_logistic(TRAIN, best.reg, best.mix).scores(TEST.x), abs=1e-4
    )
    rejected = [row.line for row in spark.read.parquet(rejects_path).collect()]
    assert sorted(rejected) == sorted(BAD_LINES * 2)


def test_cli_kernel_svm_handles_tables_without_row_ids(spark, tmp_path):
    train_path, test_path, model_path, report_path = (
        str(tmp_path / n) for n in ("train", "test", "model", "report")
    )
    for path, points in ((train_path, TRAIN), (test_path, TEST)):
        pd.DataFrame(
            {"Crime": points.y > 0, **dict(zip("abcd", points.x.T))}
        ).to_parquet(path)
    options = "--label-col Crime --kernel polynomial --steps 30 --test-rows 50".split()
    main(
        [
            "kernel-svm",
            train_path,
            test_path,
            *options,
            "--model",
            model_path,
            "--output",
            report_path,
        ]
    )
    weights, _ = fit_kernel_svm(TRAIN, KERNELS["polynomial"], 0.2, 30, 1)
    scores = KERNELS["polynomial"](TEST.x, TRAIN.x) @ weights
    report = spark.read.parquet(report_path).first()
    assert (report.n_scored, report.sum_residual) == pytest.approx(
        (50, (scores - TEST.y)[:50].sum())
    )
    rescored_df = (
        KernelMachines.load(spark, model_path)
        .score(TEST.frame(spark))
        .orderBy("row_id")
    )
    assert rescored_df.toPandas().score.to_numpy() == pytest.approx(scores)


def test_cli_ingest_writes_valid_and_rejected_rows(spark, paths, tmp_path):
    main(["ingest", *paths, "--output", str(tmp_path / "report")])
    counts = {
        dataset: [spark.read.parquet(path).count() for path in output_paths]
        for dataset, *output_paths in spark.read.parquet(
            str(tmp_path / "report")
        ).collect()
    }
    assert counts == {"train": [len(TRAIN.y), 5], "test": [len(TEST.y), 5]}


def test_cli_runs_predefined_query(spark, small_data, capsys):
    main(["query", "zero_one_loss", small_data])
    assert "zero_one_loss" in capsys.readouterr().out
