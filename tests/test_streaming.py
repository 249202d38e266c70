"""Test that streaming jobs match batch results despite out-of-order rows and replayed batches."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from hingeline.functions.kernels import Kernel
from hingeline.learning.kernel_svm import SvmRun
from hingeline.plans.inputs import read_holdout
from hingeline.sources.tables import create_local_dataframe, read_table
from hingeline.streaming import kernel_svm, logistic, scaler
from hingeline.streaming.batches import read_parquet_stream
from tests.brute_force import deviations, fit_logistic, read_points, roc_area


def remove_batch_commit(state_dir: str, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(state_dir, "checkpoint", "commits", name).unlink()


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table as two shuffled halves and an empty file, restarting the job for each."""

    def run(data_dir, table_name, start_query):
        input_dir = tmp_path / "inbox"
        state_dir = str(tmp_path / "state")
        input_dir.mkdir()
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        order = np.random.default_rng(0).permutation(len(table))
        schema = read_table(spark, data_dir, table_name).schema
        for batch_id, indices in enumerate(
            np.split(order, [len(table) // 2, len(table)])
        ):
            pq.write_table(table.take(indices), input_dir / f"{batch_id}.parquet")
            start_query(
                read_parquet_stream(spark, str(input_dir), schema), path=state_dir
            ).awaitTermination()
            if batch_id == 0:
                remove_batch_commit(state_dir, 0)
        return state_dir

    return run


def test_query_keeps_running_with_trigger_interval(spark, small_data, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    input_dir.mkdir()
    train_df = read_table(spark, small_data, "crime_train")
    num_valid = len(read_points(small_data, "crime_train").y)
    stream_df = read_parquet_stream(spark, str(input_dir), train_df.schema)
    query = scaler.start_scaler_updates(
        stream_df, state_dir, interval="200 milliseconds"
    )
    try:
        for num_appends in (1, 2):
            train_df.write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert (
                scaler.read_scaler_statistics(spark, state_dir).first().n
                == num_appends * num_valid
            )
    finally:
        query.stop()


def test_streaming_logistic_model_approximates_batch_fit(spark, medium_data, replay):
    state_dir = replay(medium_data, "crime_train", logistic.start_logistic_updates)
    holdout_df = read_holdout(spark, medium_data).labeled("row_id")
    actual = (
        logistic.score_with_current_model(holdout_df, state_dir)
        .orderBy("row_id")
        .toPandas()
    )
    train = read_points(medium_data, "crime_train")
    test = read_points(medium_data, "crime_test")
    expected = fit_logistic(train, 0.0, 0.0).scores(test.x)
    assert set(actual.n_train) == {len(train.y)}
    assert np.abs(actual.score - expected).mean() < 0.01
    assert roc_area(actual.score, test.y) == pytest.approx(
        roc_area(expected, test.y), abs=0.001
    )


def test_streaming_kernel_svm_respects_prototype_budget(spark, medium_data, replay):
    run = SvmRun(Kernel("RBF", sigma=3.0), reg=0.001)
    start_query = partial(kernel_svm.start_kernel_svm_updates, run=run, budget=60)
    state_dir = replay(medium_data, "crime_train", start_query)
    model = kernel_svm.read_kernel_svm(spark, run.kernel, state_dir)
    train = read_points(medium_data, "crime_train")
    prototypes = model.prototypes.collect()
    assert len(prototypes) == 60
    for row in prototypes:
        assert [row.coords] == train.x[train.ids == row.proto_id].tolist()
        assert row.n_train == len(train.y)
    scored = model.score(read_holdout(spark, medium_data).labeled()).toPandas()
    assert roc_area(scored.score, scored.y) > 0.78


def deliver_in_order(spark, tmp_path, batches, start_query):
    """Stream each list of ``(feature, label)`` as a micro-batch and return the state directory."""
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    for batch_id, batch in enumerate(batches):
        rows = [(1000 * batch_id + index, *row) for index, row in enumerate(batch)]
        df = create_local_dataframe(spark, rows, "row_id long, f double, crime int")
        df.coalesce(1).write.parquet(input_dir, mode="append")
        start_query(
            read_parquet_stream(spark, input_dir, df.schema), path=state_dir
        ).awaitTermination()
    return state_dir


def test_logistic_model_recovers_from_constant_single_class_first_batch(
    spark, tmp_path
):
    batches = [[(None, 1)], [(5.0, 0)] * 3, [(1.0, 1), (4.0, 0)] * 20]
    state_dir = deliver_in_order(
        spark, tmp_path, batches, logistic.start_logistic_updates
    )
    points_df = create_local_dataframe(spark, [[[1.0]], [[4.0]]], "x array<double>")
    positive, negative = logistic.score_with_current_model(
        points_df, state_dir
    ).collect()
    assert (
        positive.n_train,
        positive.probability > 0.8,
        negative.probability < 0.2,
    ) == (43, True, True)


def test_batch_without_margin_violations_adds_no_prototypes(spark, tmp_path):
    run = SvmRun(Kernel("linear"), reg=0.01)
    batches = [[(1.0, 1), (-1.0, 0)], [(9.0, 1), (-9.0, 0)]]
    start_query = partial(kernel_svm.start_kernel_svm_updates, run=run)
    state_dir = deliver_in_order(spark, tmp_path, batches, start_query)
    prototypes = kernel_svm.read_kernel_svm(
        spark, run.kernel, state_dir
    ).prototypes.collect()
    assert sorted((row.proto_id, row.n_train) for row in prototypes) == [(0, 4), (1, 4)]
