"""Test physical plan properties that results and timings on small inputs would not reveal."""

import pytest

from hingeline.operators.ordering import add_running_totals
from hingeline.plans import evaluation, preparation, saved_models
from hingeline.sources.tables import read_table

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data, plan_of):
    kfold_plan = plan_of(preparation.kfold_assign(spark, small_data))
    assert "ReadSchema: struct<row_id:bigint>" in kfold_plan
    loss_plan = plan_of(evaluation.zero_one_loss(spark, small_data))
    assert (
        "ReadSchema: struct<case_id:bigint,scorer:string,score:double,crime:int>"
        in loss_plan
    )
    assert "In(crime" in loss_plan
    assert "LessThanOrEqual(row_id" in plan_of(
        preparation.head_subset(spark, small_data)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    assert "10, Partial" in plan_of(saved_models.daily_top_stations(spark, small_data))


def test_running_totals_shuffle_input_once_with_broadcast_disabled(spark, plan_of):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id", "1 AS amount")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(
            add_running_totals(df, ["key"], "id", ["amount"], rows_per_range=50)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        plan.count("Arguments: hashpartitioning(_piece")
        == plan.count("hashpartitioning")
        == 2
    )
