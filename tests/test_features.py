"""Test feature selection, validation and scaling."""

import math
from decimal import Decimal

import pytest

from hingeline.operators.features import (
    get_feature_columns,
    to_labeled_points,
    split_features_and_label,
    filter_invalid_rows,
)
from hingeline.operators.validation import build_column_report
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import quarantine_rows
from tests.brute_force import deviations


@pytest.fixture
def table(spark):
    rows = [
        (1, 0.1, True, Decimal("1.50"), 1),
        (2, 2.0, False, Decimal("0.00"), 0),
        (3, 3.0, False, Decimal("0.00"), -1),
        (4, math.nan, True, Decimal("0.00"), 9),
        (5, -math.inf, True, Decimal("0.00"), 1),
        (6, 1.0, None, Decimal("0.00"), 1),
        (7, 1.0, True, Decimal("0.00"), 9),
        (8, 1.0, True, Decimal("0.00"), None),
    ]
    schema = (
        "row_id long, `wind.speed` float, open boolean, fare decimal(4, 2), crime int"
    )
    return create_local_dataframe(spark, rows, schema)


def test_labeled_points_have_double_features_and_signed_labels(table):
    assert sorted(map(tuple, to_labeled_points(table).collect())) == [
        (1, [0.10000000149011612, 1.0, 1.5], 1.0),
        (2, [2.0, 0.0, 0.0], -1.0),
        (3, [3.0, 0.0, 0.0], -1.0),
    ]


def test_invalid_rows_are_quarantined_with_reason(spark, table, tmp_path):
    path = str(tmp_path / "rejects")
    assert quarantine_rows(filter_invalid_rows(table), "rows", path) == 5
    reasons = dict(spark.read.parquet(path).select("row_id", "reason").collect())
    assert reasons == dict.fromkeys([4, 5, 6], "bad_feature") | dict.fromkeys(
        [7, 8], "bad_label"
    )


def test_label_defaults_to_last_column_unless_specified(table):
    assert split_features_and_label(table).columns[1:] == [
        "wind.speed",
        "open",
        "fare",
        "label",
    ]
    assert split_features_and_label(table, "open").columns[2:] == [
        "fare",
        "crime",
        "label",
    ]


def test_rejects_string_and_missing_feature_columns(table):
    with pytest.raises(TypeError, match="note"):
        get_feature_columns(table.selectExpr("*", "'1' AS note"))
    with pytest.raises(ValueError, match="absent"):
        to_labeled_points(table, features=["absent"])


def test_column_report_handles_empty_table(table):
    report = build_column_report(table.limit(0)).collect()
    assert [(row.n_valid, row.mean, row.is_constant) for row in report] == [
        (0, None, False)
    ] * 4
