"""Test temporary Spark session config overrides."""

import pyarrow as pa
import pytest

from hingeline.session import (
    BATCH_BYTES_KEY,
    BATCH_ROWS_KEY,
    limit_batches_by_rows,
    overridden,
)


def test_config_is_restored_after_failure_including_unset_keys(spark):
    keys = "spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"
    original_values = [spark.conf.get(key, None) for key in keys]
    with pytest.raises(KeyError), overridden(spark, dict.fromkeys(keys, 3)):
        assert [spark.conf.get(key) for key in keys] == ["3", "3"]
        raise KeyError
    assert [spark.conf.get(key, None) for key in keys] == [original_values[0], None]


def test_narrow_arrow_batches_are_bounded_without_session_row_limit(spark):
    def get_batch_sizes(batches):
        yield from (pa.record_batch({"id": [len(batch)]}) for batch in batches)

    df = spark.range(25_000, numPartitions=1)
    with overridden(spark, {BATCH_ROWS_KEY: -1, BATCH_BYTES_KEY: 800}):
        with limit_batches_by_rows(spark):
            sizes = df.mapInArrow(get_batch_sizes, "id long").collect()
    assert [row.id for row in sizes] == [10_000, 10_000, 5000]
