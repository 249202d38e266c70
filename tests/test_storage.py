"""Test shared directory resolution, commits and upserts."""

import shutil
from functools import partial
from types import SimpleNamespace

import pytest

from hingeline.operators.ordering import latest_per_key
from hingeline.sources.commits import CommitLog
from hingeline.sources.keyed_table import KeyedTable
from hingeline.sources.tables import create_local_dataframe
from hingeline.sources.workspace import get_shared_dir


def make_fake_session(master, checkpoint_dir):
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def add_up(rows):
    return rows.groupBy("key").sum("amount").toDF("key", "amount")


def test_clusters_use_only_shared_storage_for_scratch_tables(monkeypatch):
    monkeypatch.setenv("HINGELINE_LOCAL_SCRATCH", "/own")
    assert (
        get_shared_dir(make_fake_session("local[2]", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert get_shared_dir(make_fake_session("local[2]", None)) == "/own"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        assert get_shared_dir(make_fake_session(master, None)) == "hdfs:///warehouse"


def test_commits_are_ordered_and_idempotent(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "v1.0"))
    assert log.read_latest() is None
    for name, num_rows in (("b", 1), ("a", 2), ("b", 7)):
        log.commit(name, spark.range(num_rows))
    assert list(log.folders()) == ["b", "a"]
    assert (log.read_latest().count(), log.read_all().count()) == (2, 3)
    with pytest.raises(ValueError, match="commit name"):
        log.commit("../elsewhere", spark.range(1))


def test_loads_are_merged_exactly_once_even_after_retention_cleanup(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), add_up)
    expected = {"shared": 0}
    for load_id in range(7):
        rows = [("shared", 2**load_id), (f"k{load_id}", 1)]
        load_df = create_local_dataframe(spark, rows, "key string, amount long")
        table.merge(f"load-{load_id}", load_df)
        table.merge(f"load-{load_id}", load_df)
        expected |= {"shared": expected["shared"] + 2**load_id, f"k{load_id}": 1}
        for folder in table.superseded_folders():
            shutil.rmtree(folder.removeprefix("file:"))
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert list(table.loads.folders()) == ["load-3", "load-5", "load-6"]


def test_failed_merge_preserves_last_committed_state(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), partial(latest_per_key, keys=["id"], version=["rev"])
    )
    table.merge("first", spark.range(4).selectExpr("id", "2 AS rev"))
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('stopped'), 3) AS rev"
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge("second", failing_df)
    assert dict(table.read().collect()) == dict.fromkeys(range(4), 2)
    table.merge("second", spark.range(5).selectExpr("id", "int(id) AS rev"))
    assert dict(table.read().collect()) == {0: 2, 1: 2, 2: 2, 3: 3, 4: 4}
