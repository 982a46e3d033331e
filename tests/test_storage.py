"""Tests for atomic commits and scratch paths in the shared folder."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from matchlake.errors import ConcurrentCommitError
from matchlake.storage.partitions import by_time
from matchlake.storage.scratch import SHARED_FOLDER_SETTING, new_scratch_path
from matchlake.storage.store import Store
from tests.odd_rows import T
from tests.support import make_df, rows, values


def make_stub_session(master, conf):
    """Build a minimal SparkSession stub for resolving a scratch folder."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_unwritten_model_table_reads_as_empty(store):
    assert "likes" not in store.current()
    assert rows(store.current()["likes"]) == []
    with pytest.raises(KeyError):
        store.current()["no such report"]


def test_deleted_row_id_is_not_reused(make_data):
    store = make_data(messages=[(1,), (9,)]).sandbox("messages")
    for _ in range(2):
        store.save("delete", messages=store.current()["messages"].filter("id = 1"))
    assert store.begin().last_id("messages") == 9


def test_partitioned_table_without_rows_reads_as_empty(spark, store):
    txn = store.begin()
    txn.partition("messages", by_time("zeitstempel"))
    txn.append("messages", txn["messages"])
    assert rows(txn.commit("nothing")["messages"]) == []
    assert (
        rows(
            store.begin().near(
                "messages", make_df(spark, "zeitstempel timestamp", [(T,)])
            )
        )
        == []
    )


def test_failed_write_aborts_entire_commit(spark, store):
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("string").alias("text")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.save("job", fine=spark.range(3), failing=failing_df)
    assert list(store.current()) == []


def test_second_concurrent_commit_is_rejected(spark, store):
    stale_txn = store.begin()
    stale_txn.replace("numbers", spark.range(1))
    store.save("faster", numbers=spark.range(2))
    with pytest.raises(ConcurrentCommitError):
        stale_txn.commit("slower")
    assert store.current()["numbers"].count() == 2


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.save("job", numbers=spark.range(2))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "a copy"))
    )
    assert all(
        "copy/data" in file for file in copied_store.current()["numbers"].inputFiles()
    )
    assert values(copied_store.current()["numbers"], "id") == [0, 1]


def test_cluster_requires_shared_folder_setting():
    configured_session = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "test").startswith(
        "hdfs:///shared/matchlake-test-"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(make_stub_session("yarn", {}), "test")
