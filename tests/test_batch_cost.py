"""Batch cost scales with affected rows: stored rows are not shuffled or rescanned. All user data is synthetic."""

import re
from functools import partial
from statistics import median
from threading import Event

import pytest
from pyspark.sql import Observation

from matchlake.model import USERS
from matchlake.operators import joins, keys
from matchlake.operators.bloom import BloomFilter
from matchlake.operators.ids import assign_ids, number_rows
from matchlake.operators.merge import with_defaults
from matchlake.plans.entities import bucket_users, update_users
from matchlake.plans.profiles import load_profiles
from matchlake.storage import buckets, tally
from matchlake.storage.store import Store
from tests.support import (
    NOW,
    final_plan,
    make_df,
    rows,
    settings,
    user,
    collect_job_metrics,
)

OPTIMIZATIONS_DISABLED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_users(spark, count):
    return with_defaults(
        spark.range(1, count + 1).selectExpr(
            "id", "concat('u', id, '@x.test') AS email"
        ),
        USERS,
        NOW,
    )


@pytest.fixture
def bucketed(spark, tmp_path):
    """Return a store with 20,000 bucketed users at a path that requires quoting."""
    store = Store(spark, str(tmp_path / "the app's store"))
    txn = store.begin()
    txn.replace("nutzer", make_users(spark, 20_000))
    bucket_users(txn)
    txn.commit("fill")
    return store


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    stored_df = spark.range(200_000).selectExpr(
        "int(id % 1000) AS owner", "string(id) AS name", "id"
    )
    keys_df = stored_df.filter("id % 10 = 0").selectExpr(
        "bigint(owner) AS owner", "name"
    )
    filtered_df = BloomFilter.of(keys_df, 20_000).passing(stored_df)
    assert (
        filtered_df.columns == stored_df.columns
        and "Exchange hashpartitioning" not in final_plan(filtered_df)
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_000 + 0.01 * 180_000

    small_filter_df = BloomFilter.of(keys_df, 20_000, max_bytes=16_384).passing(
        stored_df
    )
    assert (
        small_filter_df.filter("id % 10 = 0").count() == 20_000
        and small_filter_df.count() < 40_000
    )
    assert BloomFilter.of(keys_df, 20_000, max_bytes=4000) is None
    assert (
        joins.filter_by_keys(stored_df, *joins.measured(keys_df), max_bytes=0).count()
        == 20_000
    )


def test_merge_does_not_shuffle_bucketed_users(spark, bucketed):
    for town, ids in (("Wien", [5]), ("Graz", [6, 7]), ("Linz", range(7, 200))):
        before = bucketed.current()
        updates = make_df(spark, "id long, ort string", [(n, town) for n in ids])
        txn = bucketed.begin()
        with settings(spark, OPTIMIZATIONS_DISABLED_CONF):
            update_users(txn, updates, ["ort"], joins.prefilter(updates.select("id")))
            plan = final_plan(txn["nutzer"])
            assert collect_job_metrics(
                spark, partial(txn.commit, "move")
            ).shuffled_rows == len(ids)
        assert (
            "Bucketed: true" in plan
            and len(re.findall("Exchange hashpartitioning", plan)) == 1
        )
        assert len(
            {*before["nutzer"].inputFiles()}
            - {*bucketed.current()["nutzer"].inputFiles()}
        ) <= len(ids)
    town_counts = bucketed.current()["nutzer"].groupBy("ort").count()
    assert rows(town_counts) == [
        (None, 19_805),
        ("Graz", 1),
        ("Linz", 193),
        ("Wien", 1),
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_size_observed_during_write_is_correct_and_needs_no_extra_job(spark):
    names = spark.range(100).selectExpr("id", "if(id < 10, NULL, 'abc') AS name")
    assert joins.measured(names)[1] == (100, 100 * 24 + 90 * 3)
    assert joins.measured(names.filter("false"))[1] == (0, 0)
    assert (
        collect_job_metrics(spark, partial(joins.materialize_for_join, names)).jobs
        == collect_job_metrics(spark, names.checkpoint).jobs
    )


def test_metrics_are_computed_from_written_rows_when_observation_times_out(
    spark, store, monkeypatch
):
    test_finished = Event()
    monkeypatch.setattr(
        Observation, "get", property(lambda _: test_finished.wait() and {})
    )
    monkeypatch.setattr(tally, "PATIENCE_SECONDS", 0.01)
    assert joins.measured(spark.range(100))[1] == (100, 1600)
    store.save("write", likes=make_df(spark, "likes", [(3, 8)]))
    assert store.begin().last_id("nutzer") == 8
    test_finished.set()


def test_number_rows_recounts_only_with_multiple_partitions(spark):
    descending_df = spark.range(500).selectExpr("-id AS key")
    add_ids = partial(number_rows, descending_df, ["key"], after=10)
    expected = [(key, 510 + key) for key in range(-499, 1)]
    assert (
        collect_job_metrics(spark, add_ids).jobs
        == collect_job_metrics(spark, descending_df.sort("key").checkpoint).jobs
    )
    assert rows(add_ids()) == expected
    with settings(spark, OPTIMIZATIONS_DISABLED_CONF):
        assert rows(add_ids()) == expected


def test_assign_ids_resolves_existing_ids_in_one_shuffle(spark):
    labels_df = spark.range(9000).selectExpr(
        "element_at(array('a', 'b', NULL), int(id % 3) + 1)"
    )
    lookup_df = make_df(
        spark,
        "label string, id long",
        [("a", 7), ("a", 4), ("b", 5), ("unused", 6), (None, 8)],
    )
    metrics = collect_job_metrics(spark, partial(assign_ids, labels_df, lookup_df, 8))
    assert metrics.jobs == 2 and metrics.shuffled_rows < 500
    assert rows(assign_ids(labels_df, lookup_df, 8).ids) == [
        ("a", 4, False),
        ("b", 5, False),
    ]


def test_max_id_is_recomputed_only_once_after_importing_files(spark, make_data, store):
    store.save(
        "write",
        nutzer=make_df(spark, "nutzer", [user(3)]),
        likes=make_df(spark, "likes", [(3, 8)]),
    )
    assert (
        collect_job_metrics(spark, partial(store.begin().last_id, "nutzer")).jobs == 0
    )
    assert store.begin().last_id("nutzer") == 8

    make_data(messages=[(1, 3, 12)]).adopt_into(store, "messages")
    txn = store.begin()
    assert txn.last_id("nutzer") == 12
    txn.commit("search")
    assert (
        collect_job_metrics(spark, partial(store.begin().last_id, "nutzer")).jobs == 0
    )
    assert store.begin().last_id("nutzer") == 12
