"""Test the generic operators against plain Python reference implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlake.model import LIKES, PICTURES
from matchlake.operators import graph, ids, joins, merge, windows
from tests.support import NOW, final_plan, make_df, rows, settings, user

SMALL_DATA_SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_rows_are_numbered_in_order_across_partitions(spark):
    shuffled_df = spark.range(500).selectExpr("id * 7919 % 500 AS rank").repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ids.number_rows(shuffled_df, ["rank"], after=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df) == [(rank, 2**40 + rank + 1) for rank in range(500)]


def test_assign_ids_keeps_existing_ids_and_allocates_new_ids_sequentially(spark):
    labels_df = make_df(
        spark, "label string", [("b",), ("z",), (None,), ("a",), ("z",)]
    )
    assigned = ids.assign_ids(
        labels_df,
        make_df(spark, "label string, id bigint", [("b", 3), ("c", 4)]),
        after=9,
    )
    assert rows(assigned.ids) == [("a", 10, True), ("b", 3, False), ("z", 11, True)]
    assert (assigned.known, assigned.new) == (1, 2)


def test_max_id_includes_dangling_foreign_keys(make_data):
    assert (
        ids.get_max_id(make_data(nutzer=[user(3)], messages=[(99, 3, 8)]), "nutzer")
        == 8
    )


def test_merges_follow_source_order_regardless_of_partitioning(spark):
    records = [("k", 1, None, "1"), ("k", 2, "B", "2"), ("k", 3, "A", None)]
    shuffled_df = make_df(
        spark, "key string, seq int, name string, phone string", records[::-1]
    ).repartition(3)
    latest_df = shuffled_df.groupBy("key").agg(
        *(merge.last_value(name, col("seq")) for name in ("name", "phone"))
    )
    assert rows(latest_df) == [("k", "A", "2")]
    assert rows(
        merge.first_per_key(shuffled_df, ["key"], ["seq"], count_as="rivals")
    ) == [(*records[0], 3)]


def test_defaults_fill_only_missing_columns(spark):
    likes_df = make_df(spark, "liker_id bigint, liked_nutzer_id bigint", [(1, 2)])
    assert rows(merge.with_defaults(likes_df, LIKES, NOW)) == [(1, 2, None, NOW)]
    assert rows(merge.with_defaults(make_df(spark, "likes", [(1, 2)]), LIKES, NOW)) == [
        (1, 2, None, None)
    ]
    assert rows(
        merge.with_defaults(spark.range(1), PICTURES, NOW), "ist_profilbild"
    ) == [(False,)]


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    events = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts = events.groupBy("key").count()
    with settings(spark, SMALL_DATA_SKEW_CONF):
        plain_plan, lookup_plan = (
            final_plan(
                joined.groupBy("key").agg(F.max("value"), F.max("count")).limit(1)
            )
            for joined in (
                events.join(counts, "key", "left"),
                joins.lookup_join(events, counts, "key"),
            )
        )
    assert "skew=true" not in plain_plan
    assert "skew=true" in lookup_plan


def test_lookup_join_is_null_safe_only_with_match_nulls(spark):
    left = make_df(spark, "key int", [(None,), (1,)])
    right = make_df(spark, "key int, value int", [(None, 7), (1, 8)])
    assert rows(joins.lookup_join(left, right, "key")) == [(None, None), (1, 8)]
    assert rows(joins.lookup_join(left, right, "key", match_nulls=True)) == [
        (None, 7),
        (1, 8),
    ]


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(160, True), (159, False)])
def test_broadcasts_only_within_size_threshold(spark, max_bytes, broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = joins.lookup_join(
            spark.range(100),
            joins.broadcast_if_small(spark.range(10), max_bytes),
            "id",
            "inner",
        )
        assert ("Broadcast" in final_plan(joined)) is broadcast


@pytest.mark.parametrize("max_bytes", [32, 31])
def test_prefilter_drops_unmatched_rows_with_or_without_broadcast(spark, max_bytes):
    assert rows(
        spark.range(5).transform(joins.prefilter(spark.range(2), max_bytes))
    ) == [(0,), (1,)]


def test_star_edges_link_rows_sharing_a_key_to_min_id(spark):
    keyed_df = make_df(
        spark,
        "id bigint, key string",
        [*((n, "hot") for n in range(50)), (60, "alone"), (61,), (62,)],
    )
    assert rows(graph.build_star_edges(keyed_df)) == [(n, 0) for n in range(1, 50)]


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = windows.top_per_group(
        spark.range(100, numPartitions=4).withColumn("g", col("id") % 2),
        ["g"],
        ["id"],
        2,
    )
    assert "Partial" in final_plan(top_df).split("Exchange")[-1]
    assert rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]


@pytest.mark.parametrize("max_group_rows", [20, 10_000])
def test_windows_are_exact_with_or_without_group_splitting(spark, max_group_rows):
    rng = random.Random(1)
    sizes = {None: 150, "hot": 300, "one": 1, "small": 9}
    records = [
        (group, step, rng.randint(-5, 5))
        for group, size in sizes.items()
        for step in range(size)
    ]
    df = make_df(
        spark, "g string, step int, amount int", rng.sample(records, len(records))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        previous = rows(
            windows.with_previous(df, ["g"], ["step"], ["amount"], max_group_rows)
        )
        totals = rows(
            windows.with_running_total(
                df, ["g"], ["step"], col("amount"), "total", max_group_rows
            )
        )

    groups = [
        [amount for *_, amount in group]
        for _, group in groupby(records, lambda record: record[0])
    ]
    assert [row[-1] and row[-1]["amount"] for row in previous] == [
        a for group in groups for a in [None, *group[:-1]]
    ]
    assert [row[-1] for row in totals] == [
        total for group in groups for total in accumulate(group)
    ]


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, node + 1) for node in range(1_000, 1_300)),
        *((2_100, leaf) for leaf in range(2_000, 2_101)),
        *(
            (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300))
            for _ in range(170)
        ),
        (5_000, 5_000),
    ]
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = graph.connected_components(
            make_df(spark, "a bigint, b bigint", edges * 2).repartition(8)
        )
    assert rows(result_df) == sorted(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )


def test_page_rank_with_chunked_hub_and_dangling_nodes(spark):
    nodes = range(30)
    edges = [
        *((0, target) for target in range(1, 25)),
        *((node, node * 3 % 29) for node in range(1, 12)),
    ]
    adjacency = {
        node: [target for source, target in edges if source == node] or nodes
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 30)
    for _ in range(3):
        scores = {
            node: 0.2 / 30
            + 0.8
            * sum(
                scores[source] / len(targets)
                for source, targets in adjacency.items()
                if node in targets
            )
            for node in nodes
        }
    result_df = graph.page_rank(
        spark.range(30),
        make_df(spark, "a bigint, b bigint", edges),
        3,
        0.8,
        edges_per_chunk=4,
    )
    assert dict(rows(result_df)) == pytest.approx(scores)
