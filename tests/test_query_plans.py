"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from matchlake.catalog import discover_queries
from matchlake.operators.frames import rebalance_scan
from matchlake.quality.profiling import compute_column_stats
from tests.support import final_plan, rows, settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, folders):
    """Yield a function that returns a query's final physical plan with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: final_plan(QUERIES[name](spark, folders["small"]))


@pytest.mark.parametrize(
    "name",
    [
        "clean_contact_fields",
        "parse_hobby_ratings",
        "check_required_values",
        "check_text_lengths",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize("name", ["source_conflicts", "reconcile_sources"])
def test_each_document_is_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("from_json("), plan.count("from_xml(")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["conversation_summary", "user_activity_summary", "list_violations"]
)
def test_plan_prunes_message_content_and_avoids_cross_joins_and_single_partition(
    plan_of, name
):
    assert not re.search("content#|Cartesian|NestedLoop|SinglePartition", plan_of(name))


def test_messages_by_sender_broadcasts_selected_users(plan_of):
    assert "BroadcastHashJoin [coalesce(sending_nutzer_id" in plan_of(
        "messages_by_sender"
    )


def test_foreign_key_check_avoids_hash_partitioning(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("check_foreign_keys")


def test_rebalance_scan_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" in final_plan(rebalance_scan(spark.range(99, numPartitions=1)))
    assert "Exchange" not in final_plan(
        rebalance_scan(spark.range(99, numPartitions=parallelism + 1))
    )


def test_column_stats_avoid_shuffling_by_table_name_and_casting_to_string(spark):
    df = spark.range(6).selectExpr(
        "nullif(id % 3, 0) AS size", "if(id < 4, 'ab', NULL) AS label"
    )
    stats_df = compute_column_stats({"full": df, "none": df.select("label").limit(0)})
    assert not re.search(
        r"hashpartitioning\(table_name|as string", final_plan(stats_df)
    )
    expected = [
        ("full", "label", 6, 2, 1, 8),
        ("full", "size", 6, 2, 2, None),
        ("none", "label", 0, 0, 0, 0),
    ]
    assert rows(stats_df) == expected
