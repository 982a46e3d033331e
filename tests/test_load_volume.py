"""Test the shuffle volume of loads when no input is small enough to broadcast. All users and messages are synthetic."""

import pytest
from matchlake.operators import joins, keys
from matchlake.plans import queries
from matchlake.sources.exports import Source, read_activity
from tests.support import (
    final_plan,
    rows,
    settings,
)


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_filters_accounts_by_large_email_set_without_shuffle(spark, monkeypatch):
    users = spark.range(5000).selectExpr("id", "concat('U', id, '@x.test') AS email")
    monkeypatch.setattr(
        keys,
        "measured",
        lambda df: (joins.measured(df)[0], joins.SizeEstimate(500, 2**30)),
    )
    result_df = keys.get_account_email_keys(
        users, among=users.filter("id < 500").select("email")
    )
    assert "Exchange hashpartitioning" not in final_plan(result_df)
    assert rows(result_df.filter("id < 500")) == sorted(
        (f"u{user_id}@x.test", user_id) for user_id in range(500)
    )
    assert result_df.count() < 550


def test_export_with_one_file_per_core_is_parsed_without_repartitioning(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    export_dir = str(tmp_path / "export")
    lines = spark.range(10 * cores, numPartitions=cores).selectExpr(
        "id AS seq", "'a' AS file_name", "'{}' AS doc_json"
    )
    lines.write.parquet(export_dir)
    records = read_activity(spark, Source(export_dir)).records
    assert "Exchange" not in final_plan(records)
    assert rows(records) == rows(lines)
