"""Test that index lookups by row number match the equivalent join. All user data is synthetic."""

from functools import partial

import pytest

from matchlake.operators import keys
from matchlake.operators.number_index import NumberIndex
from tests.support import final_plan, rows


def test_index_lookup_matches_join_without_shuffle(spark):
    numbered_df = spark.range(900).selectExpr(
        "shiftleft(id div 300, 33) + id % 300 AS number", "id"
    )
    entries = numbered_df.filter("id < 130 OR id % 7 < 3").selectExpr(
        "number", "nullif(-id, -63) AS value"
    )
    result_df = NumberIndex.of(entries.repartition(5), 900).attach(numbered_df)
    assert "Exchange hashpartitioning" not in final_plan(result_df)
    assert rows(result_df) == rows(numbered_df.join(entries, "number"))
    assert rows(NumberIndex.of(entries.filter("false"), 900).attach(numbered_df)) == []
    assert NumberIndex.of(entries, 900, max_bytes=4000) is None


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_edges_resolve_to_user_ids_with_or_without_index(spark, monkeypatch, max_bytes):
    users = spark.range(40).selectExpr("id", "concat('u', id, '@x.test') AS email")
    owner_expr = "concat(' U', nullif(id div 3 % 50, 7), '@x.test') AS owner"
    edges = spark.range(600).selectExpr("id AS edge", "id div 3 AS record", owner_expr)
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(NumberIndex, "of", partial(NumberIndex.of, max_bytes=max_bytes))
    resolved = keys.resolve_edges(
        edges, 600, users, "edge", {"owner": ("record", 200)}, from_id="owner"
    )
    assert rows(resolved) == rows(
        keys.resolve_users(edges, keys.build_user_lookup(users), from_id="owner")
    )
