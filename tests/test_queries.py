"""Run every catalog query on generated, edge-case and empty tables, comparing with reference SQL where available."""

import pytest

from matchlake.catalog import discover_queries
from matchlake.sql_files import read_sql, sql_names
from tests.support import assert_tables_equal, run_sql, started_together

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark, folders):
    with started_together(
        request, lambda name, folder: QUERIES[name](spark, folders[folder]).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(request, results, folders, name, folder):
    result = results[request.node.nodeid].result()
    if name in sql_names():
        assert_tables_equal(result, run_sql(read_sql(name), folders[folder]))


@pytest.mark.parametrize(
    "name", ["hobbies_per_user", "interest_listing", "multi_interest_users"]
)
def test_sorted_report_matches_reference_sql_row_order(spark, folders, name):
    result = QUERIES[name](spark, folders["small"]).collect()
    assert [row.asDict() for row in result] == run_sql(
        read_sql(name), folders["small"]
    ).to_pylist()
