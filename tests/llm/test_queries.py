"""Test every corpus query on generated, edge-case, dirty and empty tables, against reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest

from matchlake.llm import queries
from matchlake.sql_files import read_sql
from tests.llm.support import EDGE_CASE_CORPUS, TABLE_SCHEMAS
from tests.support import assert_tables_equal

SEARCHES = ["nearest_vectors", "ranked_documents"]
VECTOR_QUERIES = ["whitened_vectors", "vector_groups"]
QUERIES_WITH_SQL = [
    "substring_dedup",
    "line_dedup",
    "lm_scores",
    "benchmark_contamination",
    *SEARCHES,
]
QUERY_NAMES = [
    *QUERIES_WITH_SQL,
    *VECTOR_QUERIES,
    "token_counts",
    "simhash_groups",
    "source_mix",
    "language_id",
    "toxicity_scores",
]
FOLDERS = ["small", "odd", "messy", "empty"]


@pytest.fixture(scope="module")
def results(spark, corpora):
    """Return a function that runs a query on each corpus concurrently and caches the results."""

    @cache
    def run_query(name):
        with ThreadPoolExecutor(len(FOLDERS)) as pool:
            tables = pool.map(
                lambda folder: getattr(queries, name)(spark, corpora[folder]).toArrow(),
                FOLDERS,
            )
        return dict(zip(FOLDERS, tables))

    return run_query


@pytest.mark.parametrize("folder", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, corpora, name, folder):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpora[folder]}/{table}.parquet'"
            )
        assert_tables_equal(
            results(name)[folder], connection.sql(read_sql(name)).to_arrow_table()
        )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_ignores_duplicate_rows_null_ids_and_conflicting_columns(results, name):
    assert_tables_equal(results(name)["messy"], results(name)["odd"])


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_input_returns_no_rows_and_preserves_column_types(results, name):
    assert len(results(name)["empty"]) == 0
    assert results(name)["empty"].schema.types == results(name)["small"].schema.types


@pytest.mark.parametrize(
    "name", sorted({*QUERY_NAMES} - {*SEARCHES, *VECTOR_QUERIES, "source_mix"})
)
def test_each_edge_case_document_yields_one_row_with_no_nulls_except_text(
    results, name
):
    result = results(name)["odd"]
    assert sorted(result["doc_id"].to_pylist()) == [
        row[0] for row in EDGE_CASE_CORPUS["documents"]
    ]
    assert not [
        column
        for column in result.column_names
        if column != "text" and result[column].null_count
    ]
