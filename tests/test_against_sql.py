"""Check that every query with an equivalent SQL statement matches the DuckDB result."""

import pytest

from newslens.plans import catalog
from tests.support import assert_rows_equal, run_duckdb_query

QUERIES = catalog.queries()
STATEMENTS = catalog.load_sql_statements()
SALTED_QUERIES = [
    "compact_index",
    "drop_false_center_rows",
    "entity_cooccurrence",
    "source_lean_propagation",
    "story_threads",
    "stream_forum_pickups",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_on_sample_tables(spark, tables, name):
    expected = run_duckdb_query(tables, STATEMENTS[name])
    assert len(expected) > 0
    assert_rows_equal(QUERIES[name](spark, tables), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_on_edge_cases(spark, odd_tables, name):
    expected = run_duckdb_query(odd_tables, STATEMENTS[name])
    assert len(expected) > 0
    assert_rows_equal(QUERIES[name](spark, odd_tables), expected)


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_query_matches_duckdb_with_salted_hot_keys(
    spark, odd_tables, as_if_large, name
):
    assert_rows_equal(
        QUERIES[name](spark, odd_tables), run_duckdb_query(odd_tables, STATEMENTS[name])
    )
