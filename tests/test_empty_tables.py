"""Test that queries on empty tables return empty results instead of failing."""

import pytest

from ordermill.catalog import discover_queries

# These queries return one row per column, view, table or constraint, regardless of the data.
FIXED_ROW_COUNTS = {
    "init_tables": 18,
    "publish_views": 5,
    "pipeline_end_to_end": 5,
    "compact_tables": 3,
    "stored_constraint_audit": 29,
    "legacy_constraint_audit": 29,
}


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("query", discover_queries())
def test_query_on_empty_tables(query, result):
    assert result.num_rows == FIXED_ROW_COUNTS.get(query, 0)
