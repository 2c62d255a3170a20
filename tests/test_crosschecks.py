"""Cross-check every query that has a SQL equivalent against DuckDB."""

import pytest

from ordermill.catalog import discover_queries
from ordermill.crosscheck import build_crosscheck_sql, statements
from tests.support.results import assert_same_rows, duckdb_result


@pytest.mark.parametrize("dataset", ["awkward", "small"])
@pytest.mark.parametrize(
    "query", [name for name in discover_queries() if name in statements()]
)
def test_query_matches_crosscheck_sql(query, dataset, folder, result):
    expected = duckdb_result(folder, build_crosscheck_sql(query))

    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    if dataset == "awkward":
        assert expected.num_rows > 0
