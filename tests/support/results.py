"""Helpers for fetching and comparing query results."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def duckdb_result(dataset_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalise_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of normalised tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(tuple(map(_normalise_value, row)) for row in values)


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus: {extra[:4]}\nlacking: {missing[:4]}"


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
