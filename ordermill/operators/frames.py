"""Helpers for creating, combining and aggregating DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate using SQL expression strings, analogous to `selectExpr`."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill` is true, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill), dfs)


def count_total_rows(dfs: Iterable[DataFrame]) -> int:
    """Return the total row count of the DataFrames, regardless of their schemas."""
    return union_all(df.select() for df in dfs).count()


def all_not_null(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all the columns are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small, single-partition DataFrame without starting a Python worker."""
    records = from_json(lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(records)).limit(len(rows))
