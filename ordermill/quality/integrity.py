"""Audits the curated tables against their constraints, which Parquet does not enforce."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from ordermill.operators.frames import aggregate, all_not_null, union_all
from ordermill.operators.joins import unmatched
from ordermill.quality.validation import get_row_checks
from ordermill.schema import Feeds, Table


def audit_tables(table_dfs: Feeds) -> DataFrame:
    """Return one row per constraint, with its `violation`, `column_names` and `row_count`.

    As in a SQL database, a null violates only its column's NOT NULL constraint.
    """
    return union_all(
        counts.toDF("violation", "column_names", "row_count").selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in table_dfs
        for counts in _count_violations(table, table_dfs)
    )


def _count_violations(table: Table, table_dfs: Feeds) -> Iterator[DataFrame]:
    df = table_dfs[table]
    count_exprs = ", ".join(
        f"('{kind}', '{column}', count_if({condition}))"
        for kind, column, condition in get_row_checks(table)
    )
    yield df.selectExpr(f"inline(array({count_exprs}))")
    yield _count_duplicates(df, table.key, "repeated_keys")
    if table.unique:
        yield _count_duplicates(df, [table.unique], "taken_emails")
    if table.parent:
        join_keys = list(table.parent.key)
        orphans = unmatched(
            df.filter(all_not_null(join_keys)), table_dfs[table.parent], join_keys
        )
        yield orphans.selectExpr(
            "'missing_parents'", f"'{','.join(join_keys)}'", "count(*)"
        )


def _count_duplicates(
    df: DataFrame, columns: Sequence[str], violation: str
) -> DataFrame:
    non_null_df = df.filter(all_not_null(columns))
    duplicates = aggregate(non_null_df, columns, "count(*) AS copies").filter(
        "copies > 1"
    )
    return duplicates.selectExpr(
        f"'{violation}'", f"'{','.join(columns)}'", "coalesce(sum(copies), 0)"
    )
