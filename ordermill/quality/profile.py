"""Exact column statistics per batch."""

from pyspark.sql import DataFrame

from ordermill.functions.parsing import as_text
from ordermill.functions.text import sql_string_array
from ordermill.operators.frames import aggregate, count_total_rows, union_all
from ordermill.schema import Feeds, Table
from ordermill.session import scale_partitions_for
from ordermill.storage.scratch import materialize


def _unpivot_columns(table: Table, raw: DataFrame, column_offset: int) -> DataFrame:
    text_exprs = ", ".join(as_text(f"string({column})") for column in table.columns)
    unpivoted_df = raw.selectExpr(
        "batch_date", f"posexplode(array({text_exprs})) AS (place, value)"
    )
    return unpivoted_df.selectExpr(
        f"{column_offset} + place AS column_no", "batch_date", "value"
    )


def profile_columns(feeds: Feeds) -> DataFrame:
    """Compute missing and distinct counts, maximum length and mode per table, batch and column.

    Values are pre-aggregated so that neither a skewed value nor a high-cardinality column
    overloads a single task. Intermediate rows carry a column index, which is much smaller than
    the table and column names added at the end.
    """
    table_names = [table.name for table in feeds for _ in table.columns]
    column_names = [column for table in feeds for column in table.columns]
    unpivoted_df = union_all(
        _unpivot_columns(table, raw, table_names.index(table.name))
        for table, raw in feeds.items()
    )
    value_counts = aggregate(
        unpivoted_df, ["column_no", "batch_date", "value"], "count(*) AS n"
    )
    column_stats = aggregate(
        value_counts,
        ["column_no", "batch_date"],
        "sum(n) AS row_count",
        "sum(IF(value IS NULL, n, 0)) AS missing_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
        "(min(struct(-n, value)) FILTER (WHERE value IS NOT NULL)).value AS top_value",
        "max(IF(value IS NULL, 0, n)) AS top_count",
    )
    profile_df = column_stats.selectExpr(
        f"{sql_string_array(table_names)}[column_no] AS table_name",
        "batch_date",
        f"{sql_string_array(column_names)}[column_no] AS column_name",
        *column_stats.columns[2:],
    )
    max_columns = max(len(table.columns) for table in feeds)
    with scale_partitions_for(
        unpivoted_df.sparkSession, max_columns * count_total_rows(feeds.values())
    ):
        return materialize(profile_df)
