"""Sets up the three curated tables and the five views over them."""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame

from ordermill.analytics.views import VIEWS
from ordermill.concurrency import run_concurrently
from ordermill.functions.money import LINE_REVENUE
from ordermill.functions.text import quoted
from ordermill.operators.frames import count_total_rows, union_all
from ordermill.schema import TABLES, Feeds, Table
from ordermill.sources.dataset import Dataset
from ordermill.storage.layouts import CURATED
from ordermill.storage.warehouse import Warehouse

# Every load sorts a bucket's keys in a single task, so they should fit in that task's memory.
BUCKET_ROWS = 4_000_000

# The SQL expression that is summed to summarise each table and view.
MEASURE_EXPRS = {
    "customers": "CASE WHEN is_active THEN 1 ELSE 0 END",
    "orders": "total_amount",
    "order_items": LINE_REVENUE,
    "vw_daily_metrics": "total_revenue",
    "vw_top_customers": "lifetime_spend",
    "vw_top_skus": "total_revenue",
    "vw_dq_duplicate_emails": "duplicate_count",
    "vw_dq_orphan_orders": "total_amount",
}


def create_tables(warehouse: Warehouse) -> None:
    """Create the curated tables if they do not exist, preserving existing rows."""
    for layout in CURATED.values():
        warehouse.create(layout)


def create_views(warehouse: Warehouse) -> None:
    """Create or replace the five views. They hold no data, so they are always current."""
    qualified_names = {table.name: warehouse.qualified(table.name) for table in TABLES}
    for view, query in VIEWS.items():
        warehouse.create_view(view, query.format(**qualified_names))


def populate_tables(warehouse: Warehouse, table_dfs: Feeds) -> None:
    """Append already curated rows to the tables without validation."""
    tasks = (
        partial(warehouse.append, CURATED[table], df) for table, df in table_dfs.items()
    )
    run_concurrently(warehouse.spark, *tasks)


def create_working_copy(
    dataset: Dataset, tables: Sequence[Table] = TABLES
) -> Warehouse:
    """Create a temporary warehouse with a copy of the dataset's stored tables.

    It uses enough buckets per core to keep each bucket within `BUCKET_ROWS`.
    """
    stored_dfs = {table: dataset.stored(table) for table in tables}
    num_cores = dataset.spark.sparkContext.defaultParallelism
    buckets_per_core = ceil(
        count_total_rows(stored_dfs.values()) / (num_cores * BUCKET_ROWS)
    )
    warehouse = Warehouse.temporary(dataset.spark, num_cores * max(buckets_per_core, 1))
    populate_tables(warehouse, stored_dfs)
    return warehouse


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the catalog metadata of each curated column, along with its table's row count."""
    return union_all(_describe(warehouse, table.name) for table in TABLES)


def _describe(warehouse: Warehouse, table_name: str) -> DataFrame:
    df = warehouse.table(table_name)
    properties = dict(
        warehouse.spark.sql(
            f"SHOW TBLPROPERTIES {warehouse.qualified(table_name)}"
        ).collect()
    )
    required_columns = properties["constraint.required"].split(",")
    key_columns = properties["constraint.primary_key"].split(",")
    column_structs = ", ".join(
        f"""struct({quoted(column)} AS column_name, {position} AS column_position,
            {quoted(data_type)} AS data_type, {column in required_columns} AS required,
            {column in key_columns} AS in_key)"""
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr("count(*) AS row_count").selectExpr(
        f"{quoted(table_name)} AS table_name",
        f"inline(array({column_structs}))",
        "row_count",
    )


def summarise(warehouse: Warehouse, name: str, name_column: str) -> DataFrame:
    """Return the name (as `name_column`), row count and measure total of a table or view."""
    return warehouse.table(name).selectExpr(
        f"'{name}' AS {name_column}",
        "count(*) AS row_count",
        f"CAST(coalesce(sum({MEASURE_EXPRS[name]}), 0) AS decimal(38,2)) AS measure_total",
    )


def summarise_views(warehouse: Warehouse) -> DataFrame:
    """Return each published view's row count and the total of its main measure."""
    return union_all(summarise(warehouse, view, "view_name") for view in VIEWS)
