"""Load jobs that process a dataset's batches. Each runs on a temporary copy of the tables."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.cleaning.clean import clean
from ordermill.operators.frames import create_literal_df, union_all
from ordermill.operators.ranking import first_per_key
from ordermill.plans import derived, tables
from ordermill.plans.daily_metrics import DailyMetrics
from ordermill.plans.from_files import run_archive
from ordermill.plans.tolerant import TolerantPipeline
from ordermill.plans.withdrawal import changed_rows, roll_back_delivery
from ordermill.quality.validation import valid_rows
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from ordermill.sources.dataset import Dataset
from ordermill.sources.feed_files import ReadOptions
from ordermill.storage import layouts
from ordermill.storage.keyed import KeyedTable
from ordermill.storage.maintenance import TARGET_BYTES, compact, data_files
from ordermill.storage.scratch import materialize, materialized
from ordermill.storage.warehouse import Warehouse


def init_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the curated tables, rerun their creation, and describe the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = tables.create_working_copy(dataset).reopened()
    tables.create_tables(warehouse)
    return tables.describe_tables(warehouse)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the views twice over empty tables, populate the tables, and summarise each view."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    tables.create_tables(warehouse)
    tables.create_views(warehouse)
    tables.create_views(warehouse)
    tables.populate_tables(
        warehouse, {table: dataset.stored(table) for table in TABLES}
    )
    return tables.summarise_views(warehouse)


def pipeline_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows from each batch's files and summarise the five views."""
    warehouse = Warehouse.temporary(spark)
    run_archive(Dataset(spark, data_dir).archives(), TolerantPipeline(warehouse))
    return tables.summarise_views(warehouse)


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a run."""


def _load_tolerantly(dataset: Dataset, *target_tables: Table) -> Warehouse:
    warehouse = tables.create_working_copy(dataset, target_tables)
    TolerantPipeline(warehouse).run_pending(dataset.feeds(*target_tables))
    return warehouse


def compact_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Load all batches, compact each table's small files, and summarise the compacted tables."""
    warehouse = _load_tolerantly(Dataset(spark, data_dir), *TABLES)

    def compact_and_summarise(table: Table) -> DataFrame:
        layout = layouts.TRACED[table]
        files_before = data_files(warehouse, layout).count()
        compact(warehouse, layout, target_bytes)
        files_after = data_files(warehouse, layout).count()
        return tables.summarise(warehouse, table.name, "table_name").selectExpr(
            "*", f"{files_before}L AS files_before", f"{files_after}L AS files_after"
        )

    return union_all(map(compact_and_summarise, TABLES))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each batch's valid customers with a new id and email, and return the table."""
    return _load_tolerantly(Dataset(spark, data_dir), CUSTOMERS).table(CUSTOMERS.name)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each batch's valid new orders for stored customers, and return the table."""
    return _load_tolerantly(Dataset(spark, data_dir), CUSTOMERS, ORDERS).table(
        ORDERS.name
    )


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each batch's valid new line items for stored orders, and return the table."""
    return _load_tolerantly(Dataset(spark, data_dir), *TABLES).table(ORDER_ITEMS.name)


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily metrics table incrementally, recomputing the days each batch affects."""
    dataset = Dataset(spark, data_dir)
    warehouse = tables.create_working_copy(dataset, (CUSTOMERS, ORDERS))
    metrics = DailyMetrics(warehouse)
    pipeline = TolerantPipeline(warehouse, after_write=metrics.refresh)
    pipeline.run_pending(dataset.feeds(CUSTOMERS, ORDERS))
    return metrics.result()


def _valid_orders(dataset: Dataset) -> DataFrame:
    return valid_rows(ORDERS, clean(ORDERS, dataset.feeds(CUSTOMERS, ORDERS)))


def upsert_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest version of each order from the batches and return the merge outcomes."""
    dataset = Dataset(spark, data_dir)
    stored_orders = dataset.stored(ORDERS)
    target = KeyedTable(warehouse or Warehouse.temporary(spark), layouts.LATEST_ORDERS)
    target.start_from(stored_orders.selectExpr("*", "date(NULL) AS batch_date"))
    derived.upsert_latest_orders(target, _valid_orders(dataset))
    return derived.classify_merge_outcomes(stored_orders, target.read())


def customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a customer history table (SCD Type 2) with the validity period of each version."""
    cleaned_df = clean(CUSTOMERS, Dataset(spark, data_dir).feeds(CUSTOMERS))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.replace(
        layouts.CUSTOMER_HISTORY, derived.build_customer_history(cleaned_df)
    )


def export_order_details(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create or overwrite a sorted, denormalised table of order lines, partitioned by month."""
    dataset = Dataset(spark, data_dir)
    details = derived.order_details(*map(dataset.stored, TABLES))
    return (warehouse or Warehouse.temporary(spark)).replace(
        layouts.ORDER_DETAILS, details
    )
