"""Queries over the feed files that a dataset stores as archived lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.functions.parsing import as_money
from ordermill.operators.frames import union_all
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from ordermill.sources.dataset import Dataset
from ordermill.sources.drift import csv_drift, json_drift
from ordermill.sources.feed_files import file_report, read_feed, restore_feed
from ordermill.sources.jsonl_files import malformed_lines


def _scan(dataset: Dataset, table: Table) -> DataFrame:
    scan = read_feed(dataset.spark, restore_feed(dataset.lines(table)).path, table)
    scan.losses()
    return scan.records


def scan_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all readable customer files, regardless of column order."""
    return _scan(Dataset(spark, data_dir), CUSTOMERS)


def scan_orders_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from order files with no malformed lines, with amounts at cent precision."""
    records_df = _scan(Dataset(spark, data_dir), ORDERS)
    return records_df.withColumn("total_amount", expr(as_money("total_amount")))


def scan_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from all readable order-item files, with raw quantities and prices."""
    return _scan(Dataset(spark, data_dir), ORDER_ITEMS)


def malformed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malformed lines in the order files, so the sender can fix them in one pass."""
    return malformed_lines(Dataset(spark, data_dir).lines(ORDERS))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing fields and the unexpected fields that a load would drop."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        drift_fn(dataset.lines(table), table)
        for table, drift_fn in (
            (CUSTOMERS, csv_drift),
            (ORDERS, json_drift),
            (ORDER_ITEMS, csv_drift),
        )
    )


def delivered_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's data line count and, if it is unreadable, the reason."""
    dataset = Dataset(spark, data_dir)
    return union_all(file_report(dataset.lines(table), table) for table in TABLES)


def uploaded_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the file report for manual uploads, which may contain multiline CSV records."""
    uploads = Dataset(spark, data_dir).uploads()
    return union_all(
        file_report(lines, table, multiline=True) for table, lines in uploads.items()
    )
