"""Queries for cleaned, rejected and recoverable rows."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.cleaning import recovery
from ordermill.cleaning.clean import clean
from ordermill.cleaning.screening import (
    get_rejected_rows,
    validate_feed,
    validate_feeds,
)
from ordermill.operators.frames import count_total_rows
from ordermill.operators.sampling import sample_per_key
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.session import scale_partitions_for
from ordermill.sources.dataset import Dataset
from ordermill.storage.layouts import ORPHAN_ORDERS, QUARANTINE
from ordermill.storage.scratch import materialize, scratch_tables
from ordermill.storage.warehouse import Warehouse


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed customers, keeping the latest signup per batch and valid normalised email."""
    return clean(CUSTOMERS, Dataset(spark, data_dir).feeds(CUSTOMERS))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a valid status and customer, with UTC times and exact amounts."""
    return clean(ORDERS, Dataset(spark, data_dir).feeds(CUSTOMERS, ORDERS))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of cleaned orders, excluding those with a non-positive quantity or price."""
    return clean(ORDER_ITEMS, Dataset(spark, data_dir).feeds())


def rejected_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine each rejected row with its first failed check and return the quarantined rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    with scale_partitions_for(
        spark, count_total_rows(dataset.feeds().values())
    ), scratch_tables() as persist:
        validated = validate_feeds(dataset.feeds(CUSTOMERS, ORDERS), persist)
        validated[ORDER_ITEMS] = validate_feed(
            ORDER_ITEMS, dataset.raw(ORDER_ITEMS), validated[ORDERS]
        )
        warehouse.append_missing(QUARANTINE, get_rejected_rows(validated))
    return warehouse.read(QUARANTINE).selectExpr(
        "batch_date", "table_name", "row_key", "reject_reason", "detail"
    )


def sample_rejected_rows(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a seeded random sample of rejected rows per batch and reason for manual review."""
    group_cols = ["batch_date", "table_name", "reject_reason"]
    feeds = Dataset(spark, data_dir).feeds()
    with scale_partitions_for(spark, count_total_rows(feeds.values())):
        rejected = get_rejected_rows(validate_feeds(feeds))
        sample = sample_per_key(
            rejected.selectExpr(*group_cols, "row_key"), group_cols, size, seed
        )
        return materialize(
            sample.selectExpr(*group_cols, "sample_no", "group_size", "row_key")
        )


def replay_orphan_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return orphan orders, partitioned by whether their customer has been found."""
    dataset = Dataset(spark, data_dir)
    resolved = recovery.resolve_orphans(
        dataset.feeds(CUSTOMERS, ORDERS), dataset.stored(CUSTOMERS)
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    state_expr = "IF(resolution = 'waiting', 'waiting', 'released') AS state"
    return warehouse.replace(
        ORPHAN_ORDERS, resolved.selectExpr("*", state_expr)
    ).selectExpr("batch_date", "order_id", "customer_id", "resolution", "release_date")


def reassign_duplicate_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the orders of customers removed by email deduplication to the surviving customer ID."""
    feeds = Dataset(spark, data_dir).feeds(CUSTOMERS, ORDERS)
    return recovery.reassign_to_survivors(feeds).selectExpr(
        "batch_date", "order_id", "customer_id", "surviving_customer_id", "total_amount"
    )


def rejected_items_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items rejected for an unknown order and sum their lost revenue by root cause."""
    return recovery.summarize_orphan_item_causes(Dataset(spark, data_dir).feeds())
