"""Queries that backfill each streaming job from a dataset's batches and return its result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.sources.dataset import Dataset
from ordermill.streaming.loading import LatestCustomersStream, OrderLoadStream
from ordermill.streaming.matching import ItemMatchStream
from ordermill.streaming.monitoring import RejectRateStream
from ordermill.streaming.replay import replay
from ordermill.streaming.totals import (
    CustomerSpendStream,
    DailyMetricsStream,
    TopSkusStream,
)


def stream_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw order file lines into an insert-only table and return the table."""
    return replay(OrderLoadStream, [Dataset(spark, data_dir).lines(ORDERS)]).result()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for the deduplicated order stream."""
    return replay(DailyMetricsStream, [Dataset(spark, data_dir).raw(ORDERS)]).result()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signup for each email in the customer stream."""
    return replay(
        LatestCustomersStream, [Dataset(spark, data_dir).raw(CUSTOMERS)]
    ).result()


def stream_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten SKUs by revenue in the deduplicated order-item stream."""
    return replay(TopSkusStream, [Dataset(spark, data_dir).raw(ORDER_ITEMS)]).result()


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored customer's lifetime spend, including new orders from the stream."""
    dataset = Dataset(spark, data_dir)
    job_factory = partial(
        CustomerSpendStream,
        customers=dataset.stored(CUSTOMERS),
        orders=dataset.stored(ORDERS),
    )
    return replay(job_factory, [dataset.raw(ORDERS)]).result()


def stream_match_items_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed item with its order's batch date, if there is one within 31 days."""
    dataset = Dataset(spark, data_dir)
    return replay(
        ItemMatchStream, [dataset.raw(ORDERS), dataset.raw(ORDER_ITEMS)]
    ).result()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of rows that fail their table's value rule, per feed and batch date."""
    return replay(
        RejectRateStream, list(Dataset(spark, data_dir).feeds().values())
    ).result()
