"""Reports on a dataset's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, products, revenue, sketches, views
from ordermill.operators.bloom import build_filter
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.sources.dataset import Dataset
from ordermill.storage.warehouse import Warehouse


def vw_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count, revenue and average order value."""
    return views.daily_metrics(Dataset(spark, data_dir).stored(ORDERS))


def vw_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers ranked by lifetime spend."""
    dataset = Dataset(spark, data_dir)
    return views.get_top_customers(dataset.stored(CUSTOMERS), dataset.stored(ORDERS))


def vw_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (SKU, category) pairs by revenue, with units sold."""
    return views.get_top_skus(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with at least one order by lifetime spend."""
    dataset = Dataset(spark, data_dir)
    return customers.rank_customers_by_spend(
        dataset.stored(CUSTOMERS), dataset.stored(ORDERS)
    )


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by spend per country. Null countries form their own group."""
    dataset = Dataset(spark, data_dir)
    return customers.get_top_customers_per_country(
        dataset.stored(CUSTOMERS), dataset.stored(ORDERS)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).stored(ORDERS))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort."""
    dataset = Dataset(spark, data_dir)
    return customers.compute_cohort_retention(
        dataset.stored(CUSTOMERS), dataset.stored(ORDERS)
    )


def sku_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by revenue and units sold, with the cumulative revenue share."""
    return products.rank_skus_by_revenue(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def top_skus_per_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 SKUs by revenue per category and month."""
    dataset = Dataset(spark, data_dir)
    return products.get_top_skus_per_category_month(
        dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS)
    )


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for SKU pairs that co-occur in at least three orders."""
    return products.compute_pair_affinity(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent SKU itemsets of any size as candidates for product bundles."""
    return products.find_frequent_itemsets(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def net_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per currency and period, before and after cancellations and refunds."""
    return revenue.compute_net_revenue_rollup(Dataset(spark, data_dir).stored(ORDERS))


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily metrics with 7-day rolling totals and cumulative revenue."""
    return revenue.compute_rolling_metrics(Dataset(spark, data_dir).stored(ORDERS))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily HLL sketches and estimate distinct buyers per day, per month and overall."""
    warehouse = warehouse or Warehouse.temporary(spark)
    daily_hll = sketches.daily_buyer_sketches(Dataset(spark, data_dir).stored(ORDERS))
    return sketches.estimate_buyers_per_period(
        warehouse.replace(sketches.DAILY_BUYERS, daily_hll)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and currency."""
    return sketches.estimate_order_value_quantiles(
        Dataset(spark, data_dir).stored(ORDERS)
    )


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs on at least 0.5% of a batch's order lines without counting every SKU."""
    return sketches.find_frequent_skus(Dataset(spark, data_dir).raw(ORDER_ITEMS))


def approx_stored_key_screen(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a Bloom filter of existing order IDs and probe it to detect new incoming IDs."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    bloom_filter = build_filter(dataset.stored(ORDERS), "order_id")
    stored_filter = warehouse.replace(sketches.ORDER_ID_FILTER, bloom_filter)
    return sketches.probe_order_id_filter(dataset.raw(ORDERS), stored_filter)
