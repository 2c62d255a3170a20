"""Queries that check the feeds before a load and audit the curated tables after it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import views
from ordermill.cleaning.clean import (
    filter_valid_rows,
    clean,
    clean_feeds,
    find_orphan_rows,
)
from ordermill.operators.frames import union_all
from ordermill.quality import accounts, audits, checks, validation
from ordermill.quality.integrity import audit_tables
from ordermill.quality.profile import profile_columns
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from ordermill.sources.dataset import Dataset
from ordermill.storage.scratch import materialize


def _check_all(
    dataset: Dataset, check: Callable[[Table, DataFrame], DataFrame]
) -> DataFrame:
    return union_all(check(table, dataset.raw(table)) for table in TABLES)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required values that are missing from the feeds."""
    return _check_all(Dataset(spark, data_dir), checks.missing_values)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a batch, distinguishing exact duplicates from conflicting rows."""
    return _check_all(Dataset(spark, data_dir), checks.repeated_keys)


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with an uppercase email, an unknown status or a non-positive value."""
    return _check_all(Dataset(spark, data_dir), checks.broken_rules)


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable feed values in date, timestamp, boolean, integer and decimal columns."""
    return _check_all(Dataset(spark, data_dir), checks.unreadable_values)


def check_char_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country and currency codes that are too long for their columns or would be padded."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        checks.find_width_violations(field, dataset.raw(table))
        for table in TABLES
        for field in table.fields
        if field.width
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced customers and orders that are neither stored nor in the same batch."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.feeds()
    return union_all(
        checks.missing_parents(
            table, raw, feeds[table.parent], dataset.stored(table.parent)
        )
        for table, raw in feeds.items()
        if table.parent
    )


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new customers whose email belongs to a stored customer, which would fail a load."""
    dataset = Dataset(spark, data_dir)
    return validation.taken_emails(
        clean(CUSTOMERS, dataset.feeds(CUSTOMERS)), dataset.stored(CUSTOMERS)
    )


def validate_before_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each cleaned batch against all constraints and count the violations."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.feeds()
    return validation.validate(
        feeds, clean_feeds(feeds, materialize), dataset.stored(CUSTOMERS)
    )


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, kept and dropped by cleaning, per batch and table."""
    feeds = Dataset(spark, data_dir).feeds()
    return validation.row_counts(feeds, clean_feeds(feeds))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column per batch to help detect drift in the source data."""
    return profile_columns(Dataset(spark, data_dir).feeds())


def vw_dq_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid emails shared by multiple customers in the feed, with their customer ids."""
    customers = filter_valid_rows(CUSTOMERS, Dataset(spark, data_dir).raw(CUSTOMERS))
    return views.find_duplicate_emails(customers.filter("customer_id IS NOT NULL"))


def vw_dq_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed orders with an allowed status but no matching customer after cleaning."""
    return find_orphan_rows(
        ORDERS, Dataset(spark, data_dir).feeds(CUSTOMERS, ORDERS)
    ).drop("currency")


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with no line items or a total that differs from the sum of their items."""
    dataset = Dataset(spark, data_dir)
    return audits.find_total_mismatches(
        dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS)
    )


def stored_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    dataset = Dataset(spark, data_dir)
    return audit_tables({table: dataset.stored(table) for table in TABLES})


def legacy_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in legacy tables written without validation, to scope repairs."""
    dataset = Dataset(spark, data_dir)
    return audit_tables({table: dataset.legacy(table) for table in TABLES})


def order_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders with line number gaps, which indicate items dropped by earlier loads."""
    return audits.find_line_gaps(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def sku_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU spelling variants that split a product's revenue in the rankings."""
    return audits.find_sku_variants(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price entry errors, such as a misplaced decimal point."""
    return audits.find_price_outliers(Dataset(spark, data_dir).stored(ORDER_ITEMS))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that were likely submitted twice under different ids."""
    return audits.find_double_submissions(Dataset(spark, data_dir).stored(ORDERS))


def ignored_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates to stored orders that an insert-only load skips."""
    dataset = Dataset(spark, data_dir)
    incoming_orders = validation.valid_rows(
        ORDERS, clean(ORDERS, dataset.feeds(CUSTOMERS, ORDERS))
    )
    return audits.find_ignored_changes(incoming_orders, dataset.stored(ORDERS))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions between batches, including backward transitions."""
    dataset = Dataset(spark, data_dir)
    return audits.count_status_transitions(dataset.raw(ORDERS), dataset.stored(ORDERS))


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise late-arriving orders to show when a month's revenue can be considered complete."""
    dataset = Dataset(spark, data_dir)
    return audits.summarise_late_arrivals(dataset.raw(ORDERS), dataset.stored(ORDERS))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts among stored customers: the same name and a similar email."""
    return accounts.find_near_duplicate_customers(
        Dataset(spark, data_dir).stored(CUSTOMERS)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feed's accounts by shared email, including transitive links via email changes."""
    return accounts.build_identity_clusters(Dataset(spark, data_dir).raw(CUSTOMERS))
