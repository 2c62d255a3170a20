"""Individual cleaning steps as queries, for inspecting their effect on a dataset's feeds."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.cleaning.clean import filter_valid_rows, clean, find_orphan_rows
from ordermill.cleaning.rules import (
    LATEST_SIGNUP_ORDER,
    VALID_VALUE_PREDICATES,
    cleaned_value,
    get_parent_join_keys,
)
from ordermill.functions.dates import utc_day
from ordermill.operators.frames import union_all
from ordermill.operators.joins import matched
from ordermill.operators.ranking import first_per_key
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES, Table
from ordermill.sources.dataset import Dataset


def _select_raw_and_cleaned(
    dataset: Dataset, table: Table, column: str, raw_alias: str
) -> DataFrame:
    """Select each raw row's batch date and key, with the raw and cleaned values of one column."""
    return dataset.raw(table).selectExpr(
        "batch_date",
        *table.key,
        f"{column} AS {raw_alias}",
        f"{cleaned_value(table, column)} AS {column}",
    )


def _select_with_row_identifiers(
    table: Table, df: DataFrame, *columns: str
) -> DataFrame:
    return df.selectExpr(
        "batch_date",
        f"'{table.name}' AS table_name",
        f"{table.row_key} AS row_key",
        *columns,
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim each customer row's email."""
    return _select_raw_and_cleaned(
        Dataset(spark, data_dir), CUSTOMERS, "email", "raw_email"
    )


def parse_signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer row's signup date, ignoring any time of day or offset."""
    return _select_raw_and_cleaned(
        Dataset(spark, data_dir), CUSTOMERS, "signup_date", "raw_date"
    )


def missing_country_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert empty customer country codes to null, keeping `NA` as a valid code."""
    return _select_raw_and_cleaned(
        Dataset(spark, data_dir), CUSTOMERS, "country_code", "raw_country"
    )


def coerce_active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer row's active flag: true if missing, null if unparseable."""
    return _select_raw_and_cleaned(
        Dataset(spark, data_dir), CUSTOMERS, "is_active", "raw_flag"
    )


def parse_mixed_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format order times into a UTC timestamp and date; null if unparseable."""
    parsed_df = _select_raw_and_cleaned(
        Dataset(spark, data_dir), ORDERS, "order_ts", "raw_ts"
    )
    return parsed_df.selectExpr("*", f"{utc_day('order_ts')} AS order_date")


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order row's amount directly from text to a decimal rounded to cents."""
    return _select_raw_and_cleaned(
        Dataset(spark, data_dir), ORDERS, "total_amount", "raw_amount"
    )


def id_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw row's key as the string used by the quarantine and the quality checks."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _select_with_row_identifiers(table, dataset.raw(table)) for table in TABLES
    )


def filter_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer rows whose email is valid after normalization."""
    return (
        Dataset(spark, data_dir)
        .raw(CUSTOMERS)
        .filter(VALID_VALUE_PREDICATES[CUSTOMERS])
    )


def filter_valid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows whose status exactly matches an allowed value."""
    return Dataset(spark, data_dir).raw(ORDERS).filter(VALID_VALUE_PREDICATES[ORDERS])


def filter_positive_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw item rows with a zero or negative quantity or price."""
    return (
        Dataset(spark, data_dir)
        .raw(ORDER_ITEMS)
        .filter(VALID_VALUE_PREDICATES[ORDER_ITEMS])
    )


def dedup_latest_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by valid email across all deliveries, keeping the latest signup."""
    customers = filter_valid_rows(CUSTOMERS, Dataset(spark, data_dir).raw(CUSTOMERS))
    return first_per_key(
        customers, ["email"], f"{LATEST_SIGNUP_ORDER}, batch_date DESC"
    )


def orders_with_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows that match a cleaned customer, regardless of status."""
    feeds = Dataset(spark, data_dir).feeds(CUSTOMERS, ORDERS)
    return matched(feeds[ORDERS], clean(CUSTOMERS, feeds), get_parent_join_keys(ORDERS))


def items_with_known_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw item rows that match a cleaned order, regardless of quantity and price."""
    feeds = Dataset(spark, data_dir).feeds()
    return matched(
        feeds[ORDER_ITEMS], clean(ORDERS, feeds), get_parent_join_keys(ORDER_ITEMS)
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders and items dropped as orphans, with the parent ID they reference."""
    feeds = Dataset(spark, data_dir).feeds()
    return union_all(
        _select_with_row_identifiers(
            table, find_orphan_rows(table, feeds), f"{table.parent.key[0]} AS parent_id"
        )
        for table in (ORDERS, ORDER_ITEMS)
    )


def project_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleaned orders to the table schema, dropping extra feed columns."""
    feeds = Dataset(spark, data_dir).feeds(CUSTOMERS, ORDERS)
    return clean(ORDERS, feeds).selectExpr(*ORDERS.columns)
