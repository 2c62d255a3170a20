"""Tables derived from deliveries and curated tables."""

from pyspark.sql import DataFrame

from ordermill.functions.dates import ORDER_DAY, month_label
from ordermill.functions.money import LINE_REVENUE
from ordermill.operators.ranking import first_per_key
from ordermill.quality.validation import filter_unique_keys
from ordermill.schema import CUSTOMERS, ORDERS
from ordermill.storage.keyed import KeyedTable


def upsert_latest_orders(orders: KeyedTable, updates_df: DataFrame) -> None:
    """Upsert the latest version of each order by `batch_date`, treating null dates as oldest.

    `updates_df` has one row per delivery and order. Only new or changed orders are written.
    """
    columns = [*ORDERS.columns[1:], "batch_date"]
    unchanged_expr = " AND ".join(f"{column} <=> old.{column}" for column in columns)
    orders.merge(
        first_per_key(updates_df, ORDERS.key, "batch_date DESC"),
        orders.next_batch_no(),
        *columns,
        where=f"(batch_date < old.batch_date) IS NOT TRUE AND NOT ({unchanged_expr})",
    )


def classify_merge_outcomes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each order in the merge result as inserted, updated or unchanged."""
    row_struct = f"struct({', '.join(ORDERS.columns)})"
    old_df = before_df.selectExpr("order_id", f"{row_struct} AS old")
    return after_df.join(old_df, "order_id", "left").selectExpr(
        *ORDERS.columns,
        f"""CASE WHEN old IS NULL THEN 'inserted'
            WHEN old = {row_struct} THEN 'unchanged' ELSE 'updated' END AS outcome""",
    )


def build_customer_history(cleaned_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer version.

    A customer ID that is duplicated within a delivery is ambiguous, so those rows are skipped.
    """
    row_struct = f"struct({', '.join(CUSTOMERS.columns)})"
    window = "OVER (PARTITION BY customer_id ORDER BY batch_date)"
    return (
        filter_unique_keys(CUSTOMERS, cleaned_df)
        .selectExpr("*", f"{row_struct} <=> lag({row_struct}) {window} AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            *CUSTOMERS.columns,
            f"row_number() {window} AS version_no",
            "batch_date AS valid_from",
            f"lead(batch_date) {window} AS valid_to",
        )
    )


def order_details(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Join order lines to their orders and customers, sorted for a write partitioned by month.

    Rows are rebalanced by day, splitting skewed days across tasks, so each file of a large export
    covers only a few days. Unlike a global sort, this needs no sampling pass over the joins.
    """
    customer_details = customers.selectExpr("customer_id", "email", "country_code")
    return (
        order_items.join(orders.join(customer_details, "customer_id"), "order_id")
        .selectExpr(
            "*",
            f"{LINE_REVENUE} AS line_revenue",
            f"{ORDER_DAY} AS order_day",
            f"{month_label('order_day')} AS order_month",
        )
        .hint("rebalance", "order_day")
        .sortWithinPartitions("order_month", "order_ts", "order_id", "line_no")
        .drop("order_day")
    )
