"""Basic reports, each built from one of the transformations used in the standard views."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import views
from ordermill.cleaning.clean import filter_valid_rows
from ordermill.cleaning.rules import cleaned_columns
from ordermill.functions.dates import ORDER_DAY, ORDER_MONTH
from ordermill.functions.money import LINE_REVENUE, mean_amount
from ordermill.operators.frames import aggregate
from ordermill.operators.ranking import with_rank
from ordermill.operators.sequences import with_position
from ordermill.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from ordermill.sources.dataset import Dataset
from ordermill.storage.scratch import materialize

MAX_IDS_PER_LIST = 100


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its UTC reporting date."""
    orders = Dataset(spark, data_dir).stored(ORDERS)
    return orders.selectExpr("order_id", "order_ts", f"{ORDER_DAY} AS order_date")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its exact revenue."""
    items = Dataset(spark, data_dir).stored(ORDER_ITEMS)
    return items.selectExpr("*", f"{LINE_REVENUE} AS line_revenue")


def orders_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customers to add the customer's name and email."""
    dataset = Dataset(spark, data_dir)
    joined = dataset.stored(ORDERS).join(dataset.stored(CUSTOMERS), "customer_id")
    return joined.selectExpr(*ORDERS.columns, "full_name", "email")


def orders_of_unstored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming orders of any status that have no matching stored customer."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.raw(ORDERS).selectExpr(*cleaned_columns(ORDERS))
    return views.orphan_orders(orders, dataset.stored(CUSTOMERS))


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and revenue per UTC month, status and currency."""
    return aggregate(
        Dataset(spark, data_dir).stored(ORDERS),
        [f"{ORDER_MONTH} AS order_month", "status", "currency"],
        "count(*) AS orders_count",
        "sum(total_amount) AS total_revenue",
    )


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive customers, and how many of each have a non-null country."""
    return aggregate(
        Dataset(spark, data_dir).stored(CUSTOMERS),
        ["is_active"],
        "count(*) AS customers",
        "count(country_code) AS with_country",
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and revenue per category."""
    return aggregate(
        Dataset(spark, data_dir).stored(ORDER_ITEMS),
        ["category"],
        "sum(quantity) AS total_units_sold",
        f"sum({LINE_REVENUE}) AS total_revenue",
    )


def order_value_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per currency."""
    return aggregate(
        Dataset(spark, data_dir).stored(ORDERS),
        ["currency"],
        "count(*) AS orders_count",
        f"{mean_amount('sum(total_amount)', 'count(*)')} AS average_order_value",
    )


def selling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-weighted average unit price per SKU, rounded to cents."""
    avg_price_expr = mean_amount(f"sum({LINE_REVENUE})", "sum(quantity)")
    items = Dataset(spark, data_dir).stored(ORDER_ITEMS)
    return aggregate(items, ["sku"], f"{avg_price_expr} AS average_unit_price")


def first_signup_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest signup date per country."""
    customers = Dataset(spark, data_dir).stored(CUSTOMERS)
    return aggregate(customers, ["country_code"], "min(signup_date) AS earliest_signup")


def email_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct customer IDs for each valid email in the feed, in chunks of up to 100."""
    customers = filter_valid_rows(CUSTOMERS, Dataset(spark, data_dir).raw(CUSTOMERS))
    accounts = (
        customers.filter("customer_id IS NOT NULL")
        .select("email", "customer_id")
        .distinct()
    )
    return aggregate(
        with_position(accounts, ["email"], ["customer_id"]),
        ["email", f"(position - 1) div {MAX_IDS_PER_LIST} + 1 AS list_no"],
        "listagg(string(customer_id), ', ') WITHIN GROUP (ORDER BY customer_id) AS customer_ids",
    )


def contested_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid emails duplicated within a batch. Cleaning keeps only one row for each."""
    customers = filter_valid_rows(CUSTOMERS, Dataset(spark, data_dir).raw(CUSTOMERS))
    email_counts = aggregate(
        customers, ["batch_date", "email"], "count(*) AS row_count"
    )
    return email_counts.filter("row_count > 1")


def best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics with each day's revenue rank."""
    daily_totals = views.run(
        views.DAILY_TOTALS, orders=Dataset(spark, data_dir).stored(ORDERS)
    )
    return with_rank(materialize(daily_totals), "total_revenue", "revenue_rank")


def orders_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort orders by amount descending, breaking ties by order ID."""
    orders = Dataset(spark, data_dir).stored(ORDERS)
    return orders.orderBy(["total_amount", "order_id"], ascending=[False, True])


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 orders by amount."""
    return orders_by_amount(spark, data_dir).limit(views.TOP_N)
