"""The five standard views.

Each view is defined once, as a SQL template over `{customers}`, `{orders}` and `{order_items}`.
The functions here run the templates on DataFrames, and `plans.tables.create_views` registers them
as views over the catalog tables.
"""

from pyspark.sql import DataFrame

from ordermill.functions.dates import ORDER_DAY
from ordermill.functions.money import LINE_REVENUE, mean_amount

TOP_N = 10

DAILY_TOTALS = f"""
    SELECT {ORDER_DAY} AS date, count(*) AS orders_count, sum(total_amount) AS total_revenue,
        {mean_amount("sum(total_amount)", "count(*)")} AS average_order_value
    FROM {{orders}} GROUP BY {ORDER_DAY}"""

# Aggregate before the join to avoid skew: a high-volume customer shuffles only one row per task.
CUSTOMER_SPEND = """
    SELECT customer_id, full_name, email, lifetime_spend, total_orders
    FROM (
        SELECT customer_id, sum(total_amount) AS lifetime_spend, count(*) AS total_orders
        FROM {orders} GROUP BY customer_id
    ) JOIN {customers} USING (customer_id)"""

SKU_SALES = f"""
    SELECT sku, category, sum(quantity) AS total_units_sold, sum({LINE_REVENUE}) AS total_revenue
    FROM {{order_items}} GROUP BY sku, category"""

# Collect and sort IDs in buckets of at most 65,536 to bound array size. Only each bucket's
# formatted string is merged into the final row.
EMAIL_HOLDERS = """
    SELECT email, sum(holders) AS duplicate_count,
        array_join(sort_array(collect_list(struct(run, ids))).ids, ', ') AS customer_ids,
        min(signup_date) AS earliest_signup
    FROM (
        SELECT email, shiftright(customer_id, 16) AS run, min(signup_date) AS signup_date,
            size(collect_set(customer_id)) AS holders,
            array_join(CAST(sort_array(collect_set(customer_id)) AS array<string>), ', ') AS ids
        FROM {customers} GROUP BY email, shiftright(customer_id, 16)
    ) GROUP BY email"""


def build_top_n_sql(
    subquery: str, measure: str, tie_break: str, rank_col: str, n: int = TOP_N
) -> str:
    """Build SQL that selects and ranks the top `n` rows of `subquery` by `measure`.

    The limit is applied first, so the window processes at most `n` rows and ties never add rows.
    """
    return f"""
        SELECT *, CAST(rank() OVER (ORDER BY {measure} DESC) AS bigint) AS {rank_col}
        FROM (SELECT * FROM ({subquery}) ORDER BY {measure} DESC, {tie_break} LIMIT {n})
        ORDER BY {measure} DESC, {tie_break}"""


VIEWS = {
    "vw_daily_metrics": f"{DAILY_TOTALS} ORDER BY date",
    "vw_top_customers": build_top_n_sql(
        CUSTOMER_SPEND, "lifetime_spend", "customer_id", "spend_rank"
    ),
    "vw_top_skus": build_top_n_sql(
        SKU_SALES, "total_revenue", "sku, category", "revenue_rank"
    ),
    "vw_dq_duplicate_emails": f"SELECT * FROM ({EMAIL_HOLDERS}) WHERE duplicate_count > 1",
    "vw_dq_orphan_orders": """
        SELECT order_id, customer_id, order_ts, status, total_amount
        FROM {orders} LEFT ANTI JOIN {customers} USING (customer_id)""",
}


def run(query: str, **tables: DataFrame) -> DataFrame:
    """Run one of this module's queries on the given DataFrames."""
    return next(iter(tables.values())).sparkSession.sql(query, **tables)


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per UTC day.

    The result is sorted by date and omits days with no orders.
    """
    return run(VIEWS["vw_daily_metrics"], orders=orders)


def get_top_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the top 10 customers by lifetime spend."""
    return run(VIEWS["vw_top_customers"], customers=customers, orders=orders)


def get_top_skus(items: DataFrame) -> DataFrame:
    """Return the top 10 (SKU, category) pairs by revenue."""
    return run(VIEWS["vw_top_skus"], order_items=items)


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Find emails shared by multiple distinct customer IDs, listing the IDs in ascending order."""
    return run(VIEWS["vw_dq_duplicate_emails"], customers=customers)


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders with no matching customer."""
    return run(VIEWS["vw_dq_orphan_orders"], orders=orders, customers=customers)
