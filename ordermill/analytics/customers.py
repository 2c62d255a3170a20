"""Customer analytics: spend rankings, RFM scores and cohort retention."""

from pyspark.sql import DataFrame

from ordermill.analytics import views
from ordermill.functions.dates import ORDER_MONTH, calendar_months_between, utc_day
from ordermill.functions.money import AMOUNT_SUM_TYPE
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import rank_top_per_key, running_totals, with_rank
from ordermill.storage.scratch import materialize


def rank_customers_by_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank customers with at least one order by lifetime spend."""
    spend = views.run(views.CUSTOMER_SPEND, customers=customers, orders=orders)
    return with_rank(materialize(spend), "lifetime_spend", "spend_rank")


def get_top_customers_per_country(
    customers: DataFrame, orders: DataFrame, n: int = views.TOP_N
) -> DataFrame:
    """Return the top `n` customers by spend per country. Null countries form their own group."""
    spend = (
        _aggregate_orders_by_customer(orders)
        .join(customers, "customer_id")
        .selectExpr(
            "country_code", "customer_id", "full_name", "lifetime_spend", "total_orders"
        )
    )
    return rank_top_per_key(
        spend, ["country_code"], "lifetime_spend", "customer_id", n, "spend_rank"
    )


def _aggregate_orders_by_customer(orders: DataFrame) -> DataFrame:
    return aggregate(
        orders,
        ["customer_id"],
        f"{utc_day('max(order_ts)')} AS last_day",
        "count(*) AS total_orders",
        "sum(total_amount) AS lifetime_spend",
    )


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and lifetime spend per buyer.

    Recency is the number of days from the buyer's last order to the latest order in `orders`.
    The aggregates are materialized, so the result is cheap to reuse.
    """
    totals = materialize(_aggregate_orders_by_customer(orders))
    (latest_epoch_day,) = totals.selectExpr(
        "coalesce(max(unix_date(last_day)), 0)"
    ).first()
    return totals.selectExpr(
        "customer_id",
        f"{latest_epoch_day} - unix_date(last_day) AS recency_days",
        "total_orders",
        "lifetime_spend",
    )


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and spend by the fraction of buyers ranked lower."""
    scored = profiles = build_buyer_profiles(orders)
    for score_col, metric_col, descending in (
        ("recency_score", "recency_days", True),
        ("frequency_score", "total_orders", False),
        ("spend_score", "lifetime_spend", False),
    ):
        counts = running_totals(
            profiles, metric_col, {"n": "count(*)"}, descending=descending
        )
        score_expr = f"int(1 + {num_buckets} * n_before div n_overall) AS {score_col}"
        scored = lookup_join(
            scored, counts.selectExpr(metric_col, score_expr), [metric_col]
        )
    return scored


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyer count, retention rate and revenue by signup month and months since signup."""
    cohorts = customers.selectExpr(
        "customer_id", "trunc(signup_date, 'month') AS cohort_month"
    )
    buyer_months = aggregate(
        orders,
        ["customer_id", f"{ORDER_MONTH} AS month"],
        "count(*) AS orders",
        "sum(total_amount) AS amount",
    )
    activity = aggregate(
        buyer_months.join(cohorts, "customer_id"),
        [
            "cohort_month",
            f"{calendar_months_between('cohort_month', 'month')} AS month_offset",
        ],
        "count(*) AS buyers",
        "sum(orders) AS orders_count",
        f"CAST(sum(amount) AS {AMOUNT_SUM_TYPE}) AS total_revenue",
    )
    cohort_sizes = aggregate(cohorts, ["cohort_month"], "count(*) AS cohort_size")
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "buyers",
        "orders_count",
        "total_revenue",
        "buyers / cohort_size AS retention",
    )
