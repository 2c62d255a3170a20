"""Revenue rollups and time series metrics."""

from pyspark.sql import DataFrame

from ordermill.functions.dates import ORDER_DAY, ORDER_MONTH, month_label, year_label
from ordermill.functions.money import AMOUNT_SUM_TYPE
from ordermill.operators.frames import aggregate


def compute_net_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, buyers, and gross and net revenue per currency by month, year and overall.

    Yearly and overall totals count each buyer only in their first active month of the period, so
    monthly counts can be summed without double counting.
    """
    amount_cols = ("gross_revenue", "cancelled_amount", "refunded_amount")
    sum_exprs = [
        f"CAST(sum({column}) AS {AMOUNT_SUM_TYPE}) AS {column}"
        for column in amount_cols
    ]
    buyer_months = aggregate(
        orders,
        ["customer_id", "currency", f"{ORDER_MONTH} AS month"],
        "count(*) AS orders",
        "sum(total_amount) AS gross_revenue",
        "sum(total_amount) FILTER (WHERE status = 'cancelled') AS cancelled_amount",
        "sum(total_amount) FILTER (WHERE status = 'refunded') AS refunded_amount",
    )
    lag_expr = "lag(month) OVER (PARTITION BY customer_id, currency ORDER BY month) AS previous"
    monthly_totals = aggregate(
        buyer_months.selectExpr("*", lag_expr),
        ["currency", "month"],
        "sum(orders) AS orders",
        "count(*) AS in_month",
        "count_if(NOT year(previous) <=> year(month)) AS first_in_year",
        "count_if(previous IS NULL) AS first_ever",
        *sum_exprs,
    )
    periods_expr = f"""stack(3, {month_label("month")}, in_month, {year_label("month")}, first_in_year,
        'all', first_ever) AS (period_label, new_buyers)"""
    totals = aggregate(
        monthly_totals.fillna(0).selectExpr("*", periods_expr),
        ["currency", "period_label"],
        "sum(orders) AS orders_count",
        "sum(new_buyers) AS buyers",
        *sum_exprs,
    )
    return totals.selectExpr(
        "*", f"CAST({' - '.join(amount_cols)} AS {AMOUNT_SUM_TYPE}) AS net_revenue"
    )


def fill_missing_dates(df: DataFrame) -> DataFrame:
    """Add rows for missing days between the first and last `date`, with 0 in all other columns.

    The result is a single partition whose size depends on the date range, not the order count.
    """
    gap_expr = "coalesce(datediff(lead(date) OVER (ORDER BY date), date), 1) AS gap"
    return (
        df.selectExpr("*", gap_expr)
        .selectExpr("*", "explode(sequence(0, gap - 1)) AS later")
        .selectExpr(
            "date_add(date, later) AS date",
            *(
                f"IF(later = 0, {name}, 0) AS {name}"
                for name in df.columns
                if name != "date"
            ),
        )
    )


def compute_rolling_metrics(orders: DataFrame) -> DataFrame:
    """Compute gap-filled daily metrics, 7-day totals, week-over-week change and running revenue.

    To count 7-day distinct buyers exactly, each customer order date starts an interval that ends
    after seven days or on their next order date, whichever comes first. A customer's intervals
    never overlap, so the number of intervals open on a date is its distinct buyer count.
    """
    buyer_days = aggregate(
        orders,
        ["customer_id", f"{ORDER_DAY} AS day"],
        "count(*) AS orders",
        "sum(total_amount) AS amount",
    )
    interval_end = "least(day + 7, lead(day) OVER (PARTITION BY customer_id ORDER BY day)) AS until"
    events = buyer_days.selectExpr("*", interval_end).selectExpr(
        "stack(2, day, 1, orders, amount, until, -1, NULL, NULL) AS (date, change, orders, amount)"
    )
    daily_totals = aggregate(
        events,
        ["date"],
        "sum(change) AS change",
        "coalesce(sum(orders), 0) AS orders_count",
        f"CAST(coalesce(sum(amount), 0) AS {AMOUNT_SUM_TYPE}) AS total_revenue",
    )
    return (
        fill_missing_dates(daily_totals)
        .selectExpr("*", "max(IF(orders_count > 0, date, NULL)) OVER () AS last_day")
        .filter("date <= last_day")
        .selectExpr(
            "date",
            "orders_count",
            "total_revenue",
            "sum(total_revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS revenue_7d",
            "sum(change) OVER (ORDER BY date) AS buyers_7d",
            "total_revenue - lag(total_revenue, 7) OVER (ORDER BY date) AS week_change",
            "sum(total_revenue) OVER (ORDER BY date) AS running_revenue",
        )
    )
