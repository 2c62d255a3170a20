"""Exact decimal arithmetic on monetary amounts."""

from ordermill.schema import MONEY

LINE_REVENUE = "quantity * unit_price"

# Result types for sums of order totals and of line revenues, respectively.
AMOUNT_SUM_TYPE = "decimal(22,2)"
REVENUE_SUM_TYPE = "decimal(33,2)"


def mean_amount(total: str, count: str) -> str:
    """Compute the mean, rounded once to cents (half away from zero).

    `round(avg(x), 2)` would round twice, since a decimal `avg` keeps only six decimal places.
    This division keeps eighteen.
    """
    return f"CAST(CAST({total} AS {AMOUNT_SUM_TYPE}) / {count} AS {MONEY})"
