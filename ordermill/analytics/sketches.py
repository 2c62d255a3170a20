"""Approximate analytics from bounded-size sketches, built in one pass without shuffling rows."""

from pyspark.sql import DataFrame

from ordermill.functions.dates import ORDER_DAY, ORDER_MONTH, month_label
from ordermill.operators.bloom import FILTER_SCHEMA, probe_filter
from ordermill.operators.frames import aggregate
from ordermill.schema import MONEY
from ordermill.storage.warehouse import Layout

DAILY_BUYERS = Layout(
    "daily_buyer_sketches", "date date, orders_count bigint, buyers binary"
)
ORDER_ID_FILTER = Layout("order_id_filter", FILTER_SCHEMA)

# 2^14 registers: about 8 KB per daily sketch, with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# The count error is less than 4 / _TRACKED_SKUS of the total line count.
_TRACKED_SKUS = 8000


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per UTC day."""
    return aggregate(
        orders,
        [f"{ORDER_DAY} AS date"],
        "count(*) AS orders_count",
        f"hll_sketch_agg(customer_id, {_HLL_LOG_REGISTERS}) AS buyers",
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per day, per month and overall."""
    periods_expr = f"array(string(date), {month_label('date')}, 'all')"
    return aggregate(
        sketches.selectExpr("*", f"explode({periods_expr}) AS period_label"),
        ["period_label"],
        "sum(orders_count) AS orders_count",
        "hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers",
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per UTC month and currency, without interpolation."""
    probabilities = ", ".join(f"{pct / 100}D" for pct in percentiles)
    cents_expr = "bigint(total_amount * 100)"
    quantiles = aggregate(
        orders,
        [f"{ORDER_MONTH} AS order_month", "currency"],
        "count(*) AS orders_count",
        f"percentile_approx({cents_expr}, array({probabilities}), {_QUANTILE_ACCURACY}) AS cents",
    )
    amount_exprs = (
        f"CAST(cents[{i}] * 0.01 AS {MONEY}) AS p{pct}"
        for i, pct in enumerate(percentiles)
    )
    return quantiles.selectExpr(
        "order_month", "currency", "orders_count", *amount_exprs
    )


def find_frequent_skus(raw_items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all SKUs that appear on at least `min_share` of a batch's order lines.

    Counts are approximate, so SKUs just below the threshold may also be returned.
    """
    threshold = min_share - 4 / _TRACKED_SKUS
    batch_top_skus = aggregate(
        raw_items.filter("sku <> ''"),
        ["batch_date"],
        "count(*) AS delivery_lines",
        f"approx_top_k(sku, {round(2 / min_share)}, {_TRACKED_SKUS}) AS top",
    )
    return batch_top_skus.selectExpr(
        "batch_date", "inline(top) AS (sku, approx_lines)", "delivery_lines"
    ).filter(f"approx_lines >= {threshold}D * delivery_lines")


def probe_order_id_filter(raw_orders: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count rows per incoming order ID and check each ID against the Bloom filter.

    `maybe_stored` can have false positives but no false negatives.
    """
    incoming_ids = aggregate(
        raw_orders.filter("order_id IS NOT NULL"), ["order_id"], "count(*) AS rows_sent"
    )
    return probe_filter(incoming_ids, "order_id", bloom_filter, "maybe_stored")
