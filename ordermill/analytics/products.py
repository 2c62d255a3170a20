"""Product analytics: sales rankings and market basket analysis."""

import math

from pyspark.sql import DataFrame

from ordermill.analytics import views
from ordermill.functions.dates import ORDER_MONTH
from ordermill.functions.money import LINE_REVENUE
from ordermill.operators.baskets import find_frequent_pairs, frequent_sets
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import (
    descending_ranks,
    rank_top_per_key,
    running_totals,
)
from ordermill.storage.scratch import materialize


def rank_skus_by_revenue(items: DataFrame) -> DataFrame:
    """Rank (SKU, category) pairs by revenue and units sold, with the cumulative revenue share."""
    sales = materialize(views.run(views.SKU_SALES, order_items=items))
    measures = {"n": "count(*)", "revenue": "sum(total_revenue)"}
    by_revenue = running_totals(
        sales, "total_revenue", measures, descending=True
    ).selectExpr(
        "total_revenue",
        "n_before + 1 AS revenue_rank",
        "try_divide(double(revenue_before + revenue), double(revenue_overall)) AS cumulative_share",
    )
    by_units = descending_ranks(sales, "total_units_sold", "units_rank")
    ranked = lookup_join(
        lookup_join(sales, by_revenue, ["total_revenue"]),
        by_units,
        ["total_units_sold"],
    )
    return ranked.selectExpr(
        *sales.columns, "revenue_rank", "units_rank", "cumulative_share"
    )


def get_top_skus_per_category_month(
    orders: DataFrame, items: DataFrame, n: int = views.TOP_N
) -> DataFrame:
    """Return the top `n` SKUs by revenue per category and UTC month."""
    sales = aggregate(
        items.join(
            orders.selectExpr("order_id", f"{ORDER_MONTH} AS order_month"), "order_id"
        ),
        ["order_month", "sku", "category"],
        "sum(quantity) AS total_units_sold",
        f"sum({LINE_REVENUE}) AS total_revenue",
    )
    return rank_top_per_key(
        sales, ["order_month", "category"], "total_revenue", "sku", n, "revenue_rank"
    )


def _build_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (order, SKU) pairs and the number of orders."""
    baskets = materialize(
        items.selectExpr("order_id AS basket", "sku AS item").distinct()
    )
    return baskets, baskets.selectExpr("basket").distinct().count()


def compute_pair_affinity(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute lift for SKU pairs that co-occur in at least `min_orders` orders."""
    baskets, num_orders = _build_baskets(items)
    pairs = find_frequent_pairs(baskets, min_orders)
    return pairs.toDF(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b"
    ).selectExpr(
        "*",
        f"double(pair_orders) * {num_orders} / (double(orders_a) * orders_b) AS lift",
    )


def find_frequent_itemsets(
    items: DataFrame, min_orders: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find SKU sets that occur in at least `min_orders` orders with support >= 1/`support_divisor`."""
    baskets, num_orders = _build_baskets(items)
    return frequent_sets(
        baskets, max(min_orders, math.ceil(num_orders / support_divisor))
    ).selectExpr(
        "array_join(items, ', ') AS skus",
        "size(items) AS set_size",
        "baskets AS orders_count",
        f"try_divide(baskets, {num_orders}) AS support",
    )
