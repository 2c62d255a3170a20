"""Refund risk prediction for recent orders."""

from pyspark.sql import DataFrame

from ordermill.learning.training import (
    HOLD_OUT_DAYS,
    predict_probability,
    with_cutoff_days,
)
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize

# Smoothing pseudo-count: a category's refunds carry little weight until it has about this many.
_PRIOR_REFUNDS = 20

# Customer history features exclude the order itself to prevent label leakage.
_FEATURES = {
    "amount": "log1p(greatest(total_amount, 0))",
    "lines": "log1p(coalesce(lines, 0))",
    "active": "int(is_active IS TRUE)",
    "other_refunds": "log1p(coalesce(past_refunds, 0) - int(day <= 0 AND refunded))",
    "other_orders": "ln(10 + coalesce(past_orders, 0) - int(day <= 0))",
    "highest_risk": "coalesce(highest_risk, 0)",
    "mean_risk": "coalesce(mean_risk, 0)",
}


def score_refund_risk(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    hold_out_days: int = HOLD_OUT_DAYS,
) -> DataFrame:
    """Return the held-out orders with their true label and predicted refund probability.

    Features cover an order's size, its categories and its customer's history up to the cutoff.
    """
    features_df = materialize(
        _build_order_features(customers, with_cutoff_days(orders, hold_out_days), items)
    )
    scored_df = predict_probability(
        features_df.filter("day <= 0"),
        features_df.filter("day > 0"),
        list(_FEATURES),
        "refunded",
        "refund_score",
    )
    return scored_df.selectExpr("order_id", "refunded", "refund_score")


def _build_order_features(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    labeled_df = orders.selectExpr("*", "status = 'refunded' AS refunded")
    history_df = aggregate(
        labeled_df.filter("day <= 0"),
        ["customer_id"],
        "count(*) AS past_orders",
        "count_if(refunded) AS past_refunds",
    )
    buyers_df = history_df.join(
        customers.selectExpr("customer_id", "is_active"), "customer_id", "full"
    )
    baskets_df = _build_basket_features(labeled_df, items)
    return lookup_join(
        labeled_df.join(baskets_df, "order_id", "left"), buyers_df, ["customer_id"]
    ).selectExpr(
        "order_id",
        "day",
        "refunded",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def _build_basket_features(labeled_df: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each order's line count and the maximum and mean risk of its categories.

    A category's risk is the smoothed log ratio of its refunds to those expected at the mean rate.
    """
    order_categories_df = materialize(
        aggregate(items, ["order_id", "category"], "count(*) AS lines")
    )
    train_df = order_categories_df.join(labeled_df.filter("day <= 0"), "order_id")
    category_stats_df = materialize(
        aggregate(
            train_df,
            ["category"],
            "count(*) AS orders",
            "count_if(refunded) AS refunds",
        )
    )
    (base_rate,) = category_stats_df.selectExpr(
        "coalesce(sum(refunds) / sum(orders), 0)"
    ).first()
    risk_expr = f"ln((refunds + {_PRIOR_REFUNDS}) / (orders * {base_rate!r}D + {_PRIOR_REFUNDS})) AS risk"
    return aggregate(
        lookup_join(
            order_categories_df,
            category_stats_df.selectExpr("category", risk_expr),
            ["category"],
        ),
        ["order_id"],
        "sum(lines) AS lines",
        "max(coalesce(risk, 0)) AS highest_risk",
        "avg(coalesce(risk, 0)) AS mean_risk",
    )
