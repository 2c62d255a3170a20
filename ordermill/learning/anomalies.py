"""Order anomaly detection using a histogram-based outlier score (Goldstein and Dengel, KI 2012).

Each order feature is binned, and the model consists of the bin frequencies. An order's surprisal
for a feature is the log ratio of the most frequent bin's count to its own bin's count. Fitting
takes one aggregation and no tuning, and the score shows which feature made an order anomalous.
"""

import math

from pyspark.sql import DataFrame

from ordermill.functions.dates import ORDER_DAY, utc_hour
from ordermill.functions.money import LINE_REVENUE
from ordermill.learning.training import build_lookup_sql
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_rank
from ordermill.storage.scratch import materialize

_UNKNOWN_BIN = -1000
_LOG_AMOUNT = "log2(1 + greatest(total_amount, 0))"


def _signed_log2_bin(value: str) -> str:
    return f"signum({value}) * ceil(log2(1 + abs({value})))"


# Each feature has at most a few hundred bins, regardless of the data.
_BINNED_FEATURES = {
    "amount": _signed_log2_bin("total_amount"),
    "amount_for_customer": f"round({_LOG_AMOUNT} - usual_log_amount)",
    "total_unlike_lines": _signed_log2_bin("total_amount - items_total"),
    "line_count": _signed_log2_bin("lines"),
    "quantity": _signed_log2_bin("top_quantity"),
    "unit_price": _signed_log2_bin("top_price"),
    "hour_of_day": f"{utc_hour('order_ts')} div 3",
    "account_age": _signed_log2_bin(f"floor(datediff({ORDER_DAY}, signup_date) / 7)"),
    "currency_for_customer": "floor(log2(currency_share))",
}


def score_order_anomalies(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return every order with its `anomaly_score`, top feature (`main_reason`) and `review_rank`."""
    order_columns = ["order_id", "customer_id", "order_ts", "total_amount", "currency"]
    bin_exprs = (
        f"int(coalesce({expr}, {_UNKNOWN_BIN})) AS {feature}"
        for feature, expr in _BINNED_FEATURES.items()
    )
    binned_df = materialize(
        _add_order_context(customers, orders, items).selectExpr(
            *order_columns, *bin_exprs
        )
    )

    model = _fit_bin_surprisals(binned_df)
    surprisals = ", ".join(
        f"struct({build_lookup_sql(model[feature], feature)} AS surprise, '{feature}' AS trait)"
        for feature in _BINNED_FEATURES
    )
    total_surprisal = " + ".join(
        f"surprises[{i}].surprise" for i in range(len(_BINNED_FEATURES))
    )
    scored_df = binned_df.selectExpr(
        *order_columns, f"array({surprisals}) AS surprises"
    ).selectExpr(
        *order_columns,
        f"rint(({total_surprisal}) * 1000) / 1000 AS anomaly_score",
        "array_max(surprises).trait AS main_reason",
    )
    return with_rank(materialize(scored_df), "anomaly_score", "review_rank")


def _add_order_context(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Enrich orders with line item aggregates and statistics per customer and currency."""
    baskets_df = aggregate(
        items,
        ["order_id"],
        "count(*) AS lines",
        "max(quantity) AS top_quantity",
        "max(unit_price) AS top_price",
        f"sum({LINE_REVENUE}) AS items_total",
    )
    join_keys = ["customer_id", "currency"]
    customer_stats_df = (
        aggregate(
            orders,
            join_keys,
            "count(*) AS n",
            f"avg({_LOG_AMOUNT}) AS usual_log_amount",
        )
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY customer_id) AS currency_share")
        .join(customers.selectExpr("customer_id", "signup_date"), "customer_id", "left")
    )
    return lookup_join(
        orders.join(baskets_df, "order_id", "left"), customer_stats_df, join_keys
    )


def _fit_bin_surprisals(binned_df: DataFrame) -> dict[str, dict[int, float]]:
    """Compute the surprisal of each observed bin, keyed by feature."""
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in _BINNED_FEATURES)
    unpivoted_df = binned_df.selectExpr(
        f"stack({len(_BINNED_FEATURES)}, {stack_args}) AS (trait, bin)"
    )
    histograms = {feature: {} for feature in _BINNED_FEATURES}
    for feature, bin_no, order_count in aggregate(
        unpivoted_df, ["trait", "bin"], "count(*)"
    ).collect():
        histograms[feature][bin_no] = order_count
    return {
        feature: {
            bin_no: math.log(max(counts.values()) / n) for bin_no, n in counts.items()
        }
        for feature, counts in histograms.items()
    }
