"""Buyer models: repeat purchase prediction and segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.customers import build_buyer_profiles
from ordermill.learning.training import (
    HOLD_OUT_DAYS,
    predict_probability,
    with_cutoff_days,
)
from ordermill.operators.frames import aggregate
from ordermill.storage.scratch import materialize

# Aggregates over a customer's prior orders. `age` is an order's age in days at the snapshot date.
_BEHAVIOR_FEATURES = {
    "frequency": "ln(count(age))",
    "recency": "log1p(min(age))",
    "tenure": "log1p(max(age))",
    "recent_pace": "log1p(sum(exp(-age / 30)))",
    "steady_pace": "log1p(sum(exp(-age / 120)))",
    "orders_overdue": "log1p(min(age) * count(age) / (max(age) - min(age) + 30))",
}


def score_repeat_purchases(
    orders: DataFrame, horizon_days: int = HOLD_OUT_DAYS
) -> DataFrame:
    """Return the repeat purchase probability and true label of each buyer as of the cutoff.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by the
    cutoff. Features for both snapshots are computed in a single pass over the orders.
    """
    snapshots_df = (
        with_cutoff_days(orders, horizon_days)
        .selectExpr(
            "customer_id", "day", f"explode(array({-horizon_days}, 0)) AS moment"
        )
        .filter(f"day <= moment + {horizon_days}")
        .selectExpr(
            "customer_id", "moment", "IF(day <= moment, moment - day, NULL) AS age"
        )
    )
    features_df = aggregate(
        snapshots_df,
        ["customer_id", "moment"],
        "count(age) AS prior_orders",
        "any(age IS NULL) AS ordered_again",
        *(f"{expr} AS {name}" for name, expr in _BEHAVIOR_FEATURES.items()),
    )
    buyers_df = materialize(features_df.filter("prior_orders > 0"))
    train_df = buyers_df.filter("moment < 0")
    test_df = buyers_df.filter("moment = 0")
    scored_df = predict_probability(
        train_df, test_df, list(_BEHAVIOR_FEATURES), "ordered_again", "repeat_score"
    )
    return scored_df.selectExpr(
        "customer_id", "prior_orders", "ordered_again", "repeat_score"
    )


def segment_buyers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each buyer a k-means `segment` based on recency, order count and spend.

    The features are log-transformed and standardized, so that neither spend nor the largest
    accounts dominate the distances.
    """
    profiles_df = build_buyer_profiles(orders)
    feature_exprs = [
        "log1p(recency_days)",
        "log1p(total_orders)",
        "log1p(greatest(lifetime_spend, 0))",
    ]
    buyer_count, *feature_stats = profiles_df.selectExpr(
        "count(*)",
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in feature_exprs),
    ).first()
    if buyer_count < 2:
        return profiles_df.selectExpr("*", "0 AS segment")
    z_scores = ", ".join(
        f"({expr} - ({mean!r}D)) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for expr, (mean, stddev) in zip(feature_exprs, feature_stats)
    )
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.expr(f"array({z_scores})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=15, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
