"""Test that the models beat simple baselines on the holdout period without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ordermill.learning import queries
from ordermill.learning.anomalies import score_order_anomalies
from ordermill.learning.buyers import score_repeat_purchases, segment_buyers
from ordermill.learning.forecast import forecast_revenue
from ordermill.learning.recommend import generate_recommendations
from ordermill.learning.refunds import score_refund_risk
from ordermill.schema import ORDERS, TABLES
from ordermill.sources.dataset import Dataset
from tests.support.datasets import read_rows
from tests.support.results import assert_same_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def last_day(folder: str):
    return max(order["order_ts"] for order in read_rows(folder, "stored_orders")).date()


def held_out(folder: str, days: int) -> str:
    return f"order_ts >= TIMESTAMP '{last_day(folder) - timedelta(days - 1)} 00:00:00Z'"


def assert_same_scores(left, right, key_col: str, score_col: str) -> None:
    assert dict(left.select(key_col, score_col).collect()) == pytest.approx(
        dict(right.select(key_col, score_col).collect())
    )


@pytest.mark.parametrize(
    ("dataset", "baseline_days"), [("medium", 10_000), ("large", 28)]
)
def test_forecast_beats_mean_baseline(spark, request, dataset, baseline_days):
    folder = request.getfixturevalue(dataset)
    orders = pd.DataFrame(read_rows(folder, "stored_orders"))
    revenue = (
        orders.set_index("order_ts")
        .total_amount.astype(float)
        .resample("D")
        .sum()
        .to_numpy()
    )
    train, holdout = revenue[:-28], revenue[-28:]

    result = to_pandas(queries.forecast_daily_revenue(spark, folder)).sort_values(
        "date"
    )

    assert result.actual_revenue.astype(float).tolist() == pytest.approx(holdout)
    mae = np.abs(result.forecast_revenue - holdout).mean()
    assert mae <= 0.85 * np.abs(train[-baseline_days:].mean() - holdout).mean()


def test_holdout_amounts_do_not_leak_into_forecast(spark, medium):
    orders = Dataset(spark, medium).stored(ORDERS)
    altered = orders.withColumn(
        "total_amount", expr(f"IF({held_out(medium, 28)}, 1, total_amount)")
    )
    assert_same_scores(
        forecast_revenue(orders), forecast_revenue(altered), "date", "forecast_revenue"
    )


def test_refund_scores_meet_auc_threshold_without_leakage(spark, medium):
    customers, orders, items = map(Dataset(spark, medium).stored, TABLES)
    altered = orders.withColumn(
        "status", expr(f"IF({held_out(medium, 60)}, 'refunded', status)")
    )

    result = queries.predict_order_refund(spark, medium)

    scored = to_pandas(result)
    assert len(scored) == orders.where(held_out(medium, 60)).count()
    assert auc(scored.refund_score, scored.refunded) >= 0.7
    assert_same_scores(
        result, score_refund_risk(customers, altered, items), "order_id", "refund_score"
    )


def test_repeat_scores_meet_auc_threshold_without_leakage(spark, medium):
    orders = Dataset(spark, medium).stored(ORDERS)
    is_holdout = held_out(medium, 60)
    altered = orders.withColumn(
        "customer_id", expr(f"IF({is_holdout}, -1, customer_id)")
    )

    result = queries.predict_repeat_purchase(spark, medium)

    scored = to_pandas(result).set_index("customer_id")
    prior_customer_ids = to_pandas(orders.where(f"NOT {is_holdout}")).customer_id
    assert scored.prior_orders.to_dict() == Counter(prior_customer_ids)
    assert set(scored.index[scored.ordered_again]) == set(prior_customer_ids) & set(
        to_pandas(orders.where(is_holdout)).customer_id
    )
    assert auc(scored.repeat_score, scored.ordered_again) >= 0.78
    assert_same_scores(
        result, score_repeat_purchases(altered), "customer_id", "repeat_score"
    )


def test_insufficient_history_yields_constant_predictions(spark, small):
    customers, orders, items = map(Dataset(spark, small).stored, TABLES)
    orders_20d = orders.where(held_out(small, 20))
    orders_90d = orders.where(held_out(small, 90))

    assert set(to_pandas(forecast_revenue(orders_20d)).forecast_revenue) == {0}
    assert set(
        to_pandas(score_refund_risk(customers, orders_20d, items)).refund_score
    ) == {0.5}
    assert set(to_pandas(score_repeat_purchases(orders_90d)).repeat_score) == {0.5}


def test_orders_without_items_or_customer_are_scored(spark, awkward):
    assert (
        to_pandas(queries.predict_order_refund(spark, awkward))
        .refund_score.between(0, 1)
        .all()
    )
    assert (
        to_pandas(queries.predict_repeat_purchase(spark, awkward))
        .repeat_score.between(0, 1)
        .all()
    )
    assert (
        to_pandas(queries.detect_unusual_orders(spark, awkward)).review_rank.count()
        == 120
    )


def test_segments_have_low_within_cluster_variance(spark, medium):
    result = to_pandas(queries.customer_segments(spark, medium))
    features = np.log1p(
        result[["recency_days", "total_orders", "lifetime_spend"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std()

    squared_errors = (
        features - features.groupby(result.segment).transform("mean")
    ) ** 2
    assert set(result.segment) == set(range(5))
    assert squared_errors.to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


def test_identical_buyers_share_a_segment(spark):
    orders = spark.range(9).selectExpr(
        "id AS customer_id", "timestamp_seconds(0) AS order_ts", "0.10 AS total_amount"
    )
    assert to_pandas(segment_buyers(orders)).segment.tolist() == [0] * 9


@pytest.mark.parametrize(("dataset", "gain"), [("awkward", 0), ("medium", 1.5)])
def test_recommendations_are_complete_unpurchased_and_beat_baseline(
    spark, request, dataset, gain
):
    folder = request.getfixturevalue(dataset)
    cutoff = last_day(folder) - timedelta(60)
    orders = {order["order_id"]: order for order in read_rows(folder, "stored_orders")}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for item in read_rows(folder, "stored_order_items"):
        if order := orders.get(item["order_id"]):
            split = train if order["order_ts"].date() <= cutoff else holdout
            split[order["customer_id"]].add(item["sku"])
    popularity = Counter(sku for skus in train.values() for sku in skus)
    best_sellers = sorted(popularity, key=lambda sku: (-popularity[sku], sku))

    result = to_pandas(queries.recommend_skus(spark, folder)).sort_values(
        "suggestion_no"
    )

    assert set(result.customer_id) == {
        c for c, skus in train.items() if len(skus) < len(popularity)
    }
    hits = baseline_hits = 0
    for customer, rows in result.groupby("customer_id"):
        unpurchased = [sku for sku in best_sellers if sku not in train[customer]]
        assert rows.suggestion_no.tolist() == list(range(1, len(unpurchased[:10]) + 1))
        assert rows.sku.is_unique and set(rows.sku) <= set(unpurchased)
        assert rows.score.is_monotonic_decreasing
        hits += len(holdout[customer] & set(rows.sku))
        baseline_hits += len(holdout[customer] & set(unpurchased[:10]))
    assert hits >= gain * baseline_hits


def test_recommendations_are_independent_of_page_size(spark, small):
    _, orders, items = map(Dataset(spark, small).stored, TABLES)
    assert_same_rows(
        generate_recommendations(orders, items, page_size=3),
        generate_recommendations(orders, items),
    )


def test_injected_anomalies_rank_near_top(spark, medium):
    customers, orders, items = map(Dataset(spark, medium).stored, TABLES)
    overcharged_id, bulk_id = (
        row.order_id for row in items.where("line_no = 1").orderBy("order_id").take(2)
    )
    orders = orders.withColumn(
        "total_amount", expr(f"IF(order_id = {overcharged_id}, 90000, total_amount)")
    )
    items = items.withColumn(
        "quantity", expr(f"IF(order_id = {bulk_id}, 5000, quantity)")
    )

    result = to_pandas(score_order_anomalies(customers, orders, items)).set_index(
        "order_id"
    )

    assert (
        result.review_rank == result.anomaly_score.rank(method="min", ascending=False)
    ).all()
    assert result.review_rank[[overcharged_id, bulk_id]].max() <= len(result) / 200
    assert result.main_reason[bulk_id] in ("quantity", "total_unlike_lines")
