"""Queries that train and apply the models on a dataset's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.learning.anomalies import score_order_anomalies
from ordermill.learning.buyers import score_repeat_purchases, segment_buyers
from ordermill.learning.forecast import forecast_revenue
from ordermill.learning.recommend import generate_recommendations
from ordermill.learning.refunds import score_refund_risk
from ordermill.schema import ORDER_ITEMS, ORDERS, TABLES
from ordermill.sources.dataset import Dataset


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last four weeks' revenue with a forecast from prior trend and weekly seasonality."""
    return forecast_revenue(Dataset(spark, data_dir).stored(ORDERS))


def predict_order_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of orders from the last 60 days, training on earlier orders."""
    return score_refund_risk(*map(Dataset(spark, data_dir).stored, TABLES))


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within 60 days, to assess churn risk."""
    return score_repeat_purchases(Dataset(spark, data_dir).stored(ORDERS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, order count and spend."""
    return segment_buyers(Dataset(spark, data_dir).stored(ORDERS))


def recommend_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased SKUs per customer, holding out the last 60 days."""
    dataset = Dataset(spark, data_dir)
    return generate_recommendations(dataset.stored(ORDERS), dataset.stored(ORDER_ITEMS))


def detect_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by an anomaly score based on amount, basket, time and customer features."""
    return score_order_anomalies(*map(Dataset(spark, data_dir).stored, TABLES))
