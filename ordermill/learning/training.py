"""Shared model training utilities: a time-based train/holdout split and a binary classifier."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ordermill.functions.dates import ORDER_DAY, utc_day

HOLD_OUT_DAYS = 60


def with_cutoff_days(orders: DataFrame, hold_out_days: int) -> DataFrame:
    """Add a `day` offset to the orders: 0 on the last training day, positive in the holdout period."""
    (last_day,) = orders.selectExpr(
        f"coalesce(unix_date({utc_day('max(order_ts)')}), 0)"
    ).first()
    return orders.selectExpr(
        "*", f"unix_date({ORDER_DAY}) - ({last_day - hold_out_days}) AS day"
    )


def build_lookup_sql(mapping: dict[int, float], key_expr: str) -> str:
    """Build a SQL expression that looks up an integer key in a small map, defaulting to 0."""
    entries = ", ".join(f"{key}, {value!r}D" for key, value in mapping.items())
    return f"coalesce(map({entries})[{key_expr}], 0D)" if mapping else "0D"


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label: str,
    score_col: str,
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add its predicted probability to `scoring_df`.

    `features` and the boolean `label` are SQL expressions, and the fitted model is applied as SQL
    too. If either class is missing from `train_df`, every row gets the smoothed base rate instead.
    """
    total, positives = train_df.selectExpr("count(*)", f"count_if({label})").first()
    if positives in (0, total):
        return scoring_df.withColumn(score_col, lit((positives + 1) / (total + 2)))
    vector = array_to_vector(
        expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    )
    assembled_df = train_df.select(
        vector.alias("features"), expr(f"double({label}) AS label")
    )
    model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-4).fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight!r}D * ({feature})" for weight, feature in zip(weights, features))
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return scoring_df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS {score_col}")
