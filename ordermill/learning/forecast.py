"""Daily revenue forecasting with a linear trend and multiplicative day-of-week seasonality."""

from pyspark.sql import DataFrame

from ordermill.analytics.revenue import fill_missing_dates
from ordermill.functions.dates import ORDER_DAY
from ordermill.operators.frames import aggregate

# The slope of a short history mostly reflects weekly seasonality, so it is shrunk toward zero.
# With this many days of history, the slope is halved.
_HALF_TREND_DAYS = 28
_OUTLIER_SIGMAS = 2.5


def forecast_revenue(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return actual and forecast revenue for the last `horizon_days` days, trained on earlier days.

    The model is fitted twice. Days with large residuals in the first fit (sales peaks, outages) are
    excluded from the second. Only the daily aggregation is expensive; the fit uses one row per day.
    """
    daily_df = aggregate(
        orders, [f"{ORDER_DAY} AS date"], "sum(total_amount) AS actual_revenue"
    )
    series_df = (
        fill_missing_dates(daily_df)
        .selectExpr("*", f"datediff(date, max(date) OVER ()) + {horizon_days} AS day")
        .selectExpr("*", "IF(day <= 0, double(actual_revenue), NULL) AS known")
    )
    is_outlier = (
        f"abs(known - fit) > {_OUTLIER_SIGMAS} * sqrt(avg(pow(known - fit, 2)) OVER ())"
    )
    outliers_masked_df = _add_fitted_values(series_df).selectExpr(
        "date", "actual_revenue", "day", f"IF({is_outlier}, NULL, known) AS known"
    )
    return (
        _add_fitted_values(outliers_masked_df)
        .filter("day > 0")
        .selectExpr("date", "actual_revenue", "coalesce(fit, 0) AS forecast_revenue")
    )


def _add_fitted_values(series_df: DataFrame) -> DataFrame:
    regularized_sxx = f"regr_sxx(known, day) OVER () + pow({_HALF_TREND_DAYS}, 3) / 12"
    slope = f"regr_sxy(known, day) OVER () / ({regularized_sxx})"
    trend = f"avg(known) OVER () + {slope} * (day - regr_avgx(known, day) OVER ())"
    weekday_window = "OVER (PARTITION BY weekday(date))"
    seasonal_factor = f"""try_divide(sum(known) {weekday_window},
        sum(IF(known IS NULL, NULL, trend)) {weekday_window})"""
    return series_df.selectExpr("*", f"{trend} AS trend").selectExpr(
        *series_df.columns, f"trend * coalesce({seasonal_factor}, 1) AS fit"
    )
