"""Daily order volume forecasts for each store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

HALF_LIFE_DAYS = 28
# Number of orders at which a store's weekly seasonality and the chain-wide prior have equal weight.
CHAIN_PRIOR_WEIGHT = 200


def forecast_store_orders(
    orders: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast `horizon_days` days from the cutoff, with actuals and a same-as-last-week baseline.

    The forecast is the store's exponentially weighted level times a weekday factor estimated from
    its full history. Days without orders are zero-filled from the store's first order onwards.
    """
    daily_orders = materialize(
        orders.filter(
            f"order_timestamp < TIMESTAMP_NTZ '{cutoff}' + INTERVAL {horizon_days} DAYS"
        )
        .groupBy(
            "store_id",
            F.expr(f"datediff(date(order_timestamp), DATE '{cutoff}') AS day"),
        )
        .agg(F.expr("count(*) AS orders"))
    )
    daily_series = (
        daily_orders.filter("day < 0")
        .groupBy("store_id")
        .agg(F.expr("min(day) AS first"))
        .selectExpr("store_id", f"explode(sequence(first, {horizon_days - 1})) AS day")
        .join(daily_orders, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day",
            "pmod(day, 7) AS weekday",
            "coalesce(orders, 0) AS orders",
        )
    )
    return (
        daily_series.filter("day >= 0")
        .join(_forecast_by_weekday(daily_series), ["store_id", "weekday"])
        .selectExpr(
            "store_id",
            f"date_add(DATE '{cutoff}', day) AS order_date",
            "orders AS actual_orders",
            "baseline_orders",
            "predicted_orders",
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and for the baseline."""
    return forecast.selectExpr(
        "coalesce(sum(pow(predicted_orders - actual_orders, 2)), 0) AS forecast_error",
        "coalesce(sum(pow(baseline_orders - actual_orders, 2)), 0) AS baseline_error",
    )


def _forecast_by_weekday(daily_series: DataFrame) -> DataFrame:
    store_window = "OVER (PARTITION BY store_id)"
    weekday_stats = (
        daily_series.withColumn(
            "weight", F.expr(f"IF(day < 0, pow(2, day / {HALF_LIFE_DAYS}), 0)")
        )
        .groupBy("store_id", "weekday")
        .agg(
            F.expr("count_if(day < 0) AS days"),
            F.expr("sum(IF(day < 0, orders, 0)) AS seen"),
            F.expr("sum(weight) AS recent_days"),
            F.expr("sum(weight * orders) AS recent_orders"),
            F.expr("sum(IF(day BETWEEN -7 AND -1, orders, 0)) AS baseline_orders"),
        )
        .selectExpr(
            "*",
            f"days * (sum(seen) {store_window} / sum(days) {store_window}) AS if_even",
        )
    )
    chain_prior = weekday_stats.groupBy("weekday").agg(
        F.expr("(sum(seen) + 1) / (sum(if_even) + 1) AS usual")
    )
    factor_sql = (
        f"(seen + {CHAIN_PRIOR_WEIGHT} * usual) / (if_even + {CHAIN_PRIOR_WEIGHT})"
    )
    level_sql = (
        f"sum(recent_orders) {store_window} / sum(recent_days * factor) {store_window}"
    )
    return (
        weekday_stats.join(F.broadcast(chain_prior), "weekday")
        .selectExpr("*", f"{factor_sql} AS factor")
        .selectExpr(
            "store_id",
            "weekday",
            "baseline_orders",
            f"round(factor * {level_sql}, 6) AS predicted_orders",
        )
    )
