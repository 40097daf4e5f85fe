"""Models, each evaluated on the holdout period after its cutoff date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    cancellation,
    elasticity,
    forecast,
    recommend,
    retention,
    segments,
)
from tillbook.sources.parquet import read_tables
from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)

CUTOFF = date(2024, 11, 1)
FORECAST_CUTOFF = date(2024, 12, 4)


def forecast_store_orders(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return a four-week forecast of daily orders per store, alongside the actual counts."""
    (orders,) = read_tables(spark, folder, "store_orders")
    daily_forecast = materialize(forecast.forecast_store_orders(orders, cutoff))
    errors = forecast.compute_forecast_errors(daily_forecast).first()
    log.info("Squared error: %.1f for the forecast and %.1f for the baseline.", *errors)
    return daily_forecast


def recommend_items(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five menu items for each customer."""
    tables = read_tables(spark, folder, "store_orders", "order_items", "menu_items")
    return recommend.recommend_items(*tables, cutoff)


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments by menu preference."""
    tables = read_tables(spark, folder, "store_orders", "order_items", "menu_items")
    return segments.segment_customers(*tables)


def predict_cancellation(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each recent order."""
    tables = read_tables(spark, folder, "store_orders", "order_items")
    return cancellation.predict_cancellation(*tables, cutoff)


def predict_customer_return(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of ordering again within 60 days."""
    return retention.predict_customer_return(
        *read_tables(spark, folder, "store_orders"), cutoff
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's price elasticity: the percent change in sales per 1% price change."""
    return elasticity.price_elasticity(
        *read_tables(spark, folder, "order_items", "store_orders")
    )
