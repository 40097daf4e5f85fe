"""Store performance and ingredient usage reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import ingredients, stores
from tillbook.sources.parquet import read_tables


def popular_items_by_store(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return each store's top `k` menu items by units sold."""
    tables = read_tables(spark, folder, "store_orders", "order_items", "menu_items")
    return stores.popular_items_by_store(*tables, k)


def store_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stores by order count, revenue, guest orders and cancellations."""
    return stores.store_comparison(
        *read_tables(spark, folder, "store_orders", "stores")
    )


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each store's recorded order totals against its order lines and menu prices."""
    tables = read_tables(spark, folder, "store_orders", "order_items", "menu_items")
    return stores.reconcile_order_totals(*tables)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per store for every calendar day, with weekly and running totals."""
    return stores.daily_revenue_trend(
        *read_tables(spark, folder, "store_orders", "stores")
    )


def store_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Find the busiest 60-minute window per store and weekday, for shift planning."""
    return stores.store_peak_load(*read_tables(spark, folder, "store_orders"))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer counts per store and month, with subtotals."""
    return stores.approx_distinct_customers(*read_tables(spark, folder, "store_orders"))


def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value percentiles per store and chain-wide."""
    return stores.approx_order_value_percentiles(
        *read_tables(spark, folder, "store_orders")
    )


def ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ingredient's total usage across all sales, alongside its stock level."""
    tables = read_tables(
        spark, folder, "order_items", "item_ingredients", "ingredients"
    )
    return ingredients.ingredient_usage(*tables)


def ingredient_usage_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly usage per store and ingredient."""
    tables = read_tables(
        spark, folder, "store_orders", "order_items", "item_ingredients"
    )
    return ingredients.ingredient_usage_patterns(*tables)


def ingredient_stock_runout(spark: SparkSession, folder: str) -> DataFrame:
    """Count the historical orders that each ingredient's current stock would have covered."""
    table_names = ("store_orders", "order_items", "item_ingredients", "ingredients")
    return ingredients.ingredient_stock_runout(
        *read_tables(spark, folder, *table_names)
    )
