"""Chain-wide sales reports."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import baskets, sales
from tillbook.sources.parquet import read_tables

SCENARIOS = (("cut", Decimal("-0.05")), ("rise", Decimal("0.10")))


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per store in descending order."""
    return sales.revenue_by_store(*read_tables(spark, folder, "store_orders", "stores"))


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` customers by total spend."""
    return sales.top_customers(
        *read_tables(spark, folder, "customers", "store_orders"), k
    )


def most_popular_item(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """Return the top `k` menu items by units sold across all stores."""
    return sales.most_popular_item(
        *read_tables(spark, folder, "order_items", "menu_items"), k
    )


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average order value at current menu prices."""
    tables = read_tables(spark, folder, "store_orders", "order_items", "menu_items")
    return sales.average_order_value(*tables)


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by hour of day, busiest first."""
    return sales.busiest_hours(*read_tables(spark, folder, "store_orders"))


def order_trends(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Return order counts, revenue and period-over-period revenue change."""
    return sales.order_trends(*read_tables(spark, folder, "store_orders"), grain)


def sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by menu category and size, at both charged and list prices."""
    return sales.sales_performance(
        *read_tables(spark, folder, "order_items", "menu_items")
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by store, month and category with all subtotals, for pivot tables."""
    tables = read_tables(spark, folder, "order_items", "store_orders", "menu_items")
    return sales.revenue_cube(*tables)


def price_change_scenarios(
    spark: SparkSession,
    folder: str,
    scenarios: Sequence[tuple[str, Decimal]] = SCENARIOS,
) -> DataFrame:
    """Recompute historical revenue under each menu price change scenario."""
    tables = read_tables(spark, folder, "menu_items", "order_items")
    return sales.price_change_scenarios(*tables, scenarios)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count, order line count and total line value."""
    tables = read_tables(spark, folder, "store_orders", "order_items", "menu_items")
    return sales.load_summary(*tables)


def item_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence and lift for pairs of menu items ordered together."""
    return baskets.item_pair_affinity(*read_tables(spark, folder, "order_items"))


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets as candidates for set meals."""
    return baskets.frequent_item_sets(*read_tables(spark, folder, "order_items"))
