"""Customer and order queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import pricing
from tillbook.reports import customers, orders, signups
from tillbook.sources.parquet import read_tables


def customer_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paying customer's rank and decile by total spend."""
    tables = read_tables(spark, folder, "customers", "store_orders")
    return customers.customer_value_ranking(*tables)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.cohort_retention(*read_tables(spark, folder, "store_orders"))


def link_duplicate_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Link likely duplicate sign-ups using their contact details before masking."""
    return signups.link_duplicate_signups(*read_tables(spark, folder, "new_customers"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each order's lines at the prices charged, ignoring the stored total."""
    return pricing.order_totals(*read_tables(spark, folder, "order_items"))


def order_sizes(spark: SparkSession, folder: str, largest: int = 10) -> DataFrame:
    """Return the distribution of orders and revenue by order size."""
    return orders.order_sizes(
        *read_tables(spark, folder, "store_orders", "order_items"), largest
    )


def double_submitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate order submissions, which overstate revenue."""
    tables = read_tables(spark, folder, "store_orders", "order_items")
    return orders.double_submitted_orders(*tables)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status history, with the validity interval of each status."""
    return orders.order_status_history(*read_tables(spark, folder, "order_updates"))
