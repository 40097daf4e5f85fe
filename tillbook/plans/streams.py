"""Run streaming jobs over all messages in the input folder. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import prefilter_by_keys
from tillbook.sources.parquet import (
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tillbook.streaming import ingest, sales, status
from tillbook.streaming.runner import read_messages


def stream_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each valid new order once as it arrives, and return the inserted orders."""
    job = ingest.load_orders(read_messages(spark, folder, "new_orders"))
    snapshot = job.catch_up(create_working_copy(spark, folder))
    inserted_orders = snapshot[ingest.STREAMED_ORDERS]
    return inserted_orders.join(
        prefilter_by_keys(snapshot["store_orders"], inserted_orders, ["order_id"]),
        "order_id",
    )


def stream_mask_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sign-ups to a landing table, masking contact details before they are written."""
    job = ingest.mask_signups(read_messages(spark, folder, "new_customers"))
    return job.catch_up(create_scratch_warehouse(spark))[ingest.MASKED_SIGNUPS]


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current status of each order."""
    job = status.order_status(read_messages(spark, folder, "order_updates"))
    return job.catch_up(create_scratch_warehouse(spark))[status.CURRENT_STATUS]


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that stayed open for more than an hour."""
    streams = (
        read_messages(spark, folder, name) for name in ("new_orders", "order_updates")
    )
    return status.overdue_orders(*streams).catch_up(create_scratch_warehouse(spark))[
        status.OVERDUE_ORDERS
    ]


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each store's orders in hourly tumbling windows on the order timestamp."""
    job = sales.hourly_orders(read_messages(spark, folder, "new_orders"))
    return job.catch_up(create_scratch_warehouse(spark))[sales.HOURLY_ORDERS]


def stream_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative revenue per store from incoming orders and order lines."""
    streams = (
        read_messages(spark, folder, name) for name in ("new_orders", "new_order_items")
    )
    return sales.revenue_by_store(*streams).catch_up(create_scratch_warehouse(spark))[
        sales.STORE_REVENUE
    ]


def stream_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling items per day from incoming order lines."""
    order_lines = read_messages(spark, folder, "new_order_items")
    job = sales.popular_items(order_lines, *read_tables(spark, folder, "menu_items"))
    return job.catch_up(create_scratch_warehouse(spark))[sales.BEST_SELLERS]


def stream_ingredient_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return remaining stock per ingredient after incoming order lines, with shortages flagged."""
    order_lines = read_messages(spark, folder, "new_order_items")
    ingredient_tables = read_tables(spark, folder, "item_ingredients", "ingredients")
    job = sales.ingredient_usage(order_lines, *ingredient_tables)
    return job.catch_up(create_scratch_warehouse(spark))[sales.REMAINING_STOCK]
