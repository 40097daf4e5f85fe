"""Update and delete stored rows, and refresh derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import timestamp_ntz_literal
from tillbook.jobs import dashboards, maintenance
from tillbook.operators.deletes import find_delete_blockers
from tillbook.operators.joins import prefilter_by_keys
from tillbook.operators.profiles import count_by_table
from tillbook.schema import STORED_TABLES
from tillbook.sources.parquet import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from tillbook.sources.warehouse import Snapshot


def refresh_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each order's total from its lines and return the orders with a change flag."""
    return maintenance.refresh_order_totals(create_working_copy(spark, folder))


def update_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest status and total from the updates, and return all stored orders."""
    warehouse = create_working_copy(spark, folder)
    maintenance.update_orders(warehouse, *read_tables(spark, folder, "order_updates"))
    return warehouse.snapshot()["store_orders"]


def delete_orders_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested orders, cascading to their lines, and return the remaining lines."""
    return _simulate_deletes(spark, folder, "order_id")["order_items"]


def delete_menu_items_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested menu items with no sales and return the remaining items with recipes."""
    snapshot = _simulate_deletes(spark, folder, "item_id")
    menu_items = snapshot["menu_items"].selectExpr("item_id", "name")
    return menu_items.join(snapshot["item_ingredients"], "item_id", "left")


def delete_customers_set_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested customers, null their orders' `customer_id`, and return all orders."""
    return _simulate_deletes(spark, folder, "customer_id")["store_orders"]


def delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """Find stores, ingredients and menu items whose requested deletion is blocked by child rows."""
    tables = open_tables(spark, folder)
    return (
        find_delete_blockers(tables, tables["delete_requests"])
        .groupBy("table_name", "row_id", "child_rows")
        .agg(F.expr("count(*) AS requests"))
    )


def apply_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all unblocked delete requests and return affected row counts per table."""
    warehouse = create_working_copy(spark, folder)
    before = warehouse.snapshot()
    (requests,) = read_tables(spark, folder, "delete_requests")
    maintenance.apply_delete_requests(warehouse, requests)
    after = warehouse.snapshot()
    customer_orders = prefilter_by_keys(
        before["store_orders"], requests, ["customer_id"]
    ).dropna(subset="customer_id")
    guest_orders = after["store_orders"].filter("customer_id IS NULL")
    row_counts = count_by_table(
        rows_before=before,
        rows_changed={
            "store_orders": guest_orders.join(customer_orders, "order_id", "left_semi")
        },
        rows_after={name: after[name] for name in STORED_TABLES},
    )
    deleted_expr = "rows_before - rows_after AS rows_deleted"
    return row_counts.selectExpr(
        "table_name", "rows_before", deleted_expr, "rows_changed", "rows_after"
    )


def order_line_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the denormalized order line table for dashboards, partitioned by month."""
    warehouse = create_scratch_warehouse(spark)
    dashboards.publish_line_extract(warehouse, open_tables(spark, folder))
    return warehouse.snapshot()[dashboards.LINE_EXTRACT]


def refresh_daily_summary(
    spark: SparkSession, folder: str, batches: int = 2
) -> DataFrame:
    """Aggregate orders by store and day, then apply update batches in arrival order."""
    warehouse = create_working_copy(spark, folder)
    dashboards.build_daily_summary(warehouse)
    for batch in _split_by_arrival_time(
        *read_tables(spark, folder, "order_updates"), batches
    ):
        dashboards.refresh_daily_summary(warehouse, batch)
    return warehouse.snapshot()[dashboards.DAILY_SUMMARY]


def _simulate_deletes(spark: SparkSession, folder: str, key: str) -> Snapshot:
    warehouse = create_working_copy(spark, folder)
    (requests,) = read_tables(spark, folder, "delete_requests")
    maintenance.apply_delete_requests(warehouse, requests.selectExpr("message_id", key))
    return warehouse.snapshot()


def _split_by_arrival_time(messages: DataFrame, batches: int) -> list[DataFrame]:
    """Split messages into batches covering equal intervals of `received_at`."""
    min_ts, max_ts = messages.selectExpr("min(received_at)", "max(received_at)").first()
    batch_dfs = []
    for batch_number in range(1, batches if min_ts else 0):
        before_cutoff = F.col("received_at") < timestamp_ntz_literal(
            min_ts + (max_ts - min_ts) * batch_number / batches
        )
        batch_dfs.append(messages.filter(before_cutoff))
        messages = messages.filter(~before_cutoff)
    return [*batch_dfs, messages]
