"""Precomputed tables for dashboard tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillbook.functions.money import CHARGED_AMOUNT_SQL, LIST_AMOUNT_SQL, TOTAL_TYPE
from tillbook.functions.times import month_start
from tillbook.operators.joins import lookup_join, prefilter_by_keys
from tillbook.operators.messages import CHANGE_COLUMNS, merge_latest_changes
from tillbook.operators.updates import add_to_totals
from tillbook.reports.stores import aggregate_daily_totals
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

LINE_EXTRACT = "order_line_extract"
DAILY_SUMMARY = "daily_summary"
SUMMARY_ORDERS = "daily_summary_orders"
SUMMARY_CHANGES = "daily_summary_changes"

STORE_DAY = ["store_id", "order_date"]


def publish_line_extract(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite LINE_EXTRACT with order lines joined to their order, store and menu item.

    The extract is partitioned by month and contains no customer names or contact details.
    """
    orders = tables["store_orders"].withColumn(
        "order_month", month_start("order_timestamp")
    )
    lines = lookup_join(tables["order_items"], orders.drop("total_amount"), "order_id")
    lines = lookup_join(
        lines, tables["stores"].selectExpr("store_id", "city"), "store_id"
    )
    extract = lookup_join(lines, tables["menu_items"], "item_id").selectExpr(
        "order_item_id",
        "order_id",
        "order_month",
        "order_timestamp",
        "status",
        "customer_id",
        "store_id",
        "city",
        "item_id",
        "name AS menu_item",
        "category",
        "size",
        "quantity",
        f"CAST({CHARGED_AMOUNT_SQL} AS {TOTAL_TYPE}) AS line_revenue",
        f"CAST({LIST_AMOUNT_SQL} AS {TOTAL_TYPE}) AS list_revenue",
    )
    with warehouse.transaction() as txn:
        # Rebalance so tasks don't each write a small file per month. Large months are still split.
        rebalanced = extract.hint("rebalance", "order_month")
        txn.replace(LINE_EXTRACT, rebalanced, partition_by=["order_month"])


def build_daily_summary(warehouse: Warehouse) -> None:
    """Fully rebuild DAILY_SUMMARY from the stored orders.

    The orders are snapshotted as SUMMARY_ORDERS, so later deltas are computed against the rows
    that were aggregated, even if other jobs modify the orders. Rebuild to include new orders.
    """
    with warehouse.transaction() as txn:
        txn.replace(DAILY_SUMMARY, aggregate_daily_totals(txn["store_orders"]))
        txn.pin("store_orders", SUMMARY_ORDERS)
        txn.drop(SUMMARY_CHANGES)


def refresh_daily_summary(warehouse: Warehouse, order_updates: DataFrame) -> None:
    """Incrementally apply a batch of updates to the affected store/date rows of DAILY_SUMMARY.

    SUMMARY_CHANGES tracks the latest changes applied for each order. Only the delta against that
    state is added to the summary, so stale and duplicate updates have no effect.
    """
    with warehouse.transaction() as txn:
        summary = txn[DAILY_SUMMARY]
        latest_changes = merge_latest_changes(order_updates, txn.get(SUMMARY_CHANGES))
        orders = prefilter_by_keys(txn[SUMMARY_ORDERS], order_updates, ["order_id"])
        affected = materialize(latest_changes.join(orders, "order_id"))
        cancelled = "bigint(coalesce({}.value, status) = 'Cancelled')".format
        amount = "coalesce({}.value, total_amount)".format
        deltas = affected.selectExpr(
            "store_id",
            "date(order_timestamp) AS order_date",
            "0L AS total_orders",
            f"{cancelled('status_change')} - {cancelled('old_status')} AS cancelled_orders",
            f"CAST({amount('amount_change')} - {amount('old_amount')} AS {TOTAL_TYPE}) AS revenue",
        ).filter("cancelled_orders <> 0 OR revenue <> 0")
        updated_totals = add_to_totals(summary, deltas, STORE_DAY)
        txn.together(
            lambda: txn.upsert(DAILY_SUMMARY, updated_totals, STORE_DAY),
            lambda: txn.upsert(
                SUMMARY_CHANGES, affected.selectExpr(*CHANGE_COLUMNS), ["order_id"]
            ),
        )
