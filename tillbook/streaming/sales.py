"""Streaming sales aggregates. Each micro-batch incrementally updates only the affected totals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import CHARGED_AMOUNT_SQL, TOTAL_TYPE, money_sum
from tillbook.functions.times import hour_start, interval
from tillbook.operators.conform import conform_types
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.ranking import top_items
from tillbook.operators.updates import add_to_totals
from tillbook.reports.ingredients import compute_ingredient_usage
from tillbook.schema import ORDER_ITEMS
from tillbook.sources.warehouse import Transaction
from tillbook.streaming.runner import StreamJob, deduplicate_stream

HOURLY_ORDERS = "hourly_orders"
LATE_ORDERS = "late_orders"
ORDER_REVENUE = "order_revenue"
STORE_REVENUE = "store_revenue"
DAILY_UNITS = "daily_item_units"
BEST_SELLERS = "daily_best_sellers"
REMAINING_STOCK = "remaining_stock"


def hourly_orders(
    messages: DataFrame, too_late: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Count distinct orders by store and hour in HOURLY_ORDERS; route late ones to LATE_ORDERS.

    A message is late if `received_at` is more than `too_late` after its `order_timestamp`. A
    watermark would depend on other messages, making the counts sensitive to arrival order.
    """
    is_late = F.col("received_at") - interval(too_late) > F.col("order_timestamp")
    events = messages.dropna(subset=["order_id", "store_id", "order_timestamp"]).select(
        "order_id",
        "store_id",
        hour_start("order_timestamp").alias("hour_start"),
        F.when(is_late, F.struct("message_id", "received_at", "order_timestamp")).alias(
            "late"
        ),
    )
    key_cols = ["store_id", "hour_start"]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        increments = batch.filter("late IS NULL").selectExpr(
            *key_cols, "1L AS total_orders"
        )
        hourly_totals = add_to_totals(txn.get(HOURLY_ORDERS), increments, key_cols)
        late_orders = batch.filter("late IS NOT NULL").selectExpr(
            "late.*", "order_id", "store_id"
        )
        txn.together(
            lambda: txn.upsert(HOURLY_ORDERS, hourly_totals, key_cols),
            lambda: txn.append(LATE_ORDERS, late_orders),
        )

    return StreamJob("hourly_orders", deduplicate_stream(events), process_batch)


def revenue_by_store(orders: DataFrame, lines: DataFrame) -> StreamJob:
    """Maintain STORE_REVENUE from orders and order lines, either of which may arrive first.

    ORDER_REVENUE holds one row per order, including its store once known. Lines are aggregated
    there because a stream-stream join would keep every line in state indefinitely. Store totals
    are adjusted by the delta between an order's old and new rows, which also handles an earlier
    message arriving out of order with a different store.
    """
    headers = orders.selectExpr("message_id", "order_id", "store_id").dropna()
    line_revenue = (
        conform_types(lines, ORDER_ITEMS)
        .filter("quantity > 0")
        .selectExpr("message_id", "order_id", f"{CHARGED_AMOUNT_SQL} AS revenue")
        .dropna()
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        updates = batch.selectExpr(
            "order_id",
            "IF(store_id IS NULL, NULL, message_id) AS message_id",
            "store_id",
            "bigint(revenue IS NOT NULL) AS lines",
            "revenue",
        )
        order_ids = batch.selectExpr("order_id").distinct()
        old_rows = txn.get(ORDER_REVENUE, updates.limit(0)).join(
            order_ids, "order_id", "left_semi"
        )
        merged = (
            union_all([old_rows, updates])
            .groupBy("order_id")
            .agg(
                F.expr("min(message_id) AS message_id"),
                F.expr("min_by(store_id, message_id) AS store_id"),
                F.expr("sum(lines) AS lines"),
                money_sum("revenue").alias("revenue"),
            )
        )
        new_rows = txn.upsert(ORDER_REVENUE, merged, ["order_id"])
        deltas = _compute_store_deltas(new_rows, 1).union(
            _compute_store_deltas(old_rows, -1)
        )
        store_totals = add_to_totals(txn.get(STORE_REVENUE), deltas, ["store_id"])
        txn.upsert(STORE_REVENUE, store_totals, ["store_id"], keep="total_lines > 0")

    return StreamJob(
        "revenue_by_store",
        deduplicate_stream(union_all([headers, line_revenue])),
        process_batch,
    )


def popular_items(lines: DataFrame, menu_items: DataFrame, k: int = 3) -> StreamJob:
    """Maintain the top `k` items per day in BEST_SELLERS, re-ranking only the affected days."""
    sold_lines = (
        _filter_sold_lines(lines)
        .selectExpr("*", "date(received_at) AS sale_date")
        .drop("received_at")
    )
    key_cols = ["sale_date", "item_id"]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        matched_lines = lookup_join(
            batch, menu_items.selectExpr("item_id"), "item_id", "left_semi"
        )
        units = matched_lines.selectExpr(*key_cols, "bigint(quantity) AS units")
        totals = add_to_totals(txn.get(DAILY_UNITS), units, key_cols)
        upserted = txn.upsert(DAILY_UNITS, totals, key_cols)
        daily_units = lookup_join(
            txn[DAILY_UNITS], upserted.selectExpr("sale_date").distinct(), "sale_date"
        )
        # Unit totals only increase, so the upsert overwrites every existing rank for these days.
        best_sellers = top_items(daily_units, menu_items, "sale_date", k)
        txn.upsert(BEST_SELLERS, best_sellers, ["sale_date", "item_rank"])

    return StreamJob("popular_items", deduplicate_stream(sold_lines), process_batch)


def ingredient_usage(
    lines: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> StreamJob:
    """Maintain one row per ingredient in REMAINING_STOCK without modifying the source stock."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        usage_dfs = [
            ingredients.selectExpr("ingredient_id"),
            compute_ingredient_usage(batch, recipes),
        ]
        if REMAINING_STOCK in txn:
            usage_dfs.append(
                txn[REMAINING_STOCK].selectExpr("ingredient_id", "quantity_used")
            )
        stock = (
            union_all(usage_dfs)
            .groupBy("ingredient_id")
            .agg(money_sum("quantity_used").alias("quantity_used"))
            .join(ingredients, "ingredient_id")
            .selectExpr(
                "ingredient_id",
                "quantity_used",
                "stock_quantity - quantity_used AS stock_left",
                "stock_quantity < quantity_used AS is_short",
            )
        )
        txn.replace(REMAINING_STOCK, stock)

    return StreamJob(
        "ingredient_usage",
        deduplicate_stream(_filter_sold_lines(lines).drop("received_at")),
        process_batch,
    )


def _filter_sold_lines(lines: DataFrame) -> DataFrame:
    valid_lines = lines.filter("quantity > 0 AND item_id IS NOT NULL")
    return valid_lines.selectExpr("message_id", "received_at", "item_id", "quantity")


def _compute_store_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Convert ORDER_REVENUE rows to store total deltas. `sign` is 1 to add or -1 to retract."""
    return orders.filter("store_id IS NOT NULL AND lines > 0").selectExpr(
        "store_id",
        f"{sign}L AS total_orders",
        f"{sign} * lines AS total_lines",
        f"CAST({'' if sign > 0 else '-'}revenue AS {TOTAL_TYPE}) AS revenue",
    )
