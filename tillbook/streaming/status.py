"""Streaming jobs that track order status.

Per-order state uses only min and max aggregates, which are unaffected by duplicates and
arrival order, so these streams need no per-message deduplication state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import interval
from tillbook.operators.joins import union_all
from tillbook.operators.messages import filter_valid_updates
from tillbook.operators.updates import merge
from tillbook.sources.warehouse import Transaction
from tillbook.streaming.runner import StreamJob

CURRENT_STATUS = "current_status"
OVERDUE_ORDERS = "overdue_orders"
WAITING_ORDERS = "waiting_orders"
QUEUE_WATERMARK = "queue_clock"


def order_status(order_updates: DataFrame) -> StreamJob:
    """Maintain each order's latest status in CURRENT_STATUS, by event time, not arrival order."""
    latest_status = (
        filter_valid_updates(order_updates)
        .filter("status IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("max(struct(changed_at, message_id, status)) AS last"),
            F.expr("min(changed_at) AS first_changed_at"),
        )
        .selectExpr(
            "order_id",
            "last.status",
            "last.changed_at",
            "last.message_id",
            "first_changed_at",
        )
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.upsert(CURRENT_STATUS, batch, ["order_id"])

    return StreamJob("order_status", latest_status, process_batch)


def overdue_orders(
    orders: DataFrame,
    order_updates: DataFrame,
    allowed: timedelta = timedelta(minutes=60),
) -> StreamJob:
    """Record orders not completed or cancelled within the allowed time in OVERDUE_ORDERS.

    The current time is the maximum `received_at` seen so far, stored in QUEUE_WATERMARK. Open
    orders that aren't due yet stay in WAITING_ORDERS and are re-evaluated as the watermark
    advances. An overdue order is removed if a late-arriving update shows that it closed in time.
    """
    closed_at_sql = "IF(status IN ('Completed', 'Cancelled'), changed_at, NULL)"
    events = union_all(
        [
            orders.selectExpr(
                "order_id", "received_at", "order_timestamp AS placed_at"
            ),
            order_updates.selectExpr(
                "order_id", "received_at", f"{closed_at_sql} AS closed_at"
            ),
        ]
    )
    # Keep the null order_id group because its messages also advance the watermark.
    order_lifecycles = events.groupBy("order_id").agg(
        F.expr("min(placed_at) AS placed_at"),
        F.expr("min(closed_at) AS closed_at"),
        F.expr("max(received_at) AS now"),
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        timestamps = batch.selectExpr("now").union(
            txn.get(QUEUE_WATERMARK, batch.selectExpr("now"))
        )
        watermark = txn.replace(
            QUEUE_WATERMARK, timestamps.selectExpr("max(now) AS now")
        ).scalar()
        is_overdue = F.coalesce("closed_at", watermark) - interval(allowed) > F.col(
            "placed_at"
        )

        updates = batch.drop("now").dropna(subset=["order_id", "placed_at"])
        candidates = merge(
            txn.get(WAITING_ORDERS, updates.limit(0)), updates, ["order_id"]
        )
        waiting_orders = candidates.filter("closed_at IS NULL").filter(~is_overdue)
        txn.together(
            lambda: txn.upsert(
                OVERDUE_ORDERS, candidates, ["order_id"], keep=is_overdue
            ),
            lambda: txn.replace(WAITING_ORDERS, waiting_orders),
        )

    return StreamJob("overdue_orders", order_lifecycles, process_batch)
