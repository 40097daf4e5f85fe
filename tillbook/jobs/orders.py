"""Jobs that ingest new orders and order lines.

Each message's outcome is committed atomically with the data: a receipt if it was loaded, or a
quarantined copy with a rejection reason if not. Messages with a receipt are skipped, so reruns and
redeliveries create no duplicates. A quarantined message is revalidated on each delivery, since
its order or customer may have arrived by then, and is removed from quarantine if it passes.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import CHARGED_AMOUNT_SQL, money_sum, to_money
from tillbook.operators import constraints
from tillbook.operators.conform import conform_types
from tillbook.operators.joins import materialize_for_stats, prefilter_by_keys, union_all
from tillbook.operators.keys import assign_keys
from tillbook.operators.messages import (
    validate_order_lines,
    validate_orders,
    to_order_rows,
    filter_unprocessed,
    deduplicate_order_messages,
    with_order_defaults,
)
from tillbook.operators.pricing import order_totals, require_menu
from tillbook.schema import ORDER_ITEMS, STORE_ORDERS
from tillbook.sources.scratch import materialize, retain
from tillbook.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

ORDER_RECEIPTS = "order_receipts"
ORDER_QUARANTINE = "order_quarantine"
LINE_RECEIPTS = "line_receipts"
LINE_QUARANTINE = "line_quarantine"
MERGED_ORDERS = "merged_orders"
BATCH_VIOLATIONS = "batch_violations"


def load_orders(warehouse: Warehouse, messages: DataFrame) -> None:
    """Insert valid orders whose key is not already in the table or used by an earlier message."""
    with warehouse.transaction() as txn:
        _load_orders(txn, messages)


def load_order_items(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Insert orders, then their lines, and update the order totals in a single transaction.

    Returns one row per order with new lines. If the new total overflows the column type, the
    lines are still inserted, the order keeps its previous total, and `overflowed` is true.
    """
    with warehouse.transaction() as txn:
        _load_orders(txn, orders)
        stored_orders = txn["store_orders"]
        require_menu(stored_orders, txn["menu_items"])

        validated = materialize(
            validate_order_lines(filter_unprocessed(lines, txn, [LINE_RECEIPTS]), txn)
        )
        written, _ = txn.together(
            lambda: txn.append_all(
                _build_line_rows(txn, validated.filter("reason IS NULL"))
            ),
            lambda: _update_quarantine(txn, LINE_QUARANTINE, validated),
        )
        totals = _recompute_totals(
            written["order_items"], txn["order_items"], stored_orders
        )
        totals = retain(materialize(totals))
        txn.update(
            "store_orders", totals.selectExpr("order_id", "total_amount"), ["order_id"]
        )

    summary = totals.agg(
        F.count("*"), F.expr("coalesce(sum(lines_added), 0)"), money_sum("added")
    )
    log.info("%d orders gained %d lines worth %s.", *summary.first())
    return totals.drop("added")


def load_all_or_nothing(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame
) -> bool:
    """Insert a batch of orders and lines, rejecting the whole batch if any message is invalid.

    Returns whether the batch was inserted. If not, BATCH_VIOLATIONS lists every violation.
    """
    with warehouse.transaction() as txn:
        stored_orders = txn["store_orders"]
        orders = with_order_defaults(filter_unprocessed(orders, txn, [ORDER_RECEIPTS]))
        orders = materialize(orders.distinct())
        lines = materialize_for_stats(
            filter_unprocessed(lines, txn, [LINE_RECEIPTS]).distinct()
        )
        order_ids = prefilter_by_keys(stored_orders, lines, ["order_id"]).selectExpr(
            "order_id"
        )
        line_parents = {
            "store_orders": order_ids.union(orders.selectExpr("order_id")).distinct(),
            "menu_items": txn["menu_items"],
        }
        validation_results = {
            "store_orders": constraints.mark_violations(
                orders, STORE_ORDERS, txn, stored_orders
            ),
            "order_items": constraints.mark_violations(
                lines, ORDER_ITEMS, line_parents
            ),
        }
        violations = union_all(
            constraints.violations(df, rules, f"'{name}' AS table_name", "message_id")
            for name, (df, rules) in validation_results.items()
        )
        is_valid = txn.replace(BATCH_VIOLATIONS, violations.distinct()).isEmpty()
        if is_valid:
            txn.append_all(_build_order_rows(orders) | _build_line_rows(txn, lines))
    return is_valid


def upsert_orders(warehouse: Warehouse, messages: DataFrame) -> None:
    """Upsert orders by key, taking the entire row from the valid message with the highest ID.

    MERGED_ORDERS records that message for each order, so a late-arriving older message cannot
    overwrite it.
    """
    with warehouse.transaction() as txn:
        validated = materialize(validate_orders(messages, txn))
        latest = deduplicate_order_messages(
            validated, txn.get(MERGED_ORDERS), newest=True
        )
        merged, _ = txn.together(
            lambda: txn.upsert(MERGED_ORDERS, latest, ["order_id"]),
            lambda: quarantine_orders(txn, validated),
        )
        txn.upsert("store_orders", to_order_rows(validated, merged), ["order_id"])


def quarantine_orders(txn: Transaction, validated: DataFrame) -> None:
    """Upsert invalid messages into the quarantine table and remove those that are now valid."""
    _update_quarantine(txn, ORDER_QUARANTINE, validated)


def _update_quarantine(txn: Transaction, table_name: str, validated: DataFrame) -> None:
    txn.upsert(table_name, validated, ["message_id"], keep="reason IS NOT NULL")


def _load_orders(txn: Transaction, messages: DataFrame) -> None:
    validated = materialize(
        validate_orders(filter_unprocessed(messages, txn, [ORDER_RECEIPTS]), txn)
    )
    stored_orders = prefilter_by_keys(txn["store_orders"], validated, ["order_id"])
    new_orders = deduplicate_order_messages(validated, None, newest=False).join(
        stored_orders, "order_id", "left_anti"
    )
    classified = materialize(
        validated.join(
            new_orders.selectExpr("message_id", "true AS free"), "message_id", "left"
        )
        .withColumn("reason", F.expr("coalesce(reason, IF(free, NULL, 'duplicate'))"))
        .drop("free")
    )
    txn.together(
        lambda: txn.append_all(_build_order_rows(classified.filter("reason IS NULL"))),
        lambda: quarantine_orders(txn, classified),
    )


def _build_order_rows(accepted: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to append for accepted order messages, keyed by table name."""
    orders = conform_types(accepted, STORE_ORDERS)
    return {
        "store_orders": orders,
        ORDER_RECEIPTS: orders.selectExpr("message_id", "order_id"),
    }


def _build_line_rows(txn: Transaction, accepted: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to append for accepted line messages, keyed by table name."""
    lines = conform_types(
        accepted.selectExpr("message_id", *ORDER_ITEMS.columns[1:]), ORDER_ITEMS
    )
    keyed = assign_keys(lines, txn["order_items"], "order_item_id", ["message_id"])
    return {
        "order_items": keyed,
        LINE_RECEIPTS: keyed.selectExpr("message_id", "order_item_id"),
    }


def _recompute_totals(
    new_lines: DataFrame, all_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    deltas = new_lines.groupBy("order_id").agg(
        F.expr("count(*) AS lines_added"),
        F.expr("min(order_item_id) AS first_line_id"),
        F.expr("max(order_item_id) AS last_line_id"),
        F.expr(f"sum({CHARGED_AMOUNT_SQL}) AS added"),
    )
    old_totals = prefilter_by_keys(orders, new_lines, ["order_id"]).selectExpr(
        "order_id", "total_amount"
    )
    return (
        deltas.join(
            order_totals(prefilter_by_keys(all_lines, new_lines, ["order_id"])),
            "order_id",
        )
        .join(old_totals, "order_id")
        .withColumn("total", to_money(F.col("charged")))
        .selectExpr(
            *deltas.columns,
            "coalesce(total, total_amount) AS total_amount",
            "total IS NULL AS overflowed",
        )
    )
