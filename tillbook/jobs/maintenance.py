"""Idempotent jobs that update and delete stored rows."""

from functools import partial

from pyspark.sql import DataFrame

from tillbook.operators.deletes import (
    find_delete_blockers,
    delete_rows,
    get_delete_actions,
)
from tillbook.operators.joins import lookup_join, prefilter_by_keys
from tillbook.operators.messages import (
    CHANGE_COLUMNS,
    merge_latest_changes,
    filter_unprocessed,
)
from tillbook.operators.pricing import with_recomputed_totals
from tillbook.schema import STORED_TABLES, Table
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Transaction, Warehouse

APPLIED_CHANGES = "applied_order_changes"
DELETE_RECEIPTS = "delete_receipts"
REJECTED_DELETES = "refused_deletes"


def refresh_order_totals(warehouse: Warehouse) -> DataFrame:
    """Set each order's stored total to the sum of its lines.

    Returns the written orders, with a `changed` flag marking those whose total was updated.
    """
    with warehouse.transaction() as txn:
        orders = txn["store_orders"].selectExpr("*", "total_amount AS earlier")
        refreshed = with_recomputed_totals(orders, txn["order_items"]).selectExpr(
            "* EXCEPT (earlier)", "total_amount <> earlier AS changed"
        )
        return txn.replace("store_orders", refreshed, remarks=["changed"])


def update_orders(warehouse: Warehouse, order_updates: DataFrame) -> None:
    """Update existing orders with the latest status and total received for each.

    APPLIED_CHANGES tracks what has been applied. A column is only written by a newer change, so a
    stale or duplicate update cannot overwrite a more recent update or another job's writes.
    """
    with warehouse.transaction() as txn:
        existing_ids = prefilter_by_keys(
            txn["store_orders"], order_updates, ["order_id"]
        ).select("order_id")
        latest = merge_latest_changes(order_updates, txn.get(APPLIED_CHANGES)).join(
            existing_ids, "order_id"
        )
        has_changed = (
            "NOT (status_change <=> old_status AND amount_change <=> old_amount)"
        )
        latest = materialize(latest.filter(has_changed))
        new_values = latest.selectExpr(
            "order_id",
            "IF(status_change <=> old_status, NULL, status_change.value) AS status",
            "IF(amount_change <=> old_amount, NULL, amount_change.value) AS total_amount",
        )
        txn.together(
            lambda: txn.upsert(
                APPLIED_CHANGES, latest.selectExpr(*CHANGE_COLUMNS), ["order_id"]
            ),
            lambda: txn.update("store_orders", new_values, ["order_id"]),
        )


def apply_delete_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the requested rows and apply the declared ON DELETE actions to their child rows.

    A request is rejected in full if a reference blocks any of its deletes, based on the table
    state before the batch. REJECTED_DELETES records rejected requests and their blockers, and
    DELETE_RECEIPTS records the rest. Neither is reprocessed, since a rerun could otherwise accept
    a request that the first run rejected.
    """
    with warehouse.transaction() as txn:
        requests = filter_unprocessed(
            requests, txn, [DELETE_RECEIPTS, REJECTED_DELETES]
        )
        blockers = find_delete_blockers(txn, requests)
        if blockers is not None:
            rejected_ids = txn.append(REJECTED_DELETES, blockers).selectExpr(
                "message_id"
            )
            requests = lookup_join(requests, rejected_ids, "message_id", "left_anti")
        requests = materialize(requests.distinct())
        txn.together(
            lambda: txn.append(DELETE_RECEIPTS, requests.selectExpr("message_id")),
            *[
                partial(_apply_delete_requests, txn, table, requests)
                for table in STORED_TABLES.values()
            ],
        )


def _apply_delete_requests(
    changes: Transaction, table: Table, requests: DataFrame
) -> None:
    if key_dfs := [
        requests.select(column) for column in get_delete_actions(table, requests)
    ]:
        apply_deletes = partial(delete_rows, table=table, requests=requests)
        changes.rewrite(table.name, key_dfs, apply_deletes, table.key)
