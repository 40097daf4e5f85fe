"""Validate incoming messages against stored tables. Shared by the batch and streaming loaders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.conform import apply_defaults, conform_types
from tillbook.operators.constraints import (
    first_violation,
    mark_orphans,
    build_row_rules,
)
from tillbook.operators.joins import lookup_join, prefilter_by_keys
from tillbook.schema import ORDER_ITEMS, STORE_ORDERS

# Maps each rule type to the rejection reason reported for orders that violate it.
ORDER_REJECTION_REASONS = {
    "not_null": "missing",
    "too_long": "bounds",
    "not_finite": "bounds",
    "overflow": "bounds",
    "foreign_key": "reference",
}

# Output columns of `get_latest_changes`.
CHANGE_COLUMNS = ("order_id", "status_change", "amount_change")


def filter_unprocessed(
    messages: DataFrame, tables: Mapping[str, DataFrame], log_tables: Sequence[str]
) -> DataFrame:
    """Return messages not yet recorded in any of `log_tables`, skipping tables that don't exist."""
    for name in log_tables:
        if name in tables:
            processed_ids = prefilter_by_keys(
                tables[name].selectExpr("message_id"), messages, ["message_id"]
            )
            messages = lookup_join(messages, processed_ids, "message_id", "left_anti")
    return messages


def with_order_defaults(messages: DataFrame) -> DataFrame:
    """Apply order defaults, using `received_at` as the insert time so replays are deterministic."""
    return apply_defaults(messages, STORE_ORDERS, now=F.col("received_at"))


def validate_orders(messages: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct order messages with defaults applied and a rejection `reason` if invalid.

    Key conflicts are not checked here, because each loader resolves them differently.
    """
    filled_df = with_order_defaults(messages.distinct())
    flagged_df, fk_rules = mark_orphans(filled_df, STORE_ORDERS, tables)
    reason = first_violation(
        build_row_rules(filled_df, STORE_ORDERS) + fk_rules, ORDER_REJECTION_REASONS
    )
    return flagged_df.withColumn("reason", reason).selectExpr(
        *filled_df.columns, "reason"
    )


def deduplicate_order_messages(
    validated_df: DataFrame, previous_df: DataFrame | None, newest: bool
) -> DataFrame:
    """Return each `order_id` with its highest valid `message_id` if `newest`, else its lowest.

    An order already in `previous_df` is returned only if its message supersedes the previous one.
    """
    agg_func, comparison_op = ("max", ">") if newest else ("min", "<")
    valid_df = validated_df.filter("reason IS NULL")
    deduped_df = valid_df.groupBy("order_id").agg(
        F.expr(f"{agg_func}(message_id) AS message_id")
    )
    if previous_df is None:
        return deduped_df
    previous_ids = prefilter_by_keys(previous_df, valid_df, ["order_id"]).selectExpr(
        "order_id", "message_id AS held"
    )
    joined_df = deduped_df.join(previous_ids, "order_id", "left")
    return joined_df.filter(f"held IS NULL OR message_id {comparison_op} held").drop(
        "held"
    )


def to_order_rows(validated_df: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Convert the messages listed in `selected_ids` to the orders table schema."""
    selected_df = validated_df.join(selected_ids, "message_id", "left_semi")
    return conform_types(selected_df, STORE_ORDERS).selectExpr(*STORE_ORDERS.columns)


def validate_order_lines(
    messages: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return distinct order line messages with a rejection `reason` if invalid."""
    flagged_df, fk_rules = mark_orphans(messages.distinct(), ORDER_ITEMS, tables)
    reason = first_violation(build_row_rules(messages, ORDER_ITEMS) + fk_rules)
    return flagged_df.withColumn("reason", reason).selectExpr(
        *messages.columns, "reason"
    )


def filter_valid_updates(order_updates: DataFrame) -> DataFrame:
    """Keep updates with an order ID, a timestamp and a status that is null or fits its column."""
    status_is_valid = (
        f"status IS NULL OR length(status) <= {STORE_ORDERS.field('status').length}"
    )
    return order_updates.filter(
        f"order_id IS NOT NULL AND changed_at IS NOT NULL AND ({status_is_valid})"
    )


def get_latest_changes(order_updates: DataFrame) -> DataFrame:
    """Return each order's latest `status_change` and, independently, its latest `amount_change`.

    Each is null or a struct of `changed_at`, `message_id` and `value`, so that struct comparison
    orders changes chronologically.
    """

    def agg_latest_change(column: str, alias: str):
        change_struct = f"struct(changed_at, message_id, {column} AS value)"
        return F.expr(
            f"max({change_struct}) FILTER (WHERE {column} IS NOT NULL) AS {alias}"
        )

    return (
        filter_valid_updates(order_updates)
        .groupBy("order_id")
        .agg(
            agg_latest_change("status", "status_change"),
            agg_latest_change("total_amount", "amount_change"),
        )
    )


def merge_latest_changes(
    order_updates: DataFrame, applied_changes: DataFrame | None
) -> DataFrame:
    """Return the latest changes for a batch's orders, merged with earlier `applied_changes`.

    The previously applied changes are also returned, as `old_status` and `old_amount`.
    """
    batch_changes = get_latest_changes(order_updates)
    previous_df = (
        batch_changes.limit(0)
        if applied_changes is None
        else prefilter_by_keys(applied_changes, order_updates, ["order_id"])
    )
    rename_map = {"status_change": "old_status", "amount_change": "old_amount"}
    joined_df = batch_changes.join(
        previous_df.withColumnsRenamed(rename_map), "order_id", "left"
    )
    return joined_df.withColumns(
        {new: F.greatest(new, old) for new, old in rename_map.items()}
    )
