"""Streaming ingestion jobs for sign-ups and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.masks import mask_email, mask_phone
from tillbook.jobs.orders import quarantine_orders
from tillbook.operators.joins import prefilter_by_keys
from tillbook.operators.messages import (
    validate_orders,
    to_order_rows,
    deduplicate_order_messages,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Transaction
from tillbook.streaming.runner import StreamJob, deduplicate_stream

MASKED_SIGNUPS = "masked_signups"
STREAMED_ORDERS = "streamed_orders"


def mask_signups(signups: DataFrame) -> StreamJob:
    """Append deduplicated sign-ups to MASKED_SIGNUPS, masking PII before any shuffle or state."""
    masked_df = signups.select(
        "message_id",
        "received_at",
        mask_email(F.col("email")).alias("masked_email"),
        mask_phone(F.col("phone_number")).alias("masked_phone"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(MASKED_SIGNUPS, batch_df)

    return StreamJob("mask_signups", deduplicate_stream(masked_df), process_batch)


def load_orders(messages: DataFrame) -> StreamJob:
    """Load new orders into `store_orders`, using the valid message with the lowest ID per order.

    STREAMED_ORDERS tracks that message, so a late-arriving message with a lower ID can still
    replace the order. Orders loaded by other means are never modified.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        validated_df = materialize(validate_orders(batch_df, txn))
        txn.together(
            lambda: _upsert_orders(txn, validated_df),
            lambda: quarantine_orders(txn, validated_df),
        )

    return StreamJob("load_orders", messages, process_batch)


def _upsert_orders(txn: Transaction, validated_df: DataFrame) -> None:
    key = ["order_id"]
    streamed_df = txn.get(STREAMED_ORDERS)
    immutable_keys_df = prefilter_by_keys(
        txn["store_orders"], validated_df, key
    ).selectExpr(*key)
    if streamed_df is not None:
        immutable_keys_df = immutable_keys_df.join(
            prefilter_by_keys(streamed_df, validated_df, key), key, "left_anti"
        )
    deduped_df = deduplicate_order_messages(
        validated_df, streamed_df, newest=False
    ).join(immutable_keys_df, key, "left_anti")
    deduped_df = txn.upsert(STREAMED_ORDERS, deduped_df, key)
    txn.upsert("store_orders", to_order_rows(validated_df, deduped_df), key)
