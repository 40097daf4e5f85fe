"""Mask contact details and create dataset copies that are safe for testing."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.masks import mask_email, mask_phone
from tillbook.functions.times import subtract_interval
from tillbook.generate.dataset import DEFAULT_SEED
from tillbook.generate.dimensions import generate_test_contacts
from tillbook.jobs import privacy
from tillbook.jobs.datasets import sample_dataset
from tillbook.operators.joins import lookup_join, materialize_for_stats, union_all
from tillbook.operators.unique_masks import (
    EMAIL_FORMAT,
    PHONE_FORMAT,
    make_masks_unique,
)
from tillbook.reports import signups
from tillbook.schema import AUXILIARY_TABLES
from tillbook.sources.parquet import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)


def mask_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Mask each sign-up's email, leaving only the first character and the domain visible."""
    (new_customers,) = read_tables(spark, folder, "new_customers")
    return new_customers.select(
        "message_id", mask_email(new_customers["email"]).alias("masked_email")
    )


def mask_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Mask each sign-up's phone number, leaving at most the last four digits visible."""
    (new_customers,) = read_tables(spark, folder, "new_customers")
    return new_customers.select(
        "message_id", mask_phone(new_customers["phone_number"]).alias("masked_phone")
    )


def unique_masked_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Mask emails and number any collisions to satisfy a unique constraint."""
    masked_df = mask_emails(spark, folder).distinct()
    unique_df = make_masks_unique(masked_df, "masked_email", "message_id", EMAIL_FORMAT)
    return unique_df.withColumnRenamed("unique_value", "unique_email")


def unique_masked_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Mask phone numbers and number any collisions to satisfy a unique constraint."""
    masked_df = mask_phones(spark, folder).distinct()
    unique_df = make_masks_unique(masked_df, "masked_phone", "message_id", PHONE_FORMAT)
    return unique_df.withColumnRenamed("unique_value", "unique_phone")


def mask_exposure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often a masked value still exposes the original contact."""
    return signups.mask_exposure_audit(*read_tables(spark, folder, "new_customers"))


def compose_emails(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a display label and an undeliverable test email for each customer."""
    return generate_test_contacts(*read_tables(spark, folder, "customers"), seed)


def shift_order_times(
    spark: SparkSession, folder: str, days: int = 365, seconds: int = 86_399
) -> DataFrame:
    """Shift all order timestamps back by a fixed interval to backdate a test copy."""
    (orders,) = read_tables(spark, folder, "store_orders")
    shifted_ts = subtract_interval(orders["order_timestamp"], days, seconds)
    return orders.select(
        "order_id", "order_timestamp", shifted_ts.alias("shifted_timestamp")
    )


def sample_consistent_dataset(
    spark: SparkSession, folder: str, rate: float = 0.10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a sampled dataset that preserves full customer histories, and return its orders."""
    warehouse = create_scratch_warehouse(spark)
    sample_dataset(warehouse, open_tables(spark, folder), rate, seed)
    sample = warehouse.snapshot()
    line_counts = sample["order_items"].groupBy("order_id").count()
    return (
        sample["store_orders"]
        .join(line_counts, "order_id", "left")
        .selectExpr(
            "order_id",
            "customer_id",
            "store_id",
            "total_amount",
            "coalesce(count, 0) AS line_count",
        )
    )


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the requested customers from all tables; return each row's remaining customer data."""
    warehouse = create_working_copy(
        spark, folder, ["customers", "store_orders", *AUXILIARY_TABLES]
    )
    before = warehouse.snapshot()
    (requests,) = read_tables(spark, folder, "delete_requests")
    privacy.erase_customers(warehouse, requests)
    requested_ids = requests.select("customer_id").dropna().distinct()
    audit_dfs = []
    for name, df in warehouse.snapshot().items():
        key_column = df.columns[0]
        affected_df = lookup_join(
            before[name], requested_ids, "customer_id", "left_semi"
        )
        flagged_df = df.join(
            materialize_for_stats(affected_df.selectExpr(key_column, "true AS erased")),
            key_column,
            "left",
        )
        flagged_df = flagged_df.withColumnsRenamed(
            {"email_mask": "email", "phone_mask": "phone_number"}
        )
        audit_dfs.append(
            flagged_df.selectExpr(
                "*", f"'{name}' AS table_name", f"{key_column} AS row_id"
            )
        )
    return union_all(audit_dfs).selectExpr(
        "table_name",
        "row_id",
        "customer_id",
        "email",
        "phone_number",
        "erased IS TRUE AS erased",
    )


def pseudonymize_dataset(
    spark: SparkSession, folder: str, secret: str = "dry run"
) -> DataFrame:
    """Publish a copy with pseudonymized customer keys, names and contacts; return its orders."""
    warehouse = create_scratch_warehouse(spark)
    privacy.pseudonymize(warehouse, open_tables(spark, folder), secret)
    snapshot = warehouse.snapshot()
    customers = snapshot["customers"].drop("created_at")
    orders = lookup_join(snapshot["store_orders"], customers, "customer_id", "left")
    return orders.select("order_id", "store_id", "total_amount", *customers.columns)
