"""Load datasets and message batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs import customers, datasets, orders
from tillbook.operators.joins import prefilter_by_keys, union_all
from tillbook.operators.profiles import count_by_table
from tillbook.schema import STORE_ORDERS, STORED_TABLES
from tillbook.sources.parquet import (
    read_tables,
    scan_dataset,
    create_scratch_warehouse,
    create_working_copy,
)


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and atomically publish all seven tables; return input, bad and loaded row counts."""
    source = scan_dataset(spark, folder)
    target = create_scratch_warehouse(spark)
    violations = {}
    try:
        datasets.load_dataset(target, source)
    except datasets.DatasetRefused as exc:
        violations = {
            name: exc.violations.filter(f"table_name = '{name}'")
            for name in STORED_TABLES
        }
    # Counting Parquet rows reads only the file footers.
    return count_by_table(
        input_rows=source, bad_rows=violations, loaded_rows=target.snapshot()
    )


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid sign-ups as customers and return their assigned keys and contact details."""
    warehouse = create_working_copy(spark, folder)
    customers.load_customers(warehouse, *read_tables(spark, folder, "new_customers"))
    snapshot = warehouse.snapshot()
    receipts = snapshot[customers.RECEIPTS]
    stored_customers = prefilter_by_keys(
        snapshot["customers"], receipts, ["customer_id"]
    )
    inserted_customers = receipts.join(stored_customers, "customer_id")
    return inserted_customers.selectExpr(*receipts.columns, "email", "phone_number")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid new orders and return the load outcome of each message."""
    warehouse = create_working_copy(spark, folder)
    orders.load_orders(warehouse, *read_tables(spark, folder, "new_orders"))
    snapshot = warehouse.snapshot()
    receipts = snapshot[orders.ORDER_RECEIPTS].withColumn("outcome", F.lit("loaded"))
    loaded = receipts.join(
        prefilter_by_keys(snapshot["store_orders"], receipts, ["order_id"]), "order_id"
    )
    quarantine = snapshot[orders.ORDER_QUARANTINE]
    rejected = quarantine.selectExpr("message_id", "reason AS outcome", "order_id")
    return union_all([loaded, rejected]).selectExpr(
        "message_id", "outcome", *STORE_ORDERS.columns
    )


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new orders and lines, and return the orders that gained lines with updated totals."""
    batch = read_tables(spark, folder, "new_orders", "new_order_items")
    return orders.load_order_items(create_working_copy(spark, folder), *batch)


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders and lines atomically and return row counts. Any invalid row rejects the batch."""
    warehouse = create_working_copy(spark, folder)
    batch = read_tables(spark, folder, "new_orders", "new_order_items")
    orders.load_all_or_nothing(warehouse, *batch)
    snapshot = warehouse.snapshot()
    table_names = ("store_orders", "order_items")
    invalid_messages = (
        snapshot[orders.BATCH_VIOLATIONS]
        .selectExpr("table_name", "message_id")
        .distinct()
    )
    return count_by_table(
        offered_rows={
            name: df.selectExpr("message_id").distinct()
            for name, df in zip(table_names, batch)
        },
        bad_rows={
            name: invalid_messages.filter(f"table_name = '{name}'")
            for name in table_names
        },
        rows_after={name: snapshot[name] for name in table_names},
    )


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming orders and return all orders labelled `inserted`, `updated` or `kept`."""
    warehouse = create_working_copy(spark, folder)
    existing_orders, messages = read_tables(spark, folder, "store_orders", "new_orders")
    orders.upsert_orders(warehouse, messages)
    snapshot = warehouse.snapshot()
    merged_orders = snapshot[orders.MERGED_ORDERS]
    existing_ids = prefilter_by_keys(
        existing_orders, merged_orders, ["order_id"]
    ).selectExpr("order_id", "true AS stored")
    actions = merged_orders.join(existing_ids, "order_id", "left").selectExpr(
        "order_id", "IF(stored, 'updated', 'inserted') AS action"
    )
    return (
        snapshot["store_orders"]
        .join(actions, "order_id", "left")
        .fillna("kept", ["action"])
    )
