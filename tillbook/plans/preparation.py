"""Individual transformations that prepare incoming rows for loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import LIST_AMOUNT_SQL, TOTAL_TYPE, to_money
from tillbook.functions.text import cut, one_line
from tillbook.functions.times import parse_utc
from tillbook.operators import keys
from tillbook.operators.conform import conversion_status
from tillbook.operators.joins import union_all
from tillbook.operators.messages import with_order_defaults
from tillbook.operators.pricing import with_list_price
from tillbook.schema import CUSTOMERS
from tillbook.sources.parquet import open_tables, read_tables


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in new orders with the schema defaults."""
    orders = with_order_defaults(*read_tables(spark, folder, "new_orders"))
    return orders.selectExpr("message_id", "order_id", "order_timestamp", "status")


def conform_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert incoming amounts to exact cent precision, with an `outcome` explaining any null."""
    tables = open_tables(spark, folder)
    amount_columns = {
        "new_orders": "total_amount",
        "new_order_items": "price_at_time_of_order",
    }
    amounts = union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", "message_id", f"{column} AS sent"
        )
        for name, column in amount_columns.items()
    ).withColumn("amount", to_money(F.col("sent")))
    outcome = conversion_status(amounts["sent"], amounts["amount"], "unfit")
    return amounts.withColumn("outcome", outcome).drop("sent")


def conform_signup_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sign-up timestamps to UTC, with an `outcome` explaining any null."""
    (signups,) = read_tables(spark, folder, "new_customers")
    timestamps = signups.selectExpr("message_id", "created_at AS sent")
    timestamps = timestamps.withColumn("created_at", parse_utc(timestamps["sent"]))
    outcome = conversion_status(
        timestamps["sent"], timestamps["created_at"], "unreadable"
    )
    return timestamps.withColumn("outcome", outcome).drop("sent")


def clean_contact_text(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse store addresses to one line and truncate sign-up phones to the column length."""
    stores, signups = read_tables(spark, folder, "stores", "new_customers")
    raw_value = F.col("sent")
    addresses = stores.selectExpr(
        "'stores' AS table_name", "store_id AS row_id", "address AS sent"
    )
    phones = signups.selectExpr(
        "'new_customers' AS table_name", "message_id AS row_id", "phone_number AS sent"
    ).distinct()
    cleaned = addresses.withColumn("cleaned", one_line(raw_value)).union(
        phones.withColumn(
            "cleaned", cut(raw_value, CUSTOMERS.field("phone_number").length)
        )
    )
    return cleaned.selectExpr(
        "* EXCEPT (sent)", "cleaned IS DISTINCT FROM sent AS changed"
    )


def lookup_price(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich incoming order lines with their menu price and list amount."""
    return with_list_price(
        *read_tables(spark, folder, "new_order_items", "menu_items")
    ).selectExpr(
        "message_id",
        "order_id",
        "item_id",
        "quantity",
        "price AS menu_price",
        f"CAST({LIST_AMOUNT_SQL} AS {TOTAL_TYPE}) AS list_amount",
    )


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to new orders and propagate them to their order lines."""
    tables = open_tables(spark, folder)
    orders, order_lines = (
        tables[name].selectExpr("message_id", "order_id AS sent_order_id").distinct()
        for name in ("new_orders", "new_order_items")
    )
    orders = keys.assign_keys(
        orders, tables["store_orders"], "order_id", ["message_id"]
    )
    order_lines = keys.propagate_parent_keys(
        order_lines, orders, "sent_order_id", "order_id"
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "message_id",
            "sent_order_id",
            "order_id AS assigned_order_id",
        )
        for name, df in (("new_orders", orders), ("new_order_items", order_lines))
    )
