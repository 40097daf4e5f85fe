"""Generate synthetic tables from the row counts or parent tables in the input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import CHARGED_AMOUNT_SQL, money_sum
from tillbook.generate import dimensions, orders
from tillbook.generate.dataset import DEFAULT_CLOCK, DEFAULT_SEED, Sizes
from tillbook.jobs import datasets
from tillbook.operators.joins import lookup_join
from tillbook.operators.keys import next_key
from tillbook.operators.profiles import count_by_table
from tillbook.sources.parquet import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)


def generate_stores(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic stores with unique phone numbers."""
    return dimensions.generate_stores(
        spark, _count_table_rows(spark, folder, "stores"), seed, DEFAULT_CLOCK
    )


def generate_customers(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic customers with masked, unique contact details."""
    row_count = _count_table_rows(spark, folder, "customers")
    return dimensions.generate_customers(spark, row_count, seed, DEFAULT_CLOCK)


def generate_ingredients(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic ingredients with unique names."""
    return dimensions.generate_ingredients(
        spark, _count_table_rows(spark, folder, "ingredients"), seed
    )


def generate_menu_items(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic menu items."""
    return dimensions.generate_menu_items(
        spark, _count_table_rows(spark, folder, "menu_items"), seed
    )


def generate_recipes(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic recipe for each existing menu item, using existing ingredients."""
    tables = read_tables(spark, folder, "menu_items", "ingredients")
    return dimensions.generate_recipes(*tables, seed)


def generate_orders(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a year of synthetic orders for guests and existing customers at existing stores."""
    customers, stores, existing_orders = read_tables(
        spark, folder, "customers", "stores", "store_orders"
    )
    return orders.generate_orders(
        customers, stores, existing_orders.count(), seed, DEFAULT_CLOCK
    )


def generate_order_items(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic order lines for each existing order, using existing menu items."""
    tables = read_tables(spark, folder, "store_orders", "menu_items")
    return orders.generate_order_items(*tables, seed)


def populate_dataset(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate, validate and publish a full synthetic dataset, and return a one-row summary."""
    return datasets.populate(
        create_scratch_warehouse(spark),
        _get_dataset_sizes(spark, folder),
        seed,
        DEFAULT_CLOCK,
    )


def extend_dataset(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Double a dataset with synthetic rows and return all orders with contacts and line totals."""
    warehouse = create_working_copy(spark, folder)
    first_new_order_id = next_key(warehouse.snapshot()["store_orders"], "order_id")
    datasets.extend(warehouse, _get_dataset_sizes(spark, folder), seed, DEFAULT_CLOCK)
    snapshot = warehouse.snapshot()
    line_stats = (
        snapshot["order_items"]
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("min(order_item_id) AS first_line_id"),
            money_sum(CHARGED_AMOUNT_SQL).alias("line_revenue"),
        )
    )
    contacts = snapshot["customers"].select("customer_id", "email", "phone_number")
    return (
        lookup_join(snapshot["store_orders"], contacts, "customer_id", "left")
        .join(line_stats, "order_id", "left")
        .fillna(0, ["line_count", "line_revenue"])
        .selectExpr(
            "order_id",
            f"order_id >= {first_new_order_id}L AS added",
            "customer_id",
            "store_id",
            "total_amount",
            *contacts.columns[1:],
            *line_stats.columns[1:],
        )
    )


def _get_dataset_sizes(spark: SparkSession, folder: str) -> Sizes:
    tables = open_tables(spark, folder)
    table_names = ("stores", "customers", "ingredients", "menu_items", "store_orders")
    row_counts = dict(
        count_by_table(rows={name: tables[name] for name in table_names}).collect()
    )
    return Sizes(*(row_counts[name] for name in table_names))


def _count_table_rows(spark: SparkSession, folder: str, table: str) -> int:
    return open_tables(spark, folder)[table].count()
