"""Schema constraint checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import constraints
from tillbook.operators.joins import prefilter_by_keys, union_all
from tillbook.operators.messages import with_order_defaults
from tillbook.schema import (
    TARGET_TABLES,
    CUSTOMERS,
    INCOMING_TABLES,
    ORDER_ITEMS,
    STORE_ORDERS,
    STORED_TABLES,
)
from tillbook.sources.parquet import open_tables, read_tables


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages with a null in a required column after defaults are applied."""
    batches = _read_incoming_batches(spark, folder)
    batches["new_orders"] = with_order_defaults(batches["new_orders"])
    return _find_violations(batches, constraints.null_rules).drop("rule")


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages with a raw string or amount that does not fit the target column type."""
    violations = _find_violations(
        _read_incoming_batches(spark, folder), constraints.bound_rules
    )
    return violations.withColumnRenamed("rule", "problem")


def check_quantity_positive(
    spark: SparkSession,
    folder: str,
    condition: str = ORDER_ITEMS.field("quantity").check,
) -> DataFrame:
    """Find incoming order lines where a SQL condition (default: positive quantity) is false."""
    (order_lines,) = read_tables(spark, folder, "new_order_items")
    invalid_lines = order_lines.filter(
        constraints.build_check_rule("quantity", condition).broken
    )
    return invalid_lines.selectExpr(
        "message_id", "order_id", "item_id", "quantity"
    ).distinct()


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find primary keys that the incoming orders would duplicate."""
    tables = read_tables(spark, folder, "new_orders", "store_orders")
    return constraints.find_primary_key_conflicts(*tables, STORE_ORDERS)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find sign-ups that share an email or phone number with another sign-up or a customer."""
    tables = read_tables(spark, folder, "new_customers", "customers")
    return constraints.find_unique_conflicts(*tables, CUSTOMERS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned stored and incoming rows. Incoming lines may reference incoming orders."""
    tables = open_tables(spark, folder)
    violation_dfs = []
    for name, table in (STORED_TABLES | INCOMING_TABLES).items():
        target = TARGET_TABLES.get(name, table)
        parents = {fk.parent: tables[fk.parent] for fk in target.foreign_keys}
        if name in INCOMING_TABLES and STORE_ORDERS.name in parents:
            existing_ids = prefilter_by_keys(
                tables["store_orders"].select("order_id"), tables[name], ["order_id"]
            )
            incoming_ids = tables["new_orders"].select("order_id")
            parents[STORE_ORDERS.name] = existing_ids.union(incoming_ids).distinct()
        if parents:
            label_exprs = (
                f"'{name}' AS table_name",
                f"{constraints.row_key(table)} AS row_key",
            )
            orphans = constraints.find_orphans(
                tables[name], target, parents, *label_exprs
            )
            violation_dfs.append(
                orphans.select("table_name", "column_name", "row_key", "missing_id")
            )
    return union_all(violation_dfs).distinct()


def _read_incoming_batches(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return dict(zip(TARGET_TABLES, read_tables(spark, folder, *TARGET_TABLES)))


def _find_violations(
    batches: Mapping[str, DataFrame], build_rules: Callable
) -> DataFrame:
    """Find violations in all batches, deduplicating last to shuffle only the few invalid rows."""
    violation_dfs = []
    for name, df in batches.items():
        rules = build_rules(df, TARGET_TABLES[name])
        violation_dfs.append(
            constraints.violations(df, rules, f"'{name}' AS table_name", "message_id")
        )
    return (
        union_all(violation_dfs)
        .selectExpr("table_name", "column_name", "message_id", "rule")
        .distinct()
    )
