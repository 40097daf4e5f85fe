"""Compare two versions of the seven stored tables to audit a load or verify a copy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.constraints import row_key
from tillbook.operators.joins import union_all
from tillbook.schema import STORED_TABLES, Table
from tillbook.sources.inline import inline_values

OUTCOMES = ("inserted", "deleted", "updated", "equal")


def diff_datasets(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Find changed rows, matching on primary key and comparing values with null-safe equality.

    Returns `table_name`, `row_key`, `change` (inserted, deleted or updated) and, for updated
    rows, `changed_columns` in alphabetical order.
    """
    return _compare_all_tables(old, new).filter("change <> 'equal'")


def count_changes(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the `inserted`, `deleted`, `updated` and `equal` rows for each `table_name`."""
    diff_df = _compare_all_tables(old, new)
    table_names_df = inline_values(
        diff_df.sparkSession, zip(STORED_TABLES), "table_name string"
    )
    count_exprs = [
        F.count_if(F.col("change") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return union_all([diff_df, table_names_df]).groupBy("table_name").agg(*count_exprs)


def _compare_all_tables(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    return union_all(
        _compare_table(old[name], new[name], table)
        for name, table in STORED_TABLES.items()
    )


def _compare_table(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    value_columns = sorted(set(table.columns) - set(table.key))
    before_df = old_df.select(*table.key, F.struct(*value_columns).alias("before"))
    after_df = new_df.select(*table.key, F.struct(*value_columns).alias("after"))
    changed_columns_sql = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')" for name in value_columns
    )
    change_type_sql = """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted'
                     WHEN before = after THEN 'equal' ELSE 'updated' END"""
    return (
        before_df.join(after_df, list(table.key), "full")
        .withColumn("change", F.expr(change_type_sql))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_key(table)} AS row_key",
            "change",
            f"IF(change = 'updated', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        )
    )
