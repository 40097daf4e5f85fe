"""DELETE with foreign key ON DELETE actions: RESTRICT, CASCADE and SET NULL.

Each request has a `message_id` and identifies rows by key columns, such as `order_id` or
`store_id`. Only key columns present in the requests are processed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, union_all
from tillbook.schema import STORED_TABLES, ForeignKey, OnDelete, Table


def find_delete_blockers(
    tables: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame | None:
    """Find deletes blocked by ON DELETE RESTRICT, with one row per request and target row.

    Returns `message_id`, `table_name`, `row_id`, `child_table` and `child_rows`, or None if
    no request column is subject to a restricting foreign key.
    """
    blocker_dfs = []
    for child, fk in _get_restricting_foreign_keys(requests):
        delete_keys = requests.selectExpr("message_id", fk.column).dropna().distinct()
        child_counts = (
            tables[child.name].groupBy(fk.column).agg(F.expr("count(*) AS child_rows"))
        )
        blocker_dfs.append(
            lookup_join(delete_keys, child_counts, fk.column).selectExpr(
                "message_id",
                f"'{fk.parent}' AS table_name",
                f"{fk.column} AS row_id",
                f"'{child.name}' AS child_table",
                "child_rows",
            )
        )
    return union_all(blocker_dfs) if blocker_dfs else None


def get_delete_actions(table: Table, requests: DataFrame) -> dict[str, OnDelete]:
    """Map each request column that affects the table to its delete action.

    Cascade targets have no child tables of their own, so no recursion is needed.
    """
    actions = {fk.column: fk.on_delete for fk in table.foreign_keys}
    if len(table.key) == 1:
        actions[table.key[0]] = OnDelete.CASCADE
    return {
        column: action
        for column, action in actions.items()
        if column in requests.columns and action is not OnDelete.RESTRICT
    }


def delete_rows(rows: DataFrame, table: Table, requests: DataFrame) -> DataFrame:
    """Return the table's rows after applying the delete requests, which must not be blocked."""
    for column, action in get_delete_actions(table, requests).items():
        delete_keys = requests.selectExpr(column).dropna().distinct()
        if action is OnDelete.SET_NULL:
            rows = set_null(rows, delete_keys, [column])
        else:
            rows = lookup_join(rows, delete_keys, column, "left_anti")
    return rows.selectExpr(*table.columns)


def set_null(rows: DataFrame, keys_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set `columns` to null in rows that match `keys_df`, which must be deduplicated."""
    flagged_df = lookup_join(
        rows, keys_df.selectExpr("*", "true AS _gone"), keys_df.columns, "left"
    )
    null_exprs = {column: F.expr(f"IF(_gone, NULL, {column})") for column in columns}
    return flagged_df.withColumns(null_exprs).select(rows.columns)


def _get_restricting_foreign_keys(
    requests: DataFrame,
) -> list[tuple[Table, ForeignKey]]:
    return [
        (child, fk)
        for child in STORED_TABLES.values()
        for fk in child.foreign_keys
        if fk.on_delete is OnDelete.RESTRICT and fk.column in requests.columns
    ]
