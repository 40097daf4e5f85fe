"""UPDATE and MERGE implemented as joins that return the updated table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_from(
    target: DataFrame, source: DataFrame, key: Sequence[str], null_keeps: bool = False
) -> DataFrame:
    """Update matching target rows with the source's non-key columns. No rows are inserted.

    Both sides must be unique on `key`. With `null_keeps`, a null in the source preserves the
    target value instead of overwriting it.
    """
    update_cols = [column for column in source.columns if column not in key]
    updates_df = source.selectExpr(*key, f"struct({', '.join(update_cols)}) AS _new")
    template = (
        "coalesce(_new.{0}, {0})" if null_keeps else "IF(_new IS NULL, {0}, _new.{0})"
    )
    update_exprs = {column: F.expr(template.format(column)) for column in update_cols}
    return (
        target.join(updates_df, list(key), "left")
        .withColumns(update_exprs)
        .selectExpr(*target.columns)
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    keep: Column | str = "true",
) -> DataFrame:
    """Upsert source rows into the target by key. Source rows that fail `keep` act as deletes."""
    unmatched_df = target.join(source.selectExpr(*key), list(key), "left_anti").select(
        target.columns
    )
    return unmatched_df.unionByName(source.filter(keep).select(target.columns))


def add_to_totals(
    totals: DataFrame | None, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in `increments`, summing all non-key columns."""
    sum_exprs = [
        F.expr(f"CAST(sum({column}) AS {dtype}) AS {column}")
        for column, dtype in increments.dtypes
        if column not in key
    ]
    if totals is not None:
        matched_totals = totals.join(
            increments.selectExpr(*key).distinct(), list(key), "left_semi"
        )
        increments = increments.unionByName(matched_totals)
    return increments.groupBy(*key).agg(*sum_exprs)
