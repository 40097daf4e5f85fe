"""Generate consecutive surrogate keys for new rows, like a database sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import SortOrder, with_row_number


def next_key(existing_df: DataFrame | None, key: str) -> int:
    """Return the maximum existing key plus one, or 1 if there are no existing rows."""
    return (
        1
        if existing_df is None
        else existing_df.selectExpr(f"coalesce(max({key}), 0)").first()[0] + 1
    )


def assign_keys(
    df: DataFrame, existing_df: DataFrame, key: str, order: SortOrder
) -> DataFrame:
    """Assign consecutive IDs in column `key`, starting after the maximum existing key or at 1."""
    return with_row_number(df, order, key, start=next_key(existing_df, key))


def propagate_parent_keys(
    child_df: DataFrame, parent_df: DataFrame, source_key: str, key: str
) -> DataFrame:
    """Add to each child row the lowest new key among parents with the same `source_key`."""
    key_mapping = parent_df.groupBy(source_key).agg(F.expr(f"min({key}) AS {key}"))
    return lookup_join(child_df, key_mapping, source_key, "left")
