"""Top-k ranking by a metric. Ties are broken by ascending key and never add extra rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, metric_col: str, key: str) -> DataFrame:
    return df.orderBy(F.desc(metric_col), key)


def top_k(df: DataFrame, metric_col: str, key: str, k: int) -> DataFrame:
    """Return the top `k` rows. Each task keeps only its local top `k`, avoiding a global sort."""
    return sort_desc(df, metric_col, key).limit(k)


def top_items(
    item_sales: DataFrame, menu_items: DataFrame, group_col: str, k: int
) -> DataFrame:
    """Return the `k` best-selling menu items in each group, given its `units` per `item_id`."""
    rank_window = Window.partitionBy(group_col).orderBy(F.desc("units"), "item_id")
    return (
        item_sales.join(menu_items, "item_id")
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(f"item_rank <= {k:d}")
        .selectExpr(group_col, "item_rank", "item_id", "name AS menu_item", "units")
    )
