"""Market basket analysis: counts of menu items that are ordered together.

Order lines are never self-joined. Each order is first reduced to its distinct items, so basket
size is bounded by the menu size, and identical baskets are aggregated into one weighted row.
Itemsets are partially aggregated in the task that reads the basket, so only counts are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, union_all
from tillbook.sources.scratch import materialize, materialize_once, release

# Baskets with more items than this are split across tasks to avoid skew.
WIDE_BASKET = 256


def build_distinct_baskets(order_items: DataFrame) -> DataFrame:
    """Return each distinct basket as a sorted `items` array with its order count, `orders`."""
    return materialize(
        order_items.groupBy("order_id")
        .agg(F.expr("sort_array(collect_set(item_id)) AS items"))
        .groupBy("items")
        .agg(F.expr("count(*) AS orders"))
    )


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the `orders` that contain each item (`item_1`)."""
    return _count_itemsets(_explode_items(baskets), 1)


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Count the `orders` that contain each pair of items, with `item_1` < `item_2`."""
    exploded = _explode_items(baskets)
    narrow_df = exploded.filter(f"size(items) <= {WIDE_BASKET}")
    wide_df = exploded.filter(f"size(items) > {WIDE_BASKET}").repartition(
        "items", "place"
    )
    return _count_itemsets(_extend_itemsets(narrow_df.union(wide_df), 2), 2)


def find_frequent_itemsets(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Return each itemset (`items`) found in at least `min_orders` orders, with its `orders` count.

    Runs one pass per itemset size, pruning infrequent items from the baskets after the first. Each
    pass reads only baskets that are large enough and extends only itemsets known to be frequent.
    """
    levels = [materialize(count_items(baskets).filter(f"orders >= {min_orders}"))]
    baskets = _prune_baskets(baskets, levels[0].drop("orders"))
    # Apriori property: a frequent k-itemset requires k frequent subsets of size k - 1.
    while levels[-1].count() >= (size := len(levels) + 1):
        itemsets = _explode_items(baskets.filter(f"width >= {size}"))
        for prefix_size, level in enumerate(levels, 1):
            itemsets = itemsets.filter(f"size(items) - place > {size - prefix_size}")
            if prefix_size > 1:
                itemsets = lookup_join(
                    itemsets,
                    level.drop("orders"),
                    _item_columns(prefix_size),
                    "left_semi",
                )
            itemsets = _extend_itemsets(itemsets, prefix_size + 1)
        levels.append(
            materialize(
                _count_itemsets(itemsets, size).filter(f"orders >= {min_orders}")
            )
        )
    release(baskets)
    return union_all(
        level.selectExpr(f"array({', '.join(_item_columns(size))}) AS items", "orders")
        for size, level in enumerate(levels, 1)
    )


def _prune_baskets(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Restrict baskets to `frequent_items` (`item_1`), keeping those with item count `width` > 1."""
    basket_items = materialize_once(baskets).selectExpr(
        "struct(_metadata.file_name, _metadata.row_index) AS basket",
        "orders",
        "explode(items) AS item_1",
    )
    return materialize(
        lookup_join(basket_items, frequent_items, "item_1", "left_semi")
        .groupBy("basket", "orders")
        .agg(
            F.expr("sort_array(collect_list(item_1)) AS items"),
            F.expr("count(*) AS width"),
        )
        .filter("width > 1")
        .drop("basket")
    )


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("items", "orders", "posexplode(items) AS (place, item_1)")


def _extend_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Extend each itemset with each basket item that follows its last item (at index `place`)."""
    next_item_sql = (
        f"posexplode(slice(items, place + 2, size(items))) AS (step, item_{size})"
    )
    return itemsets.selectExpr("*", next_item_sql).selectExpr(
        "items", "orders", *_item_columns(size), "place + 1 + step AS place"
    )


def _count_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    return itemsets.groupBy(*_item_columns(size)).agg(F.expr("sum(orders) AS orders"))


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]
