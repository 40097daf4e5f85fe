"""Market basket analysis of menu items. Quantities and repeated order lines are ignored."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.operators.baskets import (
    build_distinct_baskets,
    find_frequent_itemsets,
    count_items,
    count_item_pairs,
)


def item_pair_affinity(order_items: DataFrame) -> DataFrame:
    """Compute confidence and lift for co-occurring item pairs. A lift of 1 means independence."""
    baskets = build_distinct_baskets(order_items)
    item_counts = count_items(baskets)
    return (
        count_item_pairs(baskets)
        .toDF("item_a", "item_b", "orders_together")
        .join(item_counts.toDF("item_a", "orders_a"), "item_a")
        .join(item_counts.toDF("item_b", "orders_b"), "item_b")
        .withColumn("all_orders", baskets.selectExpr("sum(orders)").scalar())
        .selectExpr(
            "item_a",
            "item_b",
            "orders_together",
            "orders_together / orders_a AS confidence_a_to_b",
            "orders_together / orders_b AS confidence_b_to_a",
            "double(orders_together) * all_orders / (double(orders_a) * orders_b) AS lift",
        )
    )


def frequent_item_sets(
    order_items: DataFrame,
    min_orders: int = 5,
    min_support: Fraction | float = Fraction(1, 200),
) -> DataFrame:
    """Find itemsets of any size that meet both the `min_orders` and `min_support` thresholds."""
    baskets = build_distinct_baskets(order_items)
    (order_count,) = baskets.selectExpr("coalesce(sum(orders), 0)").first()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * order_count))
    return find_frequent_itemsets(baskets, min_count).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS item_ids",
        "size(items) AS set_size",
        "orders AS total_orders",
        f"try_divide(orders, {order_count}) AS support",
    )
