"""Recommendations of menu items that a customer has not ordered before."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import timestamp_ntz_literal
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

# Order lines at which a customer's own preferences and the chain-wide prior have equal weight.
CHAIN_PRIOR_WEIGHT = 8
# Approximate maximum number of order lines aggregated, or candidates ranked, per task.
ROWS_PER_TASK = 3_000_000


def recommend_items(
    orders: DataFrame,
    order_items: DataFrame,
    menu_items: DataFrame,
    cutoff: date,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` unpurchased items per customer, based on orders before the cutoff.

    An item's score is the probability that it is the customer's next order line: the customer's
    smoothed share of its category times the item's share within that category.

    This avoids a cross join of customers and menu items. Item order within a category is the same
    for all customers, and items in categories a customer never bought from rank by overall
    popularity. The exact top `k` are thus among the first `k` unpurchased items of those rankings.
    """
    past_orders = orders.filter(
        F.col("order_timestamp") < timestamp_ntz_literal(cutoff)
    )
    customer_orders = past_orders.filter("customer_id IS NOT NULL")
    order_lines = lookup_join(
        order_items, customer_orders.selectExpr("order_id", "customer_id"), "order_id"
    )
    # Keys rarely repeat within a join task, so aggregating there would keep most rows in memory.
    line_counts = (
        _repartition_for_rows(
            order_lines, order_items.count(), "customer_id", "item_id"
        )
        .groupBy("customer_id", "item_id")
        .agg(F.expr("count(*) AS lines"))
    )
    item_categories = menu_items.selectExpr("item_id", "category")
    purchases = materialize(
        lookup_join(line_counts, item_categories, "item_id", "left")
    )
    rankings = materialize(_rank_items_by_popularity(purchases, item_categories))

    # Each purchased item adds one candidate from each of two rankings, plus at most `k` more each.
    max_candidates = purchases.count() * 2 * (1 + k)
    # The collected arrays are bounded: at most one entry per menu item for each customer.
    preferences = (
        _repartition_for_rows(purchases, max_candidates, "customer_id")
        .groupBy("customer_id", F.expr("array_compact(array(category)) AS chart"))
        .agg(F.expr("sum(lines) AS lines"), F.expr("collect_list(item_id) AS items"))
        .groupBy("customer_id")
        .agg(
            F.expr("sum(lines) AS all_lines"),
            F.expr("flatten(collect_list(items)) AS all_items"),
            F.expr(
                "collect_list(IF(size(chart) > 0, struct(chart, lines, items), NULL)) AS own"
            ),
        )
    )
    overall_sql = "struct(CAST(array() AS array<string>) AS chart, 0L AS lines, all_items AS items)"
    candidate_ranks = preferences.selectExpr(
        "customer_id", "all_lines", f"inline(concat(own, array({overall_sql})))"
    ).selectExpr("*", f"explode(sequence(1, size(items) + {k})) AS place")
    # The overall ranking ignores customer preferences, so an item's max score is the correct one.
    score_sql = (
        f"(lines * share_of_category + {CHAIN_PRIOR_WEIGHT} * share_of_all)"
        f" / (all_lines + {CHAIN_PRIOR_WEIGHT})"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id")
    return (
        lookup_join(candidate_ranks, rankings, ["chart", "place"])
        .filter("NOT array_contains(items, item_id)")
        .groupBy("customer_id", "item_id")
        .agg(F.expr(f"max({score_sql}) AS score"))
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(f"item_rank <= {k}")
        .selectExpr("customer_id", "item_rank", "item_id", "score")
    )


def _repartition_for_rows(rows: DataFrame, max_rows: int, *key: str) -> DataFrame:
    """Repartition by `key` into enough partitions for a stage that holds up to `max_rows` rows.

    Adaptive query execution would size partitions by their compressed input, which is a small
    fraction of the memory used by the resulting hash tables and sorts.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(max_rows / ROWS_PER_TASK), parallelism), *key)


def _rank_items_by_popularity(
    purchases: DataFrame, item_categories: DataFrame
) -> DataFrame:
    """Return each menu item's rank (`place`) within its category and overall (`chart` = []).

    The windows process only one row per menu item. Add-one smoothing ensures that items with no
    sales still get a score.
    """
    popularity_order = "ORDER BY sold DESC, item_id"
    return (
        item_categories.join(
            purchases.groupBy("item_id").agg(F.expr("sum(lines) AS n")),
            "item_id",
            "left",
        )
        .selectExpr("item_id", "category", "coalesce(n, 0) + 1 AS sold")
        .selectExpr(
            "item_id",
            "category",
            "sold / sum(sold) OVER (PARTITION BY category) AS share_of_category",
            f"row_number() OVER (PARTITION BY category {popularity_order}) AS in_category",
            "sold / sum(sold) OVER () AS share_of_all",
            f"row_number() OVER ({popularity_order}) AS overall",
        )
        .selectExpr(
            "item_id",
            "share_of_category",
            "share_of_all",
            "stack(2, array(category), in_category, CAST(array() AS array<string>), overall)"
            " AS (chart, place)",
        )
    )
