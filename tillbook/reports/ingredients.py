"""Ingredient usage reports, derived from sales and recipes. Units are never converted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import money_sum
from tillbook.functions.times import week_start
from tillbook.operators.joins import lookup_join, materialize_for_stats
from tillbook.operators.ordering import with_running_totals
from tillbook.sources.scratch import materialize


def compute_ingredient_usage(
    order_items: DataFrame, recipes: DataFrame, *group_cols: str
) -> DataFrame:
    """Return `quantity_used` per group and `ingredient_id`.

    Units are pre-aggregated by item, so recipes are joined to totals rather than to every line.
    """
    item_units = order_items.groupBy(*group_cols, "item_id").agg(
        F.expr("sum(quantity) AS units")
    )
    return (
        item_units.join(recipes, "item_id")
        .groupBy(*group_cols, "ingredient_id")
        .agg(money_sum("units * quantity_required").alias("quantity_used"))
    )


def ingredient_usage(
    order_items: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return total usage and current stock for every ingredient."""
    return (
        ingredients.join(
            compute_ingredient_usage(order_items, recipes), "ingredient_id", "left"
        )
        .fillna(0, ["quantity_used"])
        .selectExpr("ingredient_id", "name", "unit", "quantity_used", "stock_quantity")
    )


def ingredient_usage_patterns(
    orders: DataFrame, order_items: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return ingredient usage per store and calendar week, with the week-over-week change."""
    order_weeks = orders.select(
        "order_id", "store_id", week_start("order_timestamp").alias("week_start")
    )
    lines = lookup_join(order_items, order_weeks, "order_id")
    weekly_usage = compute_ingredient_usage(lines, recipes, "store_id", "week_start")
    week_window = Window.partitionBy("store_id", "ingredient_id").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    previous_usage = F.when(
        is_consecutive, F.lag("quantity_used").over(week_window)
    ).otherwise(0)
    return weekly_usage.withColumn(
        "usage_change", F.col("quantity_used") - previous_usage
    )


def ingredient_stock_runout(
    orders: DataFrame,
    order_items: DataFrame,
    recipes: DataFrame,
    ingredients: DataFrame,
) -> DataFrame:
    """Find the order at which each ingredient runs out, replaying all orders against current stock.

    Sorting all ingredient usage would be the largest shuffle in the library. Instead, daily
    totals identify the candidate stockout days, usually one per ingredient, and only those
    days are replayed order by order.
    """
    order_times = orders.selectExpr(
        "order_id", "order_timestamp", "date(order_timestamp) AS day"
    )
    lines = order_items.select("order_id", "item_id", "quantity")
    lines = materialize(lookup_join(lines, order_times, "order_id"))
    usage = _compute_daily_usage(lines, recipes)
    order_counts = _count_daily_orders(lines, recipes)
    daily_stock = materialize(
        _compute_daily_stock(
            usage.join(order_counts, ["ingredient_id", "day"]), ingredients
        )
    )

    critical_days = daily_stock.filter("critical").selectExpr(
        "ingredient_id", "day", "stock", "served"
    )
    critical_recipes = materialize_for_stats(
        recipes.join(critical_days, "ingredient_id")
    )
    usage = (
        lookup_join(lines, critical_recipes, ["item_id", "day"])
        .groupBy(*critical_days.columns, "order_timestamp", "order_id")
        .agg(F.expr("sum(quantity * quantity_required) AS amount"))
    )
    cumulative_usage = with_running_totals(
        materialize_for_stats(usage),
        group=["ingredient_id", "day"],
        order=["order_timestamp", "order_id"],
        totals={"used": "amount", "place": "1"},
    )
    runouts = (
        cumulative_usage.filter("used > stock")
        .groupBy("ingredient_id")
        .agg(
            F.expr(
                "min(struct(served + place - 1 AS served, order_id, order_timestamp)) AS out"
            )
        )
    )
    orders_per_ingredient = daily_stock.groupBy("ingredient_id").agg(
        F.expr("sum(orders) AS orders")
    )
    return (
        ingredients.join(orders_per_ingredient, "ingredient_id", "left")
        .join(runouts, "ingredient_id", "left")
        .selectExpr(
            "ingredient_id",
            "coalesce(orders, 0) AS orders_using",
            "coalesce(out.served, orders, 0) AS orders_served",
            "out.order_id AS runout_order_id",
            "out.order_timestamp AS runout_at",
        )
    )


def _compute_daily_usage(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return `net` usage and `drawn` (positive quantities only) per ingredient and day."""
    return (
        lines.groupBy("day", "item_id")
        .agg(F.expr("sum(quantity) AS units"))
        .join(recipes, "item_id")
        .groupBy("ingredient_id", "day")
        .agg(
            F.expr("sum(units * quantity_required) AS net"),
            F.expr("sum(units * greatest(quantity_required, 0)) AS drawn"),
        )
    )


def _count_daily_orders(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Count the `orders` that use each ingredient on each day.

    An order's ingredients are shuffled as 64-bit bitmasks instead of one row per ingredient.
    """
    recipe_bitmasks = recipes.groupBy(
        "item_id", F.expr("ingredient_id & -64 AS block")
    ).agg(F.expr("bit_or(shiftleft(1L, int(ingredient_id & 63))) AS bits"))
    return (
        lookup_join(lines, recipe_bitmasks, "item_id")
        .groupBy("order_id", "day", "block")
        .agg(F.expr("bit_or(bits) AS bits"))
        .selectExpr("day", "block", "bits", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(bits, place) = 1")
        .groupBy(F.expr("block + place AS ingredient_id"), "day")
        .agg(F.expr("count(*) AS orders"))
    )


def _compute_daily_stock(daily_usage: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return opening `stock` and orders already `served` for each day an ingredient is used.

    Recipe quantities may be negative, so stock can run out and recover within a day. A day is
    `critical` if its positive usage exceeds its opening stock and no earlier day closed below zero.
    """
    day_window = Window.partitionBy("ingredient_id").orderBy("day")
    prior_days_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_usage.join(
            ingredients.selectExpr("ingredient_id", "stock_quantity"), "ingredient_id"
        )
        .withColumns(
            {
                "closing": F.col("stock_quantity") - F.sum("net").over(day_window),
                "served": F.sum("orders").over(day_window) - F.col("orders"),
            }
        )
        .withColumn("lowest_before", F.min("closing").over(prior_days_window))
        .selectExpr(
            "ingredient_id",
            "day",
            "orders",
            "served",
            "closing + net AS stock",
            "drawn > closing + net AND coalesce(lowest_before, 0) >= 0 AS critical",
        )
    )
