"""Chain-wide sales reports. All order statuses are included; filter the input to exclude any.

Facts are aggregated before being joined to dimensions, so the joins process one row per key.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    CHARGED_AMOUNT_SQL,
    LIST_AMOUNT_SQL,
    TOTAL_TYPE,
    adjust_price,
    money_sum,
)
from tillbook.functions.times import month_start
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.pricing import require_menu, with_list_price
from tillbook.operators.ranking import sort_desc, top_k
from tillbook.sources.inline import literal_rows

GRAINS = ("day", "week", "month", "quarter", "year")


def revenue_by_store(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum the stored order totals for each store that has orders, highest revenue first."""
    revenue = orders.groupBy("store_id").agg(
        money_sum("total_amount").alias("total_revenue")
    )
    store_revenue = revenue.join(stores, "store_id").selectExpr(
        "store_id", "city", "total_revenue"
    )
    return sort_desc(store_revenue, "total_revenue", "store_id")


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by total spend. Guest orders are excluded."""
    spending = orders.groupBy("customer_id").agg(
        money_sum("total_amount").alias("total_spent")
    )
    names = customers.selectExpr("customer_id", "first_name", "last_name")
    return top_k(names.join(spending, "customer_id"), "total_spent", "customer_id", k)


def aggregate_item_sales(order_items: DataFrame) -> DataFrame:
    """Return `units` and `charged` revenue for each `item_id` with sales."""
    return order_items.groupBy("item_id").agg(
        F.expr("sum(quantity) AS units"), money_sum(CHARGED_AMOUNT_SQL).alias("charged")
    )


def most_popular_item(
    order_items: DataFrame, menu_items: DataFrame, k: int = 1
) -> DataFrame:
    """Return the top `k` items by units sold. Items with the same name are ranked separately."""
    item_sales = aggregate_item_sales(order_items).join(menu_items, "item_id")
    item_units = item_sales.selectExpr(
        "item_id", "name AS menu_item", "units AS total_quantity_sold"
    )
    return top_k(item_units, "total_quantity_sold", "item_id", k)


def average_order_value(
    orders: DataFrame, order_items: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Return the mean value of non-empty orders at current list prices; null if there are none."""
    order_values = (
        with_list_price(order_items, menu_items, "inner")
        .groupBy("order_id")
        .agg(F.expr(f"sum({LIST_AMOUNT_SQL}) AS value"))
    )
    matched_orders = order_values.join(orders.selectExpr("order_id"), "order_id")
    return matched_orders.selectExpr(
        "try_divide(double(sum(value)), count(*)) AS average_order_value"
    )


def busiest_hours(orders: DataFrame) -> DataFrame:
    """Count orders by hour of day, busiest first. Hours without orders are omitted."""
    by_hour = orders.groupBy(F.expr("hour(order_timestamp) AS order_hour"))
    return sort_desc(
        by_hour.agg(F.expr("count(*) AS total_orders")), "total_orders", "order_hour"
    )


def order_trends(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Return order count and revenue by period, with the change from the last non-empty period."""
    if grain not in GRAINS:
        raise ValueError(
            f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}."
        )
    order_date = F.expr("CAST(order_timestamp AS date)")
    period = order_date if grain == "day" else F.trunc(order_date, grain)
    period_totals = orders.groupBy(period.alias("period")).agg(
        F.expr("count(*) AS total_orders"), money_sum("total_amount").alias("revenue")
    )
    # The unpartitioned window processes only one row per period, regardless of order volume.
    revenue_change = F.expr("revenue - lag(revenue) OVER (ORDER BY period)")
    return period_totals.withColumn("revenue_change", revenue_change)


def sales_performance(order_items: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Return units, revenue and variance from list prices by category and size."""
    return (
        aggregate_item_sales(order_items)
        .join(menu_items, "item_id")
        .groupBy("category", "size")
        .agg(
            F.expr("sum(units) AS units"),
            money_sum("charged").alias("revenue"),
            money_sum("units * price").alias("list_revenue"),
        )
        .selectExpr("*", "revenue - list_revenue AS price_variance")
    )


def revenue_cube(
    order_items: DataFrame, orders: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Return units, revenue and distinct orders by store, month and category, with all subtotals.

    `level` is the grouping ID: it adds 4, 2 and 1 when store, month and category are rolled up.
    An order belongs to one store and month, so only totals across categories could double-count
    it. Flagging one category per order prevents that, and lets the cube run on the finest-grain
    aggregates instead of counting distinct orders over eight copies of the order lines.
    """
    order_headers = orders.select(
        "order_id", "store_id", month_start("order_timestamp").alias("order_month")
    )
    base_totals = (
        lookup_join(
            order_items, menu_items.selectExpr("item_id", "category"), "item_id"
        )
        .groupBy("order_id", "category")
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr(f"sum({CHARGED_AMOUNT_SQL}) AS revenue"),
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY order_id ORDER BY category) AS place"
        )
        .join(order_headers, "order_id")
        .groupBy("store_id", "order_month", "category")
        .agg(
            F.expr("sum(units) AS units"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("count(*) AS orders"),
            F.expr("count_if(place = 1) AS marked_orders"),
        )
    )
    cube = base_totals.cube("store_id", "order_month", "category").agg(
        F.expr("int(grouping_id()) AS level"),
        F.expr("sum(units) AS units"),
        money_sum("revenue").alias("revenue"),
        F.expr(
            "IF(grouping(category) = 1, sum(marked_orders), sum(orders)) AS total_orders"
        ),
    )
    return cube.selectExpr("level", "* EXCEPT (level)")


def price_change_scenarios(
    menu_items: DataFrame,
    order_items: DataFrame,
    scenarios: Sequence[tuple[str, Decimal]],
) -> DataFrame:
    """Recompute each item's historical revenue at its list price adjusted by each scenario's rate.

    `scenarios` contains (name, rate) pairs. Demand is assumed to be constant.
    """
    return (
        menu_items.join(aggregate_item_sales(order_items), "item_id", "left")
        .fillna(0, ["units", "charged"])
        .select("*", literal_rows(scenarios, "scenario string, rate decimal(24,12)"))
        .withColumn("new_price", adjust_price(F.col("price"), F.col("rate")))
        .selectExpr(
            "scenario",
            "item_id",
            f"CAST(new_price AS {TOTAL_TYPE}) AS new_price",
            "units",
            f"CAST(units * new_price AS {TOTAL_TYPE}) AS scenario_revenue",
            f"CAST(units * new_price - charged AS {TOTAL_TYPE}) AS revenue_change",
        )
    )


def load_summary(
    orders: DataFrame, order_items: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Return one row of order count, line count and line revenue; zeros if there are no orders."""
    require_menu(orders, menu_items)
    combined = union_all(
        [
            orders.selectExpr("1 AS one"),
            order_items.selectExpr(f"{CHARGED_AMOUNT_SQL} AS value"),
        ]
    )
    totals = combined.selectExpr(
        "count(one) AS orders", "count(value) AS lines", "sum(value) AS value"
    )
    return totals.selectExpr(
        "orders",
        "IF(orders > 0, lines, 0) AS order_items",
        f"CAST(IF(orders > 0 AND lines > 0, value, 0) AS {TOTAL_TYPE}) AS revenue",
    )
