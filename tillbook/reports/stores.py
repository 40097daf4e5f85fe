"""Store comparison and per-store time series reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import CHARGED_AMOUNT_SQL, LIST_AMOUNT_SQL, money_sum
from tillbook.functions.times import hour_start, month_start
from tillbook.operators.joins import lookup_join
from tillbook.operators.pricing import with_list_price
from tillbook.operators.ranking import top_items

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000


def popular_items_by_store(
    orders: DataFrame, order_items: DataFrame, menu_items: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` items by units sold in each store."""
    item_units = (
        lookup_join(order_items, orders.selectExpr("order_id", "store_id"), "order_id")
        .groupBy("store_id", "item_id")
        .agg(F.expr("sum(quantity) AS units"))
    )
    return top_items(item_units, menu_items, "store_id", k)


def store_comparison(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank all stores by revenue, with order counts and shares of guest and cancelled orders."""
    store_metrics = orders.groupBy("store_id").agg(
        F.expr("count(*) AS total_orders"),
        money_sum("total_amount").alias("revenue"),
        F.expr("double(sum(total_amount)) / count(*) AS avg_order_value"),
        F.expr("count_if(customer_id IS NULL) / count(*) AS guest_share"),
        F.expr("count_if(status = 'Cancelled') / count(*) AS cancelled_share"),
    )
    # The unpartitioned window processes only one row per store, regardless of order volume.
    return (
        stores.selectExpr("store_id", "city")
        .join(store_metrics, "store_id", "left")
        .fillna(0, ["total_orders", "revenue"])
        .selectExpr("*", "rank() OVER (ORDER BY revenue DESC) AS revenue_rank")
    )


def reconcile_order_totals(
    orders: DataFrame, order_items: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Compare stored, charged and list-price revenue per store, and count discrepancies by type."""
    order_values = (
        with_list_price(order_items, menu_items)
        .groupBy("order_id")
        .agg(
            F.expr(f"sum({CHARGED_AMOUNT_SQL}) AS charged"),
            F.expr(f"sum({LIST_AMOUNT_SQL}) AS listed"),
        )
    )
    return (
        orders.join(order_values, "order_id", "left")
        .groupBy("store_id")
        .agg(
            F.expr("count(*) AS total_orders"),
            F.expr("count_if(charged IS NULL) AS orders_without_lines"),
            F.expr("count_if(total_amount <> charged) AS mismatched_orders"),
            F.expr(
                "count_if(total_amount <> charged AND total_amount = 0) AS placeholder_orders"
            ),
            money_sum("total_amount").alias("stored_revenue"),
            money_sum("charged").alias("charged_revenue"),
            money_sum("listed").alias("list_revenue"),
        )
    )


def aggregate_daily_totals(orders: DataFrame) -> DataFrame:
    """Return order count, cancellations and revenue for each store and date that has orders."""
    return orders.groupBy(
        "store_id", F.expr("CAST(order_timestamp AS date) AS order_date")
    ).agg(
        F.expr("count(*) AS total_orders"),
        F.expr("count_if(status = 'Cancelled') AS cancelled_orders"),
        money_sum("total_amount").alias("revenue"),
    )


def daily_revenue_trend(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return daily, 7-day and cumulative revenue per store over the chain's full date range."""
    date_spine = orders.selectExpr(
        "sequence(unix_date(date(min(order_timestamp))), unix_date(date(max(order_timestamp))))"
    ).scalar()
    date_window = Window.partitionBy("store_id").orderBy("order_date")
    return (
        stores.select("store_id", date_spine.alias("days"))
        .selectExpr("store_id", "explode(days) AS day")
        .selectExpr("store_id", "date_from_unix_date(day) AS order_date")
        .join(
            aggregate_daily_totals(orders).drop("cancelled_orders"),
            ["store_id", "order_date"],
            "left",
        )
        .fillna(0, ["total_orders", "revenue"])
        .withColumns(
            {
                "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
                "running_revenue": F.sum("revenue").over(date_window),
            }
        )
    )


def store_peak_load(orders: DataFrame) -> DataFrame:
    """Return each store's peak order count in a sliding 60-minute window, by starting weekday.

    The window starting at an order covers the rest of its clock hour and the start of the next.
    Each timestamp is therefore duplicated one hour earlier, so a running sum per store and hour
    gives the load at every timestamp. The sum is computed within each second and then across
    seconds, so no window partition exceeds two million rows.
    """
    events = (
        orders.groupBy("store_id", "order_timestamp")
        .agg(F.expr("count(*) AS orders"))
        .selectExpr(
            "store_id",
            "stack(2, order_timestamp, orders, 0L, order_timestamp - INTERVAL 1 HOUR, 0L, orders)"
            " AS (moment, own, next)",
        )
        .withColumn("hour", hour_start("moment"))
        .withColumn("second", F.expr("60 * minute(moment) + second(moment)"))
    )
    per_second_window = Window.partitionBy("store_id", "hour", "second").orderBy(
        "moment", "next"
    )
    load_decrease = F.expr("sum(own - next)").over(
        per_second_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    per_second_totals = (
        events.withColumn("fall", load_decrease - F.col("own"))
        .groupBy("store_id", "hour", "second")
        .agg(
            F.expr("sum(own) AS own"),
            F.expr("sum(next - own) AS change"),
            F.expr("min(struct(fall, moment)) FILTER (WHERE own > 0) AS busiest"),
        )
        .select("*", "busiest.*")
    )
    hour_window = Window.partitionBy("store_id", "hour").orderBy("second")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = hour_window.rowsBetween(Window.unboundedPreceding, 0)
    starting_load = (
        F.sum("own").over(full_hour_window)
        + F.sum("change").over(cumulative_window)
        - F.col("change")
    )
    return (
        per_second_totals.withColumn("load", starting_load - F.col("fall"))
        .filter("own > 0")
        .groupBy("store_id", F.expr("weekday(date(moment)) + 1 AS weekday"), "load")
        .agg(F.expr("sum(own) AS orders"), F.expr("min(moment) AS first_reached"))
        .groupBy("store_id", "weekday")
        .agg(
            F.expr("sum(orders) AS total_orders"),
            F.expr("max(load) AS peak_orders"),
            F.expr("max_by(first_reached, load) AS peak_start"),
        )
    )


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by store and month, with subtotals and a chain-wide total.

    Orders are scanned once into one HLL sketch per store and month. Totals merge those sketches.
    """
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("store_id", month_start("order_timestamp").alias("order_month"))
        .agg(
            F.expr("count(*) AS orders"),
            F.expr(f"hll_sketch_agg(customer_id, {SKETCH_PRECISION}) AS customers"),
        )
        .cube("store_id", "order_month")
        .agg(
            F.expr("sum(orders) AS total_orders"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(customers)) AS distinct_customers"
            ),
        )
    )


def approx_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of stored order totals, per store and chain-wide."""
    percentiles_sql = (
        f"percentile_approx(total_amount, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        orders.rollup("store_id")
        .agg(F.expr("count(*) AS total_orders"), F.expr(f"{percentiles_sql} AS p"))
        .selectExpr(
            "store_id", "total_orders", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )
