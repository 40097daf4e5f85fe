"""Price elasticity of demand for each menu item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import CHARGED_AMOUNT_SQL
from tillbook.functions.times import week_start
from tillbook.operators.joins import lookup_join

MIN_WEEKS = 3
# Coefficients below this magnitude are floating-point noise and are set to zero.
EPSILON = 1e-9


def price_elasticity(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit ln(weekly units) = intercept + elasticity * ln(weekly mean price) for each item.

    The coefficients are null for items with fewer than three weeks of sales or a constant price.
    """
    order_weeks = orders.select("order_id", week_start("order_timestamp").alias("week"))
    weekly_sales = (
        lookup_join(
            order_items.filter("quantity > 0 AND price_at_time_of_order > 0"),
            order_weeks,
            "order_id",
        )
        .groupBy("item_id", "week")
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr(f"sum({CHARGED_AMOUNT_SQL}) AS revenue"),
        )
        # Integer division rounds exactly; decimal division would round twice.
        .selectExpr(
            "item_id", "units", "(200 * revenue + units) DIV (2 * units) AS cents"
        )
    )
    regressions = weekly_sales.groupBy("item_id").agg(
        F.expr("int(count(*)) AS weeks"),
        F.expr(f"count(*) >= {MIN_WEEKS} AND min(cents) < max(cents) AS fitted"),
        F.expr("regr_slope(ln(units), ln(cents / 100)) AS elasticity"),
        F.expr("regr_intercept(ln(units), ln(cents / 100)) AS intercept"),
    )
    coefficient_exprs = [
        f"CASE WHEN NOT fitted THEN NULL WHEN abs({c}) < {EPSILON} THEN 0D ELSE {c} END AS {c}"
        for c in ("elasticity", "intercept")
    ]
    return regressions.selectExpr("item_id", "weeks", *coefficient_exprs)
