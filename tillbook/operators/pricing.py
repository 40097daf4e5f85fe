"""Order line prices and order totals."""

from pyspark.sql import DataFrame

from tillbook.functions.money import CHARGED_AMOUNT_SQL, money_sum, to_money
from tillbook.operators.joins import lookup_join
from tillbook.operators.updates import update_from


def with_list_price(
    order_lines: DataFrame, menu_items: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each line's current menu `price`. An inner join drops lines that aren't on the menu."""
    return lookup_join(
        order_lines, menu_items.selectExpr("item_id", "price"), "item_id", how
    )


def order_totals(order_items: DataFrame) -> DataFrame:
    """Return `order_id` and `charged`, the exact sum of the order's lines at the prices charged."""
    return order_items.groupBy("order_id").agg(
        money_sum(CHARGED_AMOUNT_SQL).alias("charged")
    )


def with_recomputed_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Recompute each order's total from its lines, unless it has no lines or the sum overflows."""
    totals_df = order_totals(order_items)
    updates_df = totals_df.select(
        "order_id", to_money(totals_df["charged"]).alias("total_amount")
    )
    return update_from(orders, updates_df, ["order_id"], null_keeps=True)


def require_menu(orders: DataFrame, menu_items: DataFrame) -> None:
    """Raise ValueError if orders exist but the menu is empty, indicating an out-of-order load."""
    if menu_items.isEmpty() and not orders.isEmpty():
        raise ValueError(
            "There are orders but the menu is empty; load menu_items first."
        )
