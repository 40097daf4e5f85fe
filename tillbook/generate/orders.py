"""Generate synthetic orders and order lines for existing customers, stores and menu items."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.counts import clamp_count
from tillbook.functions.draws import RowRandom
from tillbook.functions.money import adjust_price, clamp_money
from tillbook.functions.times import timestamp_ntz_literal, subtract_interval
from tillbook.generate import words
from tillbook.generate.dimensions import synthetic_price
from tillbook.generate.parents import ParentKeys, key_range
from tillbook.operators.ordering import with_running_totals
from tillbook.operators.pricing import require_menu, with_list_price
from tillbook.schema import MONEY, ORDER_ITEMS, STORE_ORDERS

TYPICAL_LINES_PER_ORDER = 5
# Line IDs are assigned in chunks of this many consecutive orders, so only the chunks are sorted.
ORDERS_PER_RUN = 1000


def generate_orders(
    customers: DataFrame,
    stores: DataFrame,
    count: int,
    seed: int,
    clock: datetime,
    guest_rate: float = 0.10,
    first: int = 1,
) -> DataFrame:
    """Generate orders in the 366 days up to `clock`, with a placeholder total of 0."""
    customer_keys = ParentKeys(customers, "customer_id")
    store_keys = ParentKeys(stores, "store_id")
    if count and not store_keys.count:
        raise ValueError("Orders need at least one store.")
    rng = RowRandom(seed, "order_id")
    is_registered = rng.fraction("guest") >= (guest_rate if customer_keys.count else 1)
    days = rng.between("day", 0, 365)
    seconds = rng.between("second", 0, 86_399)
    orders = key_range(stores.sparkSession, "order_id", count, first)
    orders = customer_keys.at(
        orders, F.when(is_registered, rng.below("buyer", max(customer_keys.count, 1)))
    )
    orders = store_keys.at(orders, rng.below("shop", max(store_keys.count, 1)))
    return orders.withColumns(
        {
            "order_timestamp": subtract_interval(
                timestamp_ntz_literal(clock), days, seconds
            ),
            "total_amount": F.lit(0).cast(MONEY),
            "status": rng.choice("status", words.STATUSES),
        }
    ).selectExpr(*STORE_ORDERS.columns)


def generate_order_items(
    orders: DataFrame,
    menu_items: DataFrame,
    seed: int,
    typical_lines: float = TYPICAL_LINES_PER_ORDER,
    first: int = 1,
) -> DataFrame:
    """Generate lines for every order, with IDs starting at `first`.

    Prices range from 5% below to 10% above the menu price. Line counts are sampled from a normal
    distribution centered on `typical_lines` and truncated to integers, which lowers the mean by
    0.5. Items may repeat within an order.
    """
    require_menu(orders, menu_items)
    item_keys = ParentKeys(menu_items, "item_id")
    line_count = _sample_line_count(F.col("order_id"), seed, typical_lines)
    line_counts_df = orders.select("order_id", line_count.alias("lines"))
    line_ids_sql = f"sequence(last - lines + {first}L, last - 1 + {first}L)"
    order_items = with_running_totals(
        line_counts_df, [], ["order_id"], {"last": "lines"}
    ).selectExpr("order_id", f"posexplode({line_ids_sql}) AS (line, order_item_id)")
    rng = RowRandom(seed, "order_id", "line")
    order_items = with_list_price(
        item_keys.at(order_items, rng.below("item", max(item_keys.count, 1))),
        menu_items,
    )
    return order_items.withColumns(
        _sample_quantity_and_price(rng, F.col("price"))
    ).selectExpr(*ORDER_ITEMS.columns)


def generate_synthetic_order_items(
    spark: SparkSession, order_count: int, menu_item_count: int, seed: int
) -> DataFrame:
    """Fast path of `generate_order_items` for orders and menu items generated with this seed.

    Keys must start at 1. Contiguous keys and key-derived prices avoid the sort and the join.
    """
    order_ids_sql = f"sequence(id * {ORDERS_PER_RUN} + 1, least((id + 1) * {ORDERS_PER_RUN}, {order_count}L))"
    chunks = spark.range(-(-order_count // ORDERS_PER_RUN))
    line_count = F.aggregate(
        F.expr(order_ids_sql),
        F.lit(0),
        lambda acc, order_id: acc + _sample_line_count(order_id, seed),
    )

    def build_lines(order_id: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), _sample_line_count(order_id, seed) - 1)
        return F.transform(
            line_numbers,
            lambda n: F.struct(order_id.alias("order_id"), n.alias("line")),
        )

    order_items = (
        with_running_totals(
            chunks.withColumn("lines", line_count), [], ["id"], {"last": "lines"}
        )
        .select(
            "*",
            F.posexplode(F.flatten(F.transform(F.expr(order_ids_sql), build_lines))),
        )
        .selectExpr("last - lines + pos + 1 AS order_item_id", "col.*")
    )
    line_columns = _generate_line_columns(F.col("line"), menu_item_count, seed)
    return order_items.withColumns(line_columns).selectExpr(*ORDER_ITEMS.columns)


def with_synthetic_totals(
    orders: DataFrame, menu_item_count: int, seed: int
) -> DataFrame:
    """Set each order's total to match its `generate_synthetic_order_items` lines without a join."""

    def add_line_amount(acc: Column, line_number: Column) -> Column:
        line_columns = _generate_line_columns(line_number, menu_item_count, seed)
        return (
            acc + line_columns["quantity"] * line_columns["price_at_time_of_order"]
        ).cast(MONEY)

    line_numbers = F.sequence(F.lit(0), _sample_line_count(F.col("order_id"), seed) - 1)
    return orders.withColumn(
        "total_amount", F.aggregate(line_numbers, F.lit(0).cast(MONEY), add_line_amount)
    )


def _sample_line_count(
    order_id: Column, seed: int, typical_lines: float = TYPICAL_LINES_PER_ORDER
) -> Column:
    return clamp_count(
        RowRandom(seed, order_id).normal("lines", typical_lines, 1), low=1
    ).cast("int")


def _generate_line_columns(
    line_number: Column, menu_item_count: int, seed: int
) -> dict[str, Column]:
    rng = RowRandom(seed, "order_id", line_number)
    item_id = rng.below("item", max(menu_item_count, 1)) + 1
    return {"item_id": item_id} | _sample_quantity_and_price(
        rng, synthetic_price(item_id, seed)
    )


def _sample_quantity_and_price(rng: RowRandom, list_price: Column) -> dict[str, Column]:
    rate = rng.between("price move", -50_000, 100_000).cast("int") * F.expr("0.000001")
    return {
        "quantity": rng.between("quantity", 1, 3).cast("int"),
        "price_at_time_of_order": clamp_money(adjust_price(list_price, rate)),
    }
