"""Generate a synthetic dataset covering all seven tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.generate import dimensions
from tillbook.generate.orders import (
    generate_order_items,
    generate_orders,
    generate_synthetic_order_items,
    with_synthetic_totals,
)
from tillbook.operators.keys import next_key
from tillbook.operators.pricing import require_menu, with_recomputed_totals
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

DEFAULT_SEED = 1
DEFAULT_CLOCK = datetime(2024, 12, 31, 12)

# Callback that persists a generated table by name and returns the persisted DataFrame.
PersistFn = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Sizes:
    stores: int = 5
    customers: int = 1000
    ingredients: int = 50
    menu_items: int = 30
    orders: int = 5000


def generate_dataset(
    spark: SparkSession,
    sizes: Sizes = Sizes(),
    seed: int = DEFAULT_SEED,
    clock: datetime = DEFAULT_CLOCK,
    keep: PersistFn = lambda name, df: materialize(df),
) -> dict[str, DataFrame]:
    """Generate a consistent dataset, keyed by table name, whose order totals match their lines.

    Parent tables are persisted before child tables. Orders and order lines are never shuffled.
    """
    tables = _generate_dimensions(spark, {}, sizes, seed, clock, keep)
    orders = generate_orders(
        tables["customers"], tables["stores"], sizes.orders, seed, clock
    )
    require_menu(orders, tables["menu_items"])
    tables["item_ingredients"], tables["store_orders"], order_items = run_concurrently(
        spark,
        lambda: keep("item_ingredients", _generate_recipes(tables, seed)),
        lambda: keep(
            "store_orders", with_synthetic_totals(orders, sizes.menu_items, seed)
        ),
        lambda: generate_synthetic_order_items(
            spark, sizes.orders, sizes.menu_items, seed
        ),
    )
    return tables | {"order_items": keep("order_items", order_items)}


def generate_extension(
    stored: Mapping[str, DataFrame],
    sizes: Sizes,
    seed: int,
    clock: datetime,
    keep: PersistFn,
) -> dict[str, DataFrame]:
    """Generate rows to append to an existing dataset, keyed by table name.

    Parent tables are persisted before child tables. New rows reference only other new rows,
    except that order lines sample from the full menu. An order whose total would overflow,
    which requires extreme stored prices, keeps a total of 0.
    """
    new_tables = _generate_dimensions(
        stored["stores"].sparkSession, stored, sizes, seed, clock, keep
    )
    first_order_id = next_key(stored["store_orders"], "order_id")
    first_order_item_id = next_key(stored["order_items"], "order_item_id")
    orders = generate_orders(
        new_tables["customers"],
        new_tables["stores"],
        sizes.orders,
        seed,
        clock,
        first=first_order_id,
    )
    menu = stored["menu_items"].unionByName(new_tables["menu_items"])
    new_tables["item_ingredients"], order_items = run_concurrently(
        orders.sparkSession,
        lambda: keep("item_ingredients", _generate_recipes(new_tables, seed)),
        lambda: materialize(
            generate_order_items(orders, menu, seed, first=first_order_item_id)
        ),
    )
    new_tables["store_orders"] = keep(
        "store_orders", with_recomputed_totals(orders, order_items)
    )
    return new_tables | {"order_items": keep("order_items", order_items)}


def _generate_dimensions(
    spark: SparkSession,
    stored: Mapping[str, DataFrame],
    sizes: Sizes,
    seed: int,
    clock: datetime,
    keep: PersistFn,
) -> dict[str, DataFrame]:
    """Generate and persist the four dimension tables, which have no foreign keys."""
    generators = {
        "stores": partial(dimensions.generate_stores, clock=clock),
        "customers": partial(dimensions.generate_customers, clock=clock),
        "ingredients": dimensions.generate_ingredients,
        "menu_items": dimensions.generate_menu_items,
    }

    def generate_table(name: str) -> DataFrame:
        count = getattr(sizes, name)
        return keep(name, generators[name](spark, count, seed, stored=stored.get(name)))

    tables = run_concurrently(
        spark, *[partial(generate_table, name) for name in generators]
    )
    return dict(zip(generators, tables))


def _generate_recipes(tables: Mapping[str, DataFrame], seed: int) -> DataFrame:
    return dimensions.generate_recipes(
        tables["menu_items"], tables["ingredients"], seed
    )
