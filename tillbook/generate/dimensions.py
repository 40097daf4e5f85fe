"""Generate synthetic stores, customers, ingredients, menu items and recipes.

Values are derived from the seed and the row key, so rows are generated in the tasks that write
them and are identical on any cluster. Given a `stored` table, a generator continues its key
sequence and avoids collisions with its unique columns.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.counts import clamp_count
from tillbook.functions.draws import RowRandom
from tillbook.functions.masks import mask_email, mask_phone
from tillbook.functions.text import capitalize, lower
from tillbook.generate import words
from tillbook.generate.parents import ParentKeys, key_range
from tillbook.operators.keys import next_key
from tillbook.operators.unique_masks import make_contacts_unique
from tillbook.sources.scratch import materialize

SUBSCRIBER_NUMBERS = 10**10
# Coprime with SUBSCRIBER_NUMBERS, so modular multiplication maps each key to a unique number.
_PHONE_STRIDE = 387_420_489


def generate_stores(
    spark: SparkSession,
    count: int,
    seed: int,
    clock: datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Generate stores with unique phone numbers, opened in the same decade as `clock`."""
    if count > SUBSCRIBER_NUMBERS:
        raise ValueError(
            f"There are only {SUBSCRIBER_NUMBERS} phone numbers for stores."
        )
    rng = RowRandom(seed, "store_id")
    city = words.generate_name(rng, "place")
    address = F.format_string(
        "%s %s %s, %s",
        rng.between("house", 1, 999),
        words.generate_name(rng, "street"),
        rng.choice("street kind", words.STREET_TYPES),
        city,
    )

    def generate_phone(serial: Column) -> Column:
        offset = RowRandom(seed).below("store phone", SUBSCRIBER_NUMBERS)
        return _format_phone((serial * _PHONE_STRIDE + offset) % SUBSCRIBER_NUMBERS)

    decade_start = datetime(clock.year - clock.year % 10, 1, 1)
    stores = _generate_keys(spark, "store_id", count, stored).withColumns(
        {
            "address": address,
            "city": F.concat(city, F.lit(f" {words.BRAND}")),
            "phone_number": generate_phone(F.col("serial")),
            "opened_at": rng.moment("opening", decade_start, clock),
        }
    )
    return _resolve_collisions(
        stored, stores, count, "phone_number", generate_phone
    ).drop("serial")


def generate_customers(
    spark: SparkSession,
    count: int,
    seed: int,
    clock: datetime,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Generate customers with masked, unique contact details and sign-ups in `clock`'s year."""
    rng = RowRandom(seed, "customer_id")
    names = {
        column: words.generate_name(rng, column)
        for column in ("first_name", "last_name")
    }
    local_name = F.concat_ws(
        ".", *(words.generate_name(rng, n, capital=False) for n in names)
    )
    details = {
        "email": mask_email(_generate_email(local_name, rng)),
        "phone_number": mask_phone(
            _format_phone(rng.below("phone", SUBSCRIBER_NUMBERS))
        ),
        "created_at": rng.moment("sign-up", datetime(clock.year, 1, 1), clock),
    }
    keys = key_range(spark, "customer_id", count, next_key(stored, "customer_id"))
    return make_contacts_unique(
        keys.withColumns(names).withColumns(details), "customer_id", stored
    )


def generate_test_contacts(customers: DataFrame, seed: int) -> DataFrame:
    """Derive a display `label` and a `test_email` from each real customer's name."""
    first_name = customers["first_name"]
    last_name = customers["last_name"]
    names_df = customers.select(
        "customer_id",
        F.concat(lower(first_name), F.lit("."), lower(last_name)).alias("local_name"),
        F.concat(capitalize(first_name), F.lit(" "), last_name).alias("label"),
    )
    return names_df.withColumn(
        "test_email",
        _generate_email(names_df["local_name"], RowRandom(seed, "customer_id")),
    )


def generate_ingredients(
    spark: SparkSession, count: int, seed: int, stored: DataFrame | None = None
) -> DataFrame:
    """Generate uniquely named ingredients, suffixing repeated base names with an encoded serial."""

    def build_suffixed_name(serial: Column) -> Column:
        return F.concat_ws(" ", "base", words.number_to_word(serial))

    rng = RowRandom(seed, "ingredient_id")
    base_df = _generate_keys(spark, "ingredient_id", count, stored).withColumn(
        "base", rng.choice("ingredient", words.BASE_INGREDIENTS)
    )
    # Safe to broadcast: at most one row per base name.
    first_ids = F.broadcast(
        base_df.groupBy("base").agg(F.expr("min(ingredient_id) AS first"))
    )
    suffixed_name = F.when(
        F.expr("ingredient_id > first"), build_suffixed_name(F.col("serial"))
    )
    named_df = base_df.join(first_ids, "base").withColumn(
        "name", suffixed_name.otherwise(F.col("base"))
    )
    return _resolve_collisions(
        stored, named_df, count, "name", build_suffixed_name
    ).select(
        "ingredient_id",
        "name",
        rng.between("stock", 10, 500).cast("decimal(10,2)").alias("stock_quantity"),
        rng.choice("unit", words.UNITS).alias("unit"),
    )


def generate_menu_items(
    spark: SparkSession, count: int, seed: int, stored: DataFrame | None = None
) -> DataFrame:
    """Generate menu items with independent name, category, size and price. Names may repeat."""
    rng = RowRandom(seed, "item_id")
    dish = rng.choice("dish", words.DISHES)
    return key_range(spark, "item_id", count, next_key(stored, "item_id")).withColumns(
        {
            "name": F.concat_ws(" ", words.generate_name(rng, "dish name"), dish),
            "category": rng.choice("category", words.CATEGORIES),
            "size": rng.choice("size", words.SIZES),
            "price": synthetic_price(F.col("item_id"), seed),
        }
    )


def synthetic_price(item_id: Column, seed: int) -> Column:
    """Derive a synthetic menu item's list price from its ID, without a lookup."""
    return RowRandom(seed, item_id).amount("price", 5, 25)


def generate_recipes(
    menu_items: DataFrame,
    ingredients: DataFrame,
    seed: int,
    min_size: int = 2,
    max_size: int = 6,
) -> DataFrame:
    """Sample `min_size` to `max_size` distinct ingredients per item, or all if there are too few.

    Floyd's algorithm samples k of n in k draws, avoiding a cross join of items and ingredients.
    """
    ingredient_keys = ParentKeys(ingredients, "ingredient_id")
    recipe_size = clamp_count(
        RowRandom(seed, "item_id").between("recipe", min_size, max_size),
        high=ingredient_keys.count,
    )

    def append_sample(acc: Column, bound: Column) -> Column:
        position = RowRandom(seed, "item_id", bound).below("recipe line", bound)
        unique_position = F.when(F.array_contains(acc, position), bound - 1).otherwise(
            position
        )
        return F.array_append(acc, unique_position)

    bounds = F.expr(
        f"sequence({ingredient_keys.count}L - wanted + 1, {ingredient_keys.count}L)"
    )
    positions = F.aggregate(
        bounds, F.expr("CAST(array() AS array<bigint>)"), append_sample
    )
    recipe_lines = (
        menu_items.select("item_id", recipe_size.alias("wanted"))
        .filter("wanted > 0")
        .select("item_id", F.explode(positions).alias("position"))
    )
    quantity = RowRandom(seed, "item_id", "ingredient_id").amount(
        "recipe quantity", 5, 300
    )
    return ingredient_keys.at(recipe_lines, F.col("position")).select(
        "item_id", "ingredient_id", quantity.alias("quantity_required")
    )


def _generate_keys(
    spark: SparkSession, key: str, count: int, stored: DataFrame | None
) -> DataFrame:
    """Generate keys after the stored ones, with a `serial` continuing from the stored row count."""
    first_key = next_key(stored, key)
    stored_count = 0 if stored is None else stored.count()
    keys = key_range(spark, key, count, first_key)
    return keys.withColumn("serial", F.col(key) - first_key + stored_count + 1)


def _resolve_collisions(
    stored: DataFrame | None,
    df: DataFrame,
    count: int,
    column: str,
    generate_value: Callable[[Column], Column],
) -> DataFrame:
    """Regenerate colliding `column` values from unused serials until none match `stored`."""
    while stored is not None:
        stored_values = stored.selectExpr(column, "true AS taken")
        flagged_df = materialize(
            df.join(stored_values, column, "left").select(*df.columns, "taken")
        )
        if flagged_df.filter("taken").isEmpty():
            return flagged_df.drop("taken")
        serial = F.when(F.col("taken"), F.col("serial") + count).otherwise(
            F.col("serial")
        )
        value = F.when(F.col("taken"), generate_value(F.col("serial"))).otherwise(
            F.col(column)
        )
        df = (
            flagged_df.withColumn("serial", serial)
            .withColumn(column, value)
            .drop("taken")
        )
    return df


def _generate_email(name: Column, rng: RowRandom) -> Column:
    """Build an undeliverable email address from the name, a random number and a test domain."""
    number = rng.between("mailbox", 1, 9999).cast("string")
    return F.concat(name, number, F.lit("@"), rng.choice("domain", words.MAIL_DOMAINS))


def _format_phone(subscriber: Column) -> Column:
    return F.concat(
        F.lit(words.COUNTRY_CODE), F.lpad(subscriber.cast("string"), 10, "0")
    )
