"""Test that synthetic data satisfies all constraints, fits its distributions and is reproducible."""

import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from statistics import fmean

import pytest

from tests.datasets import HAND_CHECKED_TABLES
from tests.support import collect_tables, make_df, read_rows, settings, collect_sorted
from tillbook.generate import dimensions, words
from tillbook.generate.dataset import DEFAULT_CLOCK, Sizes, generate_dataset
from tillbook.generate.orders import generate_order_items, generate_orders
from tillbook.jobs import datasets
from tillbook.operators.constraints import is_consistent
from tillbook.plans import generation, privacy
from tillbook.schema import STORED_TABLES
from tillbook.sources.parquet import open_tables, create_working_copy

N = 20_000
CLOCK = DEFAULT_CLOCK


def assert_uniform(values, choices):
    """Assert that every choice occurs, within five standard deviations of its expected count."""
    counts, prob = Counter(values), 1 / len(choices)
    total = counts.total()
    assert set(counts) == set(choices)
    assert all(
        abs(n - total * prob) < 5 * (total * prob) ** 0.5 for n in counts.values()
    )


def columns_of(df, table):
    assert df.dtypes == [
        (field.name, field.type) for field in STORED_TABLES[table].fields
    ]
    return list(zip(*collect_sorted(df)))


def keys(spark, name, values):
    return make_df(spark, [(value,) for value in values], f"{name} long")


def test_generate_stores(spark):
    stores = dimensions.generate_stores(spark, N, 1, CLOCK)
    ids, addresses, cities, phones, opened_at = columns_of(stores, "stores")
    assert ids == tuple(range(1, N + 1))
    assert all(address and "\n" not in address for address in addresses)
    assert {city.split(" ", 1)[1] for city in cities} == {words.BRAND}
    assert len(set(phones)) == N and all(
        re.fullmatch("[0-9]{13}", phone) for phone in phones
    )
    start = datetime(2020, 1, 1)
    assert_uniform(
        [10 * (time - start) // (CLOCK - start) for time in opened_at], range(10)
    )


def test_generate_customers(spark, as_if_large):
    customers = dimensions.generate_customers(spark, N, 1, CLOCK)
    ids, first_names, last_names, emails, phones, created_at = columns_of(
        customers, "customers"
    )
    assert ids == tuple(range(1, N + 1))
    assert all(datetime(2024, 1, 1) <= time <= CLOCK for time in created_at)
    assert_uniform([email.split("@")[1] for email in emails], words.MAIL_DOMAINS)
    mask_counts = Counter()
    for first, last, email, phone in zip(first_names, last_names, emails, phones):
        initial, stars, number, domain = re.fullmatch(
            r"(.)(\*+)\+?(\d*)(@.*)", email
        ).groups()
        assert initial == first[0].lower() and 1 <= len(stars) - len(first + last) <= 4
        assert re.match(r"\*{9}\d{4}", phone)
        for mask, suffix in (
            (initial + stars + domain, number),
            (phone[:13], phone[13:]),
        ):
            assert suffix == (str(999 + mask_counts[mask]) if mask_counts[mask] else "")
            mask_counts[mask] += 1


def test_generate_ingredients(spark):
    _, names, stock, units = columns_of(
        dimensions.generate_ingredients(spark, N, 1), "ingredients"
    )
    assert len(set(names)) == N and all(
        re.fullmatch("[A-Z][a-z]+( [a-z]+)?", n) for n in names
    )
    assert {name for name in names if " " not in name} == set(words.BASE_INGREDIENTS)
    assert_uniform([name.split()[0] for name in names], words.BASE_INGREDIENTS)
    assert_uniform(stock, range(10, 501))
    assert_uniform(units, words.UNITS)


def test_generate_menu_items(spark):
    menu = dimensions.generate_menu_items(spark, N, 1)
    _, names, categories, sizes, prices = columns_of(menu, "menu_items")
    assert_uniform([name.split(" ", 1)[1] for name in names], words.DISHES)
    assert_uniform(
        zip(categories, sizes), [(c, s) for c in words.CATEGORIES for s in words.SIZES]
    )
    assert (min(prices), max(prices)) == (5, 25) and abs(fmean(prices) - 15) < 0.2


def test_recipes_sample_non_contiguous_keys_uniformly(spark):
    ingredient_ids = [-5, 0, 1, 2, 70, 71, 900, 10**15]
    ingredients = keys(spark, "ingredient_id", ingredient_ids)
    recipes = dimensions.generate_recipes(
        spark.range(N).toDF("item_id"), ingredients, 1
    )
    items, sampled_ids, quantities = columns_of(recipes, "item_ingredients")
    assert len(set(zip(items, sampled_ids))) == len(items) and len(set(items)) == N
    assert_uniform(Counter(items).values(), range(2, 7))
    assert_uniform(sampled_ids, ingredient_ids)
    assert (
        5 <= min(quantities)
        and max(quantities) <= 300
        and abs(fmean(quantities) - 152.5) < 2
    )


@pytest.mark.parametrize("available, lengths", [(0, set()), (1, {1}), (3, {2, 3})])
def test_recipe_size_is_capped_at_available_ingredients(spark, available, lengths):
    menu = spark.range(99).toDF("item_id")
    ingredients = spark.range(available).toDF("ingredient_id")
    lines = {
        row[:2]
        for row in collect_sorted(dimensions.generate_recipes(menu, ingredients, 1))
    }
    assert set(Counter(item for item, _ in lines).values()) == lengths


def test_generate_orders(spark):
    customer_ids = [3, 4, 9, 500, 501, 502, 503, 504, 10**12]
    store_ids = [7, 8, 9]
    parents = keys(spark, "customer_id", customer_ids), keys(
        spark, "store_id", store_ids
    )
    orders = generate_orders(*parents, N, 1, CLOCK)
    ids, customers, stores, times, totals, statuses = columns_of(orders, "store_orders")
    assert ids == tuple(range(1, N + 1)) and set(totals) == {0}
    assert_uniform(customers, [None, *customer_ids])
    assert_uniform(
        zip(stores, statuses), [(key, s) for key in store_ids for s in words.STATUSES]
    )
    assert_uniform([time.hour for time in times], range(24))
    assert_uniform([(CLOCK - time) // timedelta(days=1) for time in times], range(366))


def test_orders_require_stores_but_not_customers(spark):
    no_customers = keys(spark, "customer_id", [])
    stores = keys(spark, "store_id", [1])
    assert {
        row[1]
        for row in collect_sorted(generate_orders(no_customers, stores, 50, 1, CLOCK))
    } == {None}
    with pytest.raises(ValueError, match="store"):
        generate_orders(no_customers, stores.limit(0), 50, 1, CLOCK)


def test_generate_order_items(spark, as_if_large):
    prices = {2: Decimal("10.00"), 40: Decimal("-1.00"), 41: Decimal("99999999.99")}
    menu = make_df(spark, list(prices.items()), "item_id long, price decimal(10,2)")
    lines = generate_order_items(spark.range(0, 7 * N, 7).toDF("order_id"), menu, 1)
    ids, orders, items, quantities, unit_prices = columns_of(lines, "order_items")
    assert ids == tuple(range(1, len(ids) + 1)) and abs(len(ids) / N - 4.5) < 0.04
    assert set(orders) == set(range(0, 7 * N, 7))
    assert_uniform(
        zip(items, quantities), [(item, n) for item in prices for n in (1, 2, 3)]
    )
    factors = [float(price / prices[item]) for item, price in zip(items, unit_prices)]
    assert (round(min(factors), 6), round(max(factors), 6)) == (0.95, 1.1)
    assert max(unit_prices) == prices[41]


def test_order_items_require_menu_only_when_orders_exist(spark):
    empty_menu = make_df(spark, [], "menu_items")
    assert generate_order_items(keys(spark, "order_id", []), empty_menu, 1).isEmpty()
    with pytest.raises(ValueError, match="menu is empty"):
        generate_order_items(keys(spark, "order_id", [1]), empty_menu, 1)


def test_seeded_dataset_is_independent_of_partitioning(spark, monkeypatch, request):
    baseline = generate_dataset(spark, seed=3)
    assert is_consistent(baseline)
    assert collect_sorted(
        dimensions.generate_menu_items(spark, 30, 4)
    ) != collect_sorted(baseline["menu_items"])
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr("tillbook.generate.parents.ROWS_PER_TASK", 700)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_tables(
            generate_dataset(spark, Sizes(), seed=3)
        ) == collect_tables(baseline)


def test_populate_dataset_matches_source_row_counts(
    spark, scalable_plans_only, realistic
):
    summary = generation.populate_dataset(spark, realistic).first()
    table_names = ("stores", "customers", "ingredients", "menu_items", "store_orders")
    assert summary[:5] == tuple(len(read_rows(realistic, name)) for name in table_names)
    assert abs(summary.order_items / summary.orders - 4.5) < 6 / summary.orders**0.5
    assert abs(summary.guest_orders / summary.orders - 0.10) < 2 / summary.orders**0.5
    assert 2 <= summary.recipe_lines / summary.menu_items <= 6 and summary.revenue > 0
    assert (summary.bad_rows, summary.wrong_totals) == (0, 0)


def test_dataset_order_items_match_standalone_generation(spark):
    tables = generate_dataset(spark, Sizes(orders=2500), seed=3)
    lines = generate_order_items(tables["store_orders"], tables["menu_items"], 3)
    assert collect_sorted(tables["order_items"]) == collect_sorted(lines)


def test_summary_counts_invalid_rows_and_mismatched_totals(spark, make_folder):
    lines = [*HAND_CHECKED_TABLES["order_items"], (8, 5, 1, -1, "1.00")]
    tables = open_tables(spark, make_folder(HAND_CHECKED_TABLES, order_items=lines))
    assert collect_sorted(datasets.summarize_dataset(tables, tables)) == [
        (3, 4, 4, 4, 5, 7, 8, 1, 95.5, 1, 1)
    ]


def test_populate_commits_nothing_when_validation_fails(spark, warehouse, monkeypatch):
    monkeypatch.setattr(words, "BRAND", "x" * 100)
    with pytest.raises(datasets.DatasetRefused) as exc_info:
        datasets.populate(warehouse, Sizes(stores=1, customers=5, orders=5), 1, CLOCK)
    assert exc_info.value.violations.collect() == [("stores", "1", ["too_long:city"])]
    assert not warehouse.snapshot()


def test_extend_continues_key_sequences_and_preserves_existing_rows(
    spark, awkward, stopped_before_commit
):
    warehouse = create_working_copy(spark, awkward)
    sizes = Sizes(3, 300, 30, 10, 200)
    before = collect_tables(warehouse.snapshot())
    with stopped_before_commit():
        datasets.extend(warehouse, sizes, 1, CLOCK)
    for _ in range(2):
        assert datasets.extend(warehouse, sizes, 1, CLOCK).first()[:5] == (
            3,
            300,
            30,
            10,
            200,
        )
    assert is_consistent(warehouse.snapshot())

    after = collect_tables(warehouse.snapshot())
    added = {name: rows[len(before[name]) :] for name, rows in after.items()}
    assert all(after[name] == before[name] + added[name] for name in STORED_TABLES)
    for name in STORED_TABLES.keys() - {"item_ingredients"}:
        next_id = before[name][-1][0] + 1
        assert [row[0] for row in added[name]] == list(
            range(next_id, next_id + len(added[name]))
        )
    assert len(added["store_orders"]) == 400
    for name, table in STORED_TABLES.items():
        for fk in table.foreign_keys:
            parent_ids = {
                row[table.columns.index(fk.column)] for row in added[name]
            } - {None}
            references_existing = not parent_ids <= {row[0] for row in added[fk.parent]}
            assert references_existing == (
                (name, fk.parent) == ("order_items", "menu_items")
            )


def test_generated_values_do_not_collide_with_existing_values(spark):
    for generate, column in (
        (
            partial(dimensions.generate_stores, spark, seed=1, clock=CLOCK),
            "phone_number",
        ),
        (partial(dimensions.generate_ingredients, spark, seed=1), "name"),
    ):
        # New rows would start at sequence number 101, which collides with these existing rows.
        existing = generate(200).offset(60).limit(100)
        values = existing.union(generate(30, stored=existing)).select(column)
        assert values.distinct().count() == 130


@pytest.mark.parametrize("dataset", ["realistic", "empty"])
def test_extend_dataset_doubles_order_count(
    spark, scalable_plans_only, request, dataset
):
    folder = request.getfixturevalue(dataset)
    orders = generation.extend_dataset(spark, folder).toArrow().to_pylist()
    added = [order for order in orders if order["added"]]
    assert 2 * len(added) == len(orders) == 2 * len(read_rows(folder, "store_orders"))
    assert all(
        row["line_count"] and row["line_revenue"] == row["total_amount"]
        for row in added
    )


def test_populate_empty_dataset_returns_zero_counts(spark, empty):
    assert set(generation.populate_dataset(spark, empty).first()) == {0}


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize(
    "query, table, key",
    [
        (generation.generate_stores, "stores", "store_id"),
        (generation.generate_customers, "customers", "customer_id"),
        (generation.generate_ingredients, "ingredients", "ingredient_id"),
        (generation.generate_menu_items, "menu_items", "item_id"),
        (generation.generate_recipes, "menu_items", "item_id"),
        (generation.generate_orders, "store_orders", "order_id"),
        (generation.generate_order_items, "store_orders", "order_id"),
    ],
)
def test_generated_tables_scale_with_source_row_counts(
    spark, request, dataset, query, table, key
):
    folder = request.getfixturevalue(dataset)
    generated_keys = {row[key] for row in query(spark, folder).collect()}
    assert len(generated_keys) == len(read_rows(folder, table))


@pytest.mark.parametrize("dataset", ["awkward", "realistic"])
def test_compose_emails_builds_synthetic_addresses_from_names(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    actual = {
        row[0]: row[1:] for row in collect_sorted(privacy.compose_emails(spark, folder))
    }
    for customer in read_rows(folder, "customers"):
        first = customer["first_name"]
        last = customer["last_name"]
        username, display_name, address = actual.pop(customer["customer_id"])
        assert username == f"{first.lower()}.{last.lower()}"
        assert display_name == f"{first[:1].upper()}{first[1:].lower()} {last}"
        number, domain = address.removeprefix(username).split("@")
        assert 1 <= int(number) <= 9999 and domain in words.MAIL_DOMAINS
    assert not actual
