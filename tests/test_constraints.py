"""Test that each injected violation is reported by exactly the constraint it violates."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.datasets import HAND_CHECKED_TABLES
from tests.support import make_df, collect_sorted
from tillbook import schema
from tillbook.functions.times import timestamp_ntz_literal
from tillbook.jobs.datasets import bad_rows
from tillbook.operators import constraints
from tillbook.operators.conform import apply_defaults, conform_types
from tillbook.plans import integrity
from tillbook.sources.parquet import open_tables

NOON = datetime(2024, 5, 1, 12)

# (table, synthetic row to append, violated constraint, expected number of invalid rows)
VIOLATION_CASES = [
    ("stores", (9, "9 Elm Row", None, "9", None), "not_null:city", 1),
    ("stores", (None, "9 Elm Row", "Elm", "9", None), "not_null:store_id", 1),
    (
        "stores",
        (9, "9 Elm Row", "Elm", "5550000000001", None),
        "unique:phone_number",
        2,
    ),
    ("customers", (9, "A", "B", "ana.ray1@a.test", "9", None), "unique:email", 2),
    ("customers", (1, "A", "B", "b@a.test", "9", None), "primary_key:customer_id", 2),
    ("ingredients", (9, "Flour", 1, "kg"), "unique:name", 2),
    ("ingredients", (9, "Salt", 1, "x" * 21), "too_long:unit", 1),
    ("item_ingredients", (1, 1, "20.00"), "primary_key:item_id,ingredient_id", 2),
    ("item_ingredients", (65, 1, 1), "foreign_key:item_id", 1),
    ("item_ingredients", (1, -63, 1), "foreign_key:ingredient_id", 1),
    ("store_orders", (9, 5, 1, NOON, 1, ""), "foreign_key:customer_id", 1),
    ("store_orders", (9, None, 4, NOON, 1, ""), "foreign_key:store_id", 1),
    ("order_items", (9, 6, 1, 1, 1), "foreign_key:order_id", 1),
    ("order_items", (9, 1, 5, 1, 1), "foreign_key:item_id", 1),
    ("order_items", (9, 1, 1, 0, 1), "check:quantity", 1),
]


@pytest.mark.parametrize("dataset", ["hand_checked", "awkward", "realistic", "empty"])
def test_valid_tables_satisfy_constraints(spark, request, dataset):
    assert constraints.is_consistent(
        open_tables(spark, request.getfixturevalue(dataset))
    )


@pytest.mark.parametrize("table, row, rule, count", VIOLATION_CASES)
def test_detects_injected_violation(spark, make_folder, table, row, rule, count):
    tables = open_tables(
        spark,
        make_folder(HAND_CHECKED_TABLES, **{table: [*HAND_CHECKED_TABLES[table], row]}),
    )
    assert not constraints.is_consistent(tables)
    violations = bad_rows(tables).select("table_name", "broken").collect()
    assert [tuple(row) for row in violations] == [(table, [rule])] * count


def test_checks_bounds_before_defaults_and_nulls_after(spark, make_folder):
    # Synthetic row: the status is too long, the timestamp is null, and both are marked as omitted.
    incoming_row = (
        1,
        NOON,
        1,
        None,
        1,
        None,
        0.0,
        "x" * 51,
        ["status", "order_timestamp"],
    )
    data_dir = make_folder(new_orders=[incoming_row])
    expected_violation = ("new_orders", "status", 1, "too_long")
    assert collect_sorted(integrity.check_type_bounds(spark, data_dir)) == [
        expected_violation
    ]
    assert integrity.check_not_null(spark, data_dir).isEmpty()


def test_composite_key_conflicts_only_when_all_columns_match(spark, hand_checked):
    incoming_rows = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 3),
        (3, 4, 4),
        (4, 4, 4),
        (5, 2, None),
        (6, 2, None),
    ]
    messages_df = make_df(
        spark, incoming_rows, "message_id long, item_id long, ingredient_id long"
    )
    stored_df = open_tables(spark, hand_checked)["item_ingredients"]
    conflicts_df = constraints.find_primary_key_conflicts(
        messages_df, stored_df, schema.ITEM_INGREDIENTS
    )
    assert collect_sorted(conflicts_df) == [(1, 1, 1, 1, 1, 1), (4, 4, 0, 2, 3, 4)]


@pytest.mark.parametrize(
    "table, column, held",
    [
        (schema.STORES, "phone_number", "5550000000002"),
        (schema.INGREDIENTS, "name", "Passata"),
    ],
)
def test_detects_conflicts_on_any_unique_column(
    spark, hand_checked, table, column, held
):
    incoming_rows = [(1, held), (2, held + " "), (3, ""), (4, ""), (5, None), (6, None)]
    messages_df = make_df(spark, incoming_rows, f"message_id long, {column} string")
    stored_df = open_tables(spark, hand_checked)[table.name]
    conflicts_df = constraints.find_unique_conflicts(messages_df, stored_df, table)
    assert collect_sorted(conflicts_df) == [
        (column, 1, 1, 2),
        (column, 3, 2, None),
        (column, 4, 2, None),
    ]


@pytest.mark.parametrize(
    "table, expected",
    [
        (schema.STORES, {"opened_at": NOON}),
        (schema.CUSTOMERS, {"created_at": NOON}),
        (schema.INGREDIENTS, {"stock_quantity": Decimal("0.00")}),
        (schema.STORE_ORDERS, {"order_timestamp": NOON, "status": "Pending"}),
    ],
)
def test_applies_defaults_to_missing_columns(spark, table, expected):
    filled_df = apply_defaults(spark.range(1), table, timestamp_ntz_literal(NOON))
    assert filled_df.drop("id").first().asDict() == expected


def test_default_does_not_replace_explicit_null(spark):
    incoming_rows = [
        (1, None, None),
        (2, None, ["stock_quantity"]),
        (3, Decimal(5), ["stock_quantity"]),
    ]
    df = make_df(
        spark,
        incoming_rows,
        "id int, stock_quantity decimal(10,2), omitted array<string>",
    )
    filled_df = apply_defaults(df, schema.INGREDIENTS, timestamp_ntz_literal(NOON))
    assert collect_sorted(filled_df.drop("omitted")) == [(1, None), (2, 0), (3, 0)]


def test_casts_columns_to_schema_types(spark):
    df = spark.range(1).select(
        F.lit(7).alias("order_id"),
        F.lit(2.675).alias("total_amount"),
        F.expr("TIMESTAMP '2024-11-03 01:30:00-05:00' AS order_timestamp"),
    )
    conformed_df = conform_types(df, schema.STORE_ORDERS)
    assert [dtype for _, dtype in conformed_df.dtypes] == [
        schema.ID,
        schema.MONEY,
        schema.TIME,
    ]
    assert collect_sorted(conformed_df) == [
        (7, Decimal("2.68"), datetime(2024, 11, 3, 6, 30))
    ]
