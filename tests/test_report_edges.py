"""Edge-case tests for reports, with hand-computed expected rows."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.datasets import HAND_CHECKED_TABLES
from tests.support import collect_sorted
from tillbook.plans import discover_queries

ORDERS = HAND_CHECKED_TABLES["store_orders"]
LINES = HAND_CHECKED_TABLES["order_items"]
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
NOON = "2025-01-01 12:00"
at = datetime.fromisoformat


def make_orders(*times: str, guests: int = 0) -> list[tuple]:
    """Build March orders of 5.00 at store 1, placed by customer 1 except for the last `guests`."""
    customer_ids = [1] * (len(times) - guests) + [None] * guests
    return [
        (order_id, customer_id, 1, f"2024-03-{time}", "5.00", "Pending")
        for order_id, (customer_id, time) in enumerate(zip(customer_ids, times), 1)
    ]


def numbered(*rows: tuple) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, 100)]


# Maps each query name to its overrides of HAND_CHECKED_TABLES and its expected rows.
CASES = {
    # A null size forms its own group, and the unsold item is omitted.
    "sales_performance": (
        {},
        [
            ("Classic", "Large", 2, 31, 31, 0),
            ("Classic", "Small", 3, 30.75, 30, 0.75),
            ("Vegetarian", None, 4, 33.75, 33, 0.75),
        ],
    ),
    # In store 1, items 1 and 2 tie for the first rank, and items 3 and 4 for the third.
    "popular_items_by_store": (
        {"order_items": [*LINES, (8, 2, 4, 1, "20.00")]},
        [
            (1, 1, 1, "Plain Pie", 2),
            (1, 2, 2, "Plain Pie", 2),
            (1, 3, 3, "Garden Pie", 1),
            (2, 1, 3, "Garden Pie", 3),
            (2, 2, 1, "Plain Pie", 1),
        ],
    ),
    # Two stores tie and the third has no orders. Cancellations require an exact status match.
    "store_comparison": (
        {
            "store_orders": [
                *ORDERS,
                (6, None, 2, NOON, "25.00", "cancelled"),
                (7, 2, 2, NOON, "0.00", "Cancelled "),
                (8, 2, 1, NOON, "0.00", "Pending"),
            ]
        },
        [
            (1, "Northgate", 4, 60.25, 15.0625, 0.0, 0.25, 1),
            (2, "Riverside", 4, 60.25, 15.0625, 0.5, 0.0, 1),
            (3, "Hilltop", 0, 0, None, None, None, 3),
        ],
    ),
    # Order 2 is in both categories, but counts once in the cross-category totals.
    "revenue_cube": (
        {"order_items": LINES[:3]},
        [
            (0, 1, MARCH, "Classic", 4, 52, 2),
            (0, 1, MARCH, "Vegetarian", 1, 8.25, 1),
            (1, 1, MARCH, None, 5, 60.25, 2),
            (2, 1, None, "Classic", 4, 52, 2),
            (2, 1, None, "Vegetarian", 1, 8.25, 1),
            (3, 1, None, None, 5, 60.25, 2),
            (4, None, MARCH, "Classic", 4, 52, 2),
            (4, None, MARCH, "Vegetarian", 1, 8.25, 1),
            (5, None, MARCH, None, 5, 60.25, 2),
            (6, None, None, "Classic", 4, 52, 2),
            (6, None, None, "Vegetarian", 1, 8.25, 1),
            (7, None, None, None, 5, 60.25, 2),
        ],
    ),
    # 10.10 less 5% is 9.595, exactly on the half-cent rounding boundary.
    "price_change_scenarios": (
        {
            "menu_items": [
                (1, "Pie", "Classic", None, "10.10"),
                HAND_CHECKED_TABLES["menu_items"][3],
            ],
            "order_items": LINES[:1],
        },
        [
            ("cut", 1, Decimal("9.60"), 2, Decimal("19.20"), Decimal("-1.80")),
            ("cut", 4, 19, 0, 0, 0),
            ("rise", 1, Decimal("11.11"), 2, Decimal("22.22"), Decimal("1.22")),
            ("rise", 4, 22, 0, 0, 0),
        ],
    ),
    # Order 1 has a placeholder total and order 3 is a cent off. Order 5 is 0 too, but has no lines.
    "reconcile_order_totals": (
        {
            "store_orders": [
                (*order[:4], total, order[5])
                for order, total in zip(
                    ORDERS, ["0.00", "39.25", "17.01", "18.25", "0.00"]
                )
            ]
        },
        [
            (1, 3, 1, 1, 1, 39.25, 60.25, 59.25),
            (2, 2, 0, 1, 0, Decimal("35.26"), 35.25, 34.75),
        ],
    ),
    # Day 1 is inside the 7-day rolling window for day 7, but not for day 8.
    "daily_revenue_trend": (
        {
            "stores": HAND_CHECKED_TABLES["stores"][::2],
            "store_orders": make_orders("01 00:00", "08 23:59:59"),
        },
        [
            (1, MARCH, 1, 5, 5, 5),
            *[(1, date(2024, 3, day), 0, 0, 5, 5) for day in range(2, 8)],
            (1, date(2024, 3, 8), 1, 5, 5, 10),
            *[(3, date(2024, 3, day), 0, 0, 0, 0) for day in range(1, 9)],
        ],
    ),
    # The 60-minute window is end-exclusive at microsecond precision and can span midnight.
    "store_peak_load": (
        {
            "store_orders": make_orders(
                "01 12:00",
                "01 12:00",
                "01 13:00",
                "01 23:30",
                "02 00:00",
                "02 00:29:59.999999",
            )
        },
        [(1, 5, 4, 3, at("2024-03-01 23:30")), (1, 6, 2, 2, at("2024-03-02 00:00"))],
    ),
    # Orders fall on a Sunday, the next Monday, and after an empty week. Item 2 has no recipe.
    "ingredient_usage_patterns": (
        {
            "store_orders": make_orders("03 23:59:59", "04 00:00", "18 00:00"),
            "order_items": numbered(
                (1, 1, 1, 1), (2, 1, 3, 1), (3, 1, 2, 1), (3, 2, 9, 1)
            ),
            "item_ingredients": [(1, 1, "20.00")],
        },
        [
            (1, date(2024, 2, 26), 1, 20, 20),
            (1, date(2024, 3, 4), 1, 60, 40),
            (1, date(2024, 3, 18), 1, 40, 40),
        ],
    ),
    # The two tied customers share the same rank, decile and running total.
    "customer_value_ranking": (
        {},
        [
            (1, 2, at("2024-04-01 00:00:00"), 39.25, 1, 1, 78.5),
            (2, 1, at("2024-03-01 17:59:59"), 39.25, 1, 1, 78.5),
            (3, 1, at("2024-04-02 23:59:59"), 0, 3, 7, 78.5),
        ],
    ),
    # Guest orders belong to no cohort, and midnight on April 1 counts as April.
    "cohort_retention": (
        {},
        [
            (MARCH, 0, 2, 2, 1.0, 60.25),
            (MARCH, 1, 2, 1, 0.5, 18.25),
            (APRIL, 0, 1, 1, 1.0, 0),
        ],
    ),
    # Order 3 has one item on two lines, and order 5 has no lines.
    "order_totals": ({}, [(1, 21), (2, 39.25), (3, 17), (4, 18.25)]),
    # Orders with 10 and 11 lines fall into the same bucket.
    "order_sizes": (
        {
            "order_items": numbered(
                *[(1, 1, 1, 1)] * 9, *[(2, 1, 1, 1)] * 10, *[(3, 1, 2, 1)] * 11
            )
        },
        [(0, 2, 0), (9, 1, 9), (10, 2, 32)],
    ),
    # Order 2 duplicates order 1 after exactly 120 seconds, with its lines split. Order 3 is a
    # microsecond too late, order 4 has a different quantity, and the last two are guest orders.
    "double_submitted_orders": (
        {
            "store_orders": make_orders(
                *["01 12:00", "01 12:02", "01 12:04:00.000001", "01 12:04:01"],
                *["01 15:00", "01 15:00"],
                guests=2,
            ),
            "order_items": numbered(
                *[(order_id, 1, 2, 1) for order_id in (1, 3, 5, 6)],
                *[(2, 1, 1, 9)] * 2,
                (4, 1, 3, 1),
            ),
        },
        [(2, 1, 120_000_000, 5)],
    ),
    # Covers a duplicate, a timestamp tie, a zero-length period, a case variant and a recurring status.
    "order_status_history": (
        {
            "order_updates": [
                (n, NOON, 7, f"2025-01-01 10:0{minute}", status, None)
                for n, minute, status in zip(
                    [5, 4, 3, 2, 2, 1, 6], "3221104", [*"AaBAAA", None]
                )
            ]
        },
        [
            (7, 1, "A", at("2025-01-01 10:00"), at("2025-01-01 10:02"), 2),
            (7, 2, "B", at("2025-01-01 10:02"), at("2025-01-01 10:02"), 1),
            (7, 3, "a", at("2025-01-01 10:02"), at("2025-01-01 10:03"), 1),
            (7, 4, "A", at("2025-01-01 10:03"), None, 1),
        ],
    ),
    # Synthetic contacts: two with colliding masks (one sent twice), and some unchanged by masking.
    "mask_exposure_audit": (
        {
            "new_customers": numbered(
                (NOON, "", "", "ab@x.test", "1-2345", None),
                (NOON, "", "", "ab@x.test", "1-2345", None),
                (NOON, "", "", "ac@x.test", "92345", None),
                (NOON, "", "", "a@x.test", "n/a", None),
                (NOON, "", "", None, "1234", None),
            )
        },
        [("email", 3, 2, 1, 2, 1), ("phone_number", 4, 3, 2, 2, 1)],
    ),
    # Covers a duplicate, a negative quantity, an unknown item and a null quantity.
    "lookup_price": (
        {
            "new_order_items": [
                *[(1, NOON, 1, 3, -2, 99.0)] * 2,
                (2, NOON, None, 99, 1, 99.0),
                (3, NOON, 1, 1, None, 99.0),
            ]
        },
        [
            *[(1, 1, 3, -2, 8.25, -16.5)] * 2,
            (2, None, 99, 1, None, None),
            (3, 1, 1, None, 10, None),
        ],
    ),
    # Item 1 has demand 16 / price^2 plus one zero-price line. Item 2 has a constant price, and
    # item 3 has only two weeks of sales.
    "price_elasticity": (
        {
            "store_orders": make_orders("03 23:59:59", "04 00:00", "18 00:00"),
            "order_items": numbered(
                *[(1, 1, 16, 1), (2, 1, 4, 2), (3, 1, 1, 4), (3, 1, 50, 0)],
                *[(1, 2, 1, 3), (2, 2, 2, 3), (3, 2, 3, 3)],
                *[(1, 3, 2, 1), (2, 3, 1, 2)],
            ),
        },
        [
            (1, 3, pytest.approx(-2), pytest.approx(math.log(16))),
            (2, 3, None, None),
            (3, 2, None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_edge_cases(spark, make_folder, name):
    overrides, expected = CASES[name]
    assert (
        collect_sorted(
            discover_queries()[name](
                spark, make_folder(HAND_CHECKED_TABLES, **overrides)
            )
        )
        == expected
    )
