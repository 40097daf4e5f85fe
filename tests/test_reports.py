"""Tests against hand-computed results, and for reports with no exact SQL equivalent."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.datasets import HAND_CHECKED_TABLES
from tests.plain import reference_connected_components
from tests.support import assert_frames_equal, read_rows, run_sql, collect_sorted
from tillbook.plans import customers, sales, load_sql_statements, stores


@pytest.mark.parametrize(
    "query, expected",
    [
        # Cancelled and guest orders are included, and the store with no orders is omitted.
        (sales.revenue_by_store, [(1, "Northgate", 60.25), (2, "Riverside", 35.25)]),
        # Ties are broken by the lower customer ID, and guest orders are excluded.
        (
            sales.top_customers,
            [(1, "Ana", "Ray", 39.25), (2, "Abe", "Fox", 39.25), (3, "Ash", "Lee", 0)],
        ),
        # Grouping by name would wrongly return Plain Pie, with a quantity of 5.
        (sales.most_popular_item, [(3, "Garden Pie", 4)]),
        # Charged prices would give 23.875, and stored totals 19.1.
        (sales.average_order_value, [(23.5,)]),
        (sales.busiest_hours, [(17, 2), (0, 1), (18, 1), (23, 1)]),
        (sales.load_summary, [(5, 7, 95.5)]),
    ],
)
def test_report_returns_expected_rows_in_order(spark, hand_checked, query, expected):
    assert [tuple(row) for row in query(spark, hand_checked).collect()] == expected


def test_weekly_and_daily_trends_skip_periods_without_orders(spark, hand_checked):
    assert collect_sorted(sales.order_trends(spark, hand_checked, "week")) == [
        (date(2024, 2, 26), 3, 77.25, None),
        (date(2024, 4, 1), 2, 18.25, -59),
    ]
    assert sales.order_trends(spark, hand_checked, "day").count() == 4
    with pytest.raises(ValueError, match="grain"):
        sales.order_trends(spark, hand_checked, "fortnight")


def test_unused_ingredient_has_zero_usage(spark, hand_checked):
    usage = [
        row[3] for row in collect_sorted(stores.ingredient_usage(spark, hand_checked))
    ]
    assert usage == [200, 32.5, 49, 0]


def test_usage_equal_to_stock_is_not_a_runout(spark, hand_checked):
    actual = [
        row[:4]
        for row in collect_sorted(stores.ingredient_stock_runout(spark, hand_checked))
    ]
    assert actual == [(1, 4, 2, 3), (2, 3, 3, None), (3, 3, 3, None), (4, 0, 0, None)]


def test_load_summary_raises_on_empty_menu(spark, make_folder):
    with pytest.raises(ValueError, match="menu is empty"):
        sales.load_summary(spark, make_folder(HAND_CHECKED_TABLES, menu_items=[]))


@pytest.mark.parametrize("dataset", ["realistic", "awkward", "empty"])
def test_approx_distinct_customers_are_within_tolerance(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    sql = """SELECT store_id, date_trunc('month', order_timestamp)::DATE AS month,
                    count(*), count(DISTINCT customer_id)
             FROM store_orders WHERE customer_id IS NOT NULL
             GROUP BY CUBE (store_id, month) HAVING count(*) > 0"""
    estimates = collect_sorted(stores.approx_distinct_customers(spark, folder))
    for estimate, exact in zip(
        estimates, collect_sorted(run_sql(folder, sql)), strict=True
    ):
        assert (
            estimate[:3] == exact[:3]
            and abs(estimate[3] - exact[3]) <= 0.03 * exact[3] + 1
        )


@pytest.mark.parametrize("dataset", ["realistic", "awkward", "empty"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    amounts_by_store = defaultdict(list)
    for order in read_rows(folder, "store_orders"):
        amounts_by_store[order["store_id"]].append(order["total_amount"])
        amounts_by_store[None].append(order["total_amount"])
    for store_id, count, *estimates in collect_sorted(
        stores.approx_order_value_percentiles(spark, folder)
    ):
        amounts = sorted(amounts_by_store.pop(store_id))
        assert count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.002) * count + 1
            assert bisect_right(amounts, value) >= (quantile - 0.002) * count - 1
    assert not amounts_by_store


def test_peak_load_is_exact_for_subsecond_bursts(spark, make_folder):
    rng = random.Random(1)
    start = datetime(2024, 3, 9, 23, 59, 58)
    orders = []
    for order_id in range(3000):
        # Quarter-second steps around hour boundaries, spanning midnight and a DST transition.
        placed_at = start + timedelta(
            hours=rng.randrange(5), seconds=rng.randrange(16) / 4
        )
        orders.append((order_id, None, order_id % 30, placed_at, "1.00", "Completed"))
    folder = make_folder(store_orders=orders)
    expected = run_sql(folder, load_sql_statements()["store_peak_load"])
    assert_frames_equal(stores.store_peak_load(spark, folder), expected)


@pytest.mark.parametrize("dataset", ["realistic", "awkward", "empty"])
def test_linked_signups_match_reference_connected_components(
    spark, scalable_plans_only, request, dataset
):
    folder = request.getfixturevalue(dataset)
    edges = []
    for row in read_rows(folder, "new_customers"):
        message_id, phone = row["message_id"], row["phone_number"] or ""
        email = (row["email"] or "").strip(" ").lower()
        digits = re.sub("[^0-9]", "", phone)
        edges.append((message_id, email if email.find("@") > 0 else message_id))
        edges.append(
            (
                message_id,
                digits if len(digits) >= 7 and "*" not in phone else message_id,
            )
        )
    groups = [
        [n for n in nodes if isinstance(n, int)]
        for nodes in reference_connected_components(edges)
    ]
    expected = sorted(
        (message_id, min(group), len(group)) for group in groups for message_id in group
    )
    assert collect_sorted(customers.link_duplicate_signups(spark, folder)) == expected
