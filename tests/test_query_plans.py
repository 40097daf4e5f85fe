"""Physical plans prune columns, push down filters and avoid unnecessary shuffles."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tillbook.plans import integrity, preparation, privacy, sales, stores


def get_scanned_columns(spark, df) -> set[str]:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize(
    "query, needed",
    [
        (sales.revenue_by_store, {"store_id", "city", "total_amount"}),
        (
            sales.top_customers,
            {"customer_id", "first_name", "last_name", "total_amount"},
        ),
        (sales.most_popular_item, {"item_id", "name", "quantity"}),
        (sales.average_order_value, {"order_id", "item_id", "quantity", "price"}),
        (sales.busiest_hours, {"order_timestamp"}),
        (
            stores.popular_items_by_store,
            {"order_id", "store_id", "item_id", "name", "quantity"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, realistic, query, needed):
    assert get_scanned_columns(spark, query(spark, realistic)) == needed


def test_check_constraint_filter_is_pushed_down(spark, realistic):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(integrity.check_quantity_positive(spark, realistic))
    assert "LessThanOrEqual(quantity,0)" in plan


@pytest.mark.parametrize(
    "query",
    [
        privacy.mask_emails,
        privacy.mask_phones,
        privacy.compose_emails,
        preparation.apply_defaults,
        preparation.conform_amounts,
        preparation.conform_signup_times,
        preparation.lookup_price,
    ],
)
def test_row_level_transformations_do_not_shuffle(spark, realistic, query):
    assert not re.search(r"\bExchange", get_physical_plan(query(spark, realistic)))


def test_top_customers_avoids_global_sort(spark, realistic):
    plan = get_physical_plan(sales.top_customers(spark, realistic))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query", [sales.average_order_value, sales.revenue_cube, preparation.lookup_price]
)
def test_tables_above_threshold_are_not_broadcast(spark, as_if_large, realistic, query):
    assert "Broadcast" not in get_physical_plan(query(spark, realistic))
