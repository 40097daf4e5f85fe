"""Tests for customer erasure, pseudonymization and dataset diffs."""

import numpy as np
import pytest

from tests.datasets import HAND_CHECKED_TABLES
from tests.support import collect_tables, make_df, collect_sorted
from tillbook.jobs import customers, dashboards, orders
from tillbook.jobs.datasets import load_dataset
from tillbook.jobs.privacy import erase_customers, pseudonymize
from tillbook.plans.privacy import pseudonymize_dataset
from tillbook.reports.diffs import count_changes, diff_datasets
from tillbook.schema import STORED_TABLES
from tillbook.sources.parquet import open_tables, create_scratch_warehouse
from tillbook.sources.warehouse import FilledTarget

NOON = "2025-01-01 12:00"


def test_erasure_propagates_to_all_job_output_tables(spark, warehouse, hand_checked):
    load_dataset(warehouse, open_tables(spark, hand_checked))
    # Synthetic sign-ups that become customers 5 and 6 and have identical masked contacts.
    signups = [(n, NOON, "Ida", "Moss", "ida@x.test", "12345", None) for n in (1, 2)]
    customers.load_customers(warehouse, make_df(spark, signups, "new_customers"))
    unknown_customer_order = (1, NOON, 10, 99, 1, NOON, 5.0, "Pending", [])
    orders.load_orders(
        warehouse, make_df(spark, [unknown_customer_order], "new_orders")
    )
    dashboards.publish_line_extract(warehouse, warehouse.snapshot())
    dashboards.build_daily_summary(warehouse)

    requests_df = make_df(spark, [(1,), (5,), (99,), (1,), (None,)], "customer_id long")
    erasure = erase_customers(warehouse, requests_df)
    assert erasure.deleted == {"customers": 2}
    assert erasure.changed == {
        "store_orders": 2,
        customers.RECEIPTS: 1,
        orders.ORDER_QUARANTINE: 1,
        dashboards.LINE_EXTRACT: 3,
        dashboards.SUMMARY_ORDERS: 2,
    }
    after = collect_tables(warehouse.snapshot())
    assert after[customers.RECEIPTS] == [
        (1, None, None, None),
        (2, 6, "i**@x.test", "*2345"),
    ]
    assert len(after[dashboards.LINE_EXTRACT]) == 7
    old_customer_paths = [path for path in erasure.superseded if "/customers/" in path]
    assert (
        not spark.read.parquet(*old_customer_paths)
        .filter("first_name = 'Ana'")
        .isEmpty()
    )

    version = warehouse.version()
    assert erase_customers(warehouse, requests_df).deleted == {"customers": 0}
    assert warehouse.version() == version


def test_pseudonymize_preserves_joins_with_uncorrelated_keys(
    spark, warehouse, realistic
):
    source = open_tables(spark, realistic)
    pseudonymize(warehouse, source, "made up for the test")
    old = collect_tables({name: source[name] for name in STORED_TABLES})
    new = collect_tables(warehouse.snapshot())
    assert {name for name in STORED_TABLES if old[name] != new[name]} == {
        "customers",
        "store_orders",
    }
    assert [row[0] for row in new["customers"]] == list(
        range(1, len(old["customers"]) + 1)
    )
    assert not {row[3] for row in old["customers"]} & {
        row[3] for row in new["customers"]
    }

    order_pairs = list(zip(old["store_orders"], new["store_orders"], strict=True))
    assert all(
        a[2:] == b[2:] and (a[1] is None) == (b[1] is None) for a, b in order_pairs
    )
    id_mapping = np.array(
        sorted({(a[1], b[1]) for a, b in order_pairs if a[1] is not None})
    )
    assert len(set(id_mapping[:, 0])) == len(set(id_mapping[:, 1])) == len(id_mapping)
    assert abs(np.corrcoef(id_mapping.T)[0, 1]) < 5 / len(id_mapping) ** 0.5
    with pytest.raises(FilledTarget):
        pseudonymize(warehouse, source, "made up for the test")


def test_pseudonymized_keys_are_deterministic_per_secret(
    spark, warehouse, as_if_large, awkward, empty
):
    shuffled_tables = {
        name: open_tables(spark, awkward)[name].repartition(3) for name in STORED_TABLES
    }
    pseudonymize(warehouse, shuffled_tables, "one")
    keys = collect_sorted(
        warehouse.snapshot()["store_orders"].select("order_id", "customer_id")
    )
    for secret in ("one", "two"):
        actual_df = pseudonymize_dataset(spark, awkward, secret).select(
            "order_id", "customer_id"
        )
        assert (collect_sorted(actual_df) == keys) == (secret == "one")
    assert pseudonymize_dataset(spark, empty).isEmpty()
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(create_scratch_warehouse(spark), shuffled_tables, "")


def test_dataset_diff_reports_row_level_changes(spark, hand_checked, make_folder):
    first_order, second_order, guest_order, *other_orders = HAND_CHECKED_TABLES[
        "store_orders"
    ]
    updated_folder = make_folder(
        HAND_CHECKED_TABLES,
        store_orders=[
            *reversed(other_orders),
            guest_order,
            (1, None, 1, "2024-03-01 17:05:00.000001", *first_order[4:]),
            (*second_order[:4], "39.26", "Cancelled "),
        ],
        item_ingredients=[*HAND_CHECKED_TABLES["item_ingredients"][1:], (4, 1, "1.00")],
    )
    versions = open_tables(spark, hand_checked), open_tables(spark, updated_folder)
    assert collect_sorted(diff_datasets(*versions)) == [
        ("item_ingredients", "1:1", "deleted", None),
        ("item_ingredients", "4:1", "inserted", None),
        ("store_orders", "1", "updated", "customer_id,order_timestamp"),
        ("store_orders", "2", "updated", "status,total_amount"),
    ]
    counts = {name: rest for name, *rest in count_changes(*versions).collect()}
    assert counts["item_ingredients"] == [1, 1, 0, 6] and counts["store_orders"] == [
        0,
        0,
        2,
        3,
    ]
    assert counts["stores"] == [0, 0, 0, 3] and len(counts) == 7
