"""Test the warehouse state after each job, including interrupted and repeated runs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.datasets import HAND_CHECKED_TABLES
from tests.plain import reference_email_mask, reference_phone_mask
from tests.support import (
    assert_frames_equal,
    collect_tables,
    make_df,
    read_rows,
    run_sql,
    collect_sorted,
)
from tillbook.jobs import customers, dashboards, datasets, maintenance, orders
from tillbook.jobs.privacy import erase_customers
from tillbook.operators.constraints import is_consistent
from tillbook.plans import integrity, loading, privacy, load_sql_statements
from tillbook.plans.customers import link_duplicate_signups
from tillbook.plans.maintenance import refresh_daily_summary
from tillbook.schema import STORE_ORDERS, STORED_TABLES
from tillbook.sources.parquet import (
    open_tables,
    read_tables,
    scan_dataset,
    create_working_copy,
)
from tillbook.sources.scratch import scratch_path
from tillbook.sources.warehouse import FilledTarget

NOON = datetime(2025, 1, 1, 12)

JOBS = [
    (customers.load_customers, ["new_customers"]),
    (orders.load_orders, ["new_orders"]),
    (orders.load_order_items, ["new_orders", "new_order_items"]),
    (orders.upsert_orders, ["new_orders"]),
    (maintenance.update_orders, ["order_updates"]),
    (maintenance.refresh_order_totals, []),
    (maintenance.apply_delete_requests, ["delete_requests"]),
    (erase_customers, ["delete_requests"]),
]


def make_order_message(message_id, order_id, status="Pending", store_id=1):
    return (message_id, NOON, order_id, None, store_id, NOON, 5.0, status, [])


@pytest.mark.parametrize("job, inputs", JOBS)
def test_job_is_atomic_idempotent_and_preserves_constraints(
    spark, awkward, stopped_before_commit, job, inputs
):
    warehouse = create_working_copy(spark, awkward)
    batch = read_tables(spark, awkward, *inputs)
    before = collect_tables(warehouse.snapshot())
    with stopped_before_commit():
        job(warehouse, *batch)
    assert collect_tables(warehouse.snapshot()) == before

    job(warehouse, *batch)
    after = collect_tables(warehouse.snapshot())
    assert {name: after[name] for name in STORED_TABLES} != before
    assert is_consistent(warehouse.snapshot())

    job(warehouse, *batch)
    assert collect_tables(warehouse.snapshot()) == after


def list_scratch_files(spark) -> set[Path]:
    return set(
        Path(scratch_path(spark, "probe").removeprefix("file:")).parent.rglob(
            "*.parquet"
        )
    )


def test_jobs_clean_up_scratch_tables(spark, warehouse, awkward):
    files_before = list_scratch_files(spark)
    datasets.load_dataset(warehouse, open_tables(spark, awkward))
    customers.load_customers(warehouse, *read_tables(spark, awkward, "new_customers"))
    assert list_scratch_files(spark) == files_before


def test_sample_dataset_rejects_non_empty_target(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    with pytest.raises(FilledTarget):
        datasets.sample_dataset(warehouse, warehouse.snapshot())
    assert warehouse.snapshot()["store_orders"].count() == 5


def test_load_preserves_data_and_reload_requires_overwrite(
    spark, warehouse, awkward, stopped_before_commit
):
    source = scan_dataset(spark, awkward)
    with stopped_before_commit():
        datasets.load_dataset(warehouse, source)
    datasets.load_dataset(warehouse, source)
    with pytest.raises(FilledTarget):
        datasets.load_dataset(warehouse, source)
    datasets.load_dataset(warehouse, source, overwrite=True)
    for name, df in warehouse.snapshot().items():
        assert_frames_equal(df, pq.read_table(f"{awkward}/{name}.parquet"))
    assert set(warehouse.snapshot()) == set(STORED_TABLES)


def test_valid_dataset_reports_all_rows_loaded(spark, hand_checked):
    expected = sorted(
        (name, len(rows), 0, len(rows)) for name, rows in HAND_CHECKED_TABLES.items()
    )
    assert collect_sorted(loading.load_dataset(spark, hand_checked)) == expected


def test_invalid_row_aborts_load_for_all_tables(spark, make_folder):
    # This row violates three constraints; its duplicate key also invalidates the original row.
    lines = [*HAND_CHECKED_TABLES["order_items"], (1, 99, 1, 0, "1.00")]
    report = collect_sorted(
        loading.load_dataset(spark, make_folder(HAND_CHECKED_TABLES, order_items=lines))
    )
    assert ("order_items", 8, 2, 0) in report
    assert [row[2:] for row in report if row[0] != "order_items"] == [(0, 0)] * 6


def test_scan_dataset_raises_on_missing_column_or_table(spark, make_folder, tmp_path):
    folder = make_folder(HAND_CHECKED_TABLES)
    stores_path = f"{folder}/stores.parquet"
    pq.write_table(pq.read_table(stores_path).drop_columns("opened_at"), stores_path)
    with pytest.raises(ValueError, match="opened_at"):
        scan_dataset(spark, folder)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_dataset(spark, str(tmp_path))


@pytest.mark.parametrize("dataset", ["awkward", "realistic", "empty"])
def test_load_customers_assigns_unique_masked_contacts(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    existing = read_rows(folder, "customers")
    accepted = {}
    for row in read_rows(folder, "new_customers"):
        names = (row["first_name"], row["last_name"])
        if None not in (*names, row["email"], row["phone_number"]):
            email = reference_email_mask(row["email"])
            phone = reference_phone_mask(row["phone_number"][:20])
            within_limits = (
                len(email) <= 240 and len(phone) <= 13 and max(map(len, names)) <= 100
            )
            if "@" in email and within_limits:
                accepted[row["message_id"]] = (email, phone)

    actual = collect_sorted(loading.load_customers(spark, folder))
    next_id = max((row["customer_id"] for row in existing), default=0) + 1
    keyed = enumerate(sorted(accepted.items()), next_id)
    assert [row[:4] for row in actual] == [
        (msg_id, key, *masks) for key, (msg_id, masks) in keyed
    ]
    for column, index in (("email", 2), ("phone_number", 3)):
        seen = {row[column] for row in existing}
        for row in actual:
            mask, value = row[index], row[index + 2]
            assert (value == mask) == (mask not in seen) and value not in seen
            seen.add(value)


def test_unmasked_contacts_are_never_written(
    spark, make_folder, as_if_large, monkeypatch
):
    # Synthetic signups; the second is rejected.
    signups = [
        (
            1,
            NOON,
            "Ida",
            "Moss",
            "hushhush@x.test",
            "7777777771234",
            "2025-01-01T01:00:00+01:00",
        ),
        (2, NOON, None, "Moss", "hushhush@x.test", "7777777771234", None),
    ]
    folder = make_folder(HAND_CHECKED_TABLES, new_customers=signups)
    # Disable cleanup so the scratch tables can be inspected.
    monkeypatch.setattr("tillbook.sources.files.Folder.discard", lambda *_: None)
    files_before = list_scratch_files(spark)
    warehouse = create_working_copy(spark, folder)
    customers.load_customers(warehouse, *read_tables(spark, folder, "new_customers"))
    assert collect_sorted(link_duplicate_signups(spark, folder)) == [
        (1, 1, 2),
        (2, 1, 2),
    ]
    assert integrity.check_unique(spark, folder).count() == 4

    written = str(
        [
            pq.read_table(path).to_pylist()
            for path in list_scratch_files(spark) - files_before
        ]
    )
    assert (
        "Moss" in written and "hushhush" not in written and "777777777" not in written
    )
    after = collect_tables(warehouse.snapshot())
    added = (5, "Ida", "Moss", "h*******@x.test", "*********1234", datetime(2025, 1, 1))
    assert after["customers"][4:] == [added]
    assert after[customers.QUARANTINE] == [(2, "not_null:first_name")]


def test_every_order_item_message_is_loaded_or_quarantined(spark, awkward):
    warehouse = create_working_copy(spark, awkward)
    batch = read_tables(spark, awkward, "new_orders", "new_order_items")
    orders.load_order_items(warehouse, *batch)
    after = collect_tables(warehouse.snapshot())
    processed_ids = [
        row[0] for row in after[orders.LINE_RECEIPTS] + after[orders.LINE_QUARANTINE]
    ]
    input_ids = {row["message_id"] for row in read_rows(awkward, "new_order_items")}
    assert sorted(processed_ids) == sorted(input_ids)
    assert all(row[-1] for row in after[orders.LINE_QUARANTINE])


def test_load_order_items_raises_on_empty_menu(spark, make_folder):
    folder = make_folder(
        HAND_CHECKED_TABLES, menu_items=[], item_ingredients=[], order_items=[]
    )
    with pytest.raises(ValueError, match="menu is empty"):
        loading.load_order_items(spark, folder)


def test_valid_batch_is_fully_inserted_exactly_once(spark, make_folder):
    order_with_defaults = (
        2,
        NOON,
        11,
        1,
        2,
        None,
        2.675,
        None,
        ["status", "order_timestamp"],
    )
    folder = make_folder(
        HAND_CHECKED_TABLES,
        new_orders=[
            make_order_message(1, 10),
            order_with_defaults,
            order_with_defaults,
        ],
        new_order_items=[(7, NOON, 11, 1, 2, 1.005), (3, NOON, 5, 2, 1, 4.0)] * 2,
    )
    expected = run_sql(folder, load_sql_statements()["load_all_or_nothing"])
    assert collect_sorted(expected) == [
        ("order_items", 2, 0, 9),
        ("store_orders", 2, 0, 7),
    ]
    assert_frames_equal(loading.load_all_or_nothing(spark, folder), expected)

    warehouse = create_working_copy(spark, folder)
    batch = read_tables(spark, folder, "new_orders", "new_order_items")
    assert orders.load_all_or_nothing(warehouse, *batch)
    assert orders.load_all_or_nothing(warehouse, *batch)
    after = collect_tables(warehouse.snapshot())
    assert after["store_orders"][6:] == [(11, 1, 2, NOON, Decimal("2.68"), "Pending")]
    assert after["order_items"][7:] == [(8, 5, 2, 1, 4), (9, 11, 1, 2, Decimal("1.01"))]


def test_batch_with_invalid_message_leaves_both_tables_unchanged(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    before = collect_tables(warehouse.snapshot())
    new_orders = make_df(
        spark,
        [make_order_message(1, 10), make_order_message(2, 5, store_id=9)],
        "new_orders",
    )
    lines = make_df(spark, [(1, NOON, 10, 1, 1, 1.0)], "new_order_items")
    assert not orders.load_all_or_nothing(warehouse, new_orders, lines)
    after = collect_tables(warehouse.snapshot())
    assert after.pop(orders.BATCH_VIOLATIONS) == [
        ("store_orders", 2, "foreign_key", "store_id"),
        ("store_orders", 2, "primary_key", "order_id"),
    ]
    assert after == before


def test_upsert_ignores_stale_message_in_later_batch(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    for message in (
        make_order_message(9, 1, "newer"),
        make_order_message(8, 1, "older"),
    ):
        orders.upsert_orders(warehouse, make_df(spark, [message], "new_orders"))
    assert collect_sorted(warehouse.snapshot()["store_orders"])[0] == (
        1,
        None,
        1,
        NOON,
        5,
        "newer",
    )


def test_late_arriving_update_does_not_overwrite_newer_values(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    newer = (9, NOON, 1, NOON, "newer", None)
    older = (8, NOON, 1, "2024-12-01", "older", "7.00")
    for update in (newer, older):
        maintenance.update_orders(warehouse, make_df(spark, [update], "order_updates"))
    assert collect_sorted(warehouse.snapshot()["store_orders"])[0][4:] == (7, "newer")


def test_status_update_does_not_revert_recomputed_total(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    total = (1, NOON, 1, NOON, None, "7.00")
    status = (2, NOON, 1, NOON, "Ready", None)
    maintenance.update_orders(warehouse, make_df(spark, [total], "order_updates"))
    maintenance.refresh_order_totals(warehouse)
    maintenance.update_orders(
        warehouse, make_df(spark, [status, total], "order_updates")
    )
    assert collect_sorted(warehouse.snapshot()["store_orders"])[0][4:] == (21, "Ready")


def test_quarantined_order_item_loads_after_order_arrives(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    line = make_df(spark, [(1, NOON, 10, 1, 2, 1.5)], "new_order_items")
    orders.load_order_items(warehouse, make_df(spark, [], "new_orders"), line)
    assert warehouse.snapshot()[orders.LINE_QUARANTINE].count() == 1
    for _ in range(2):
        orders.load_order_items(
            warehouse, make_df(spark, [make_order_message(1, 10)], "new_orders"), line
        )
    after = collect_tables(warehouse.snapshot())
    assert after["order_items"][7:] == [(8, 10, 1, 2, 1.5)]
    assert after["store_orders"][5][4] == 3 and not after[orders.LINE_QUARANTINE]


def test_quarantined_order_loads_after_customer_arrives(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    order = make_df(
        spark, [(1, NOON, 10, 5, 1, NOON, 5.0, "Pending", [])], "new_orders"
    )
    orders.load_orders(warehouse, order)
    assert warehouse.snapshot()[orders.ORDER_QUARANTINE].first().reason == "reference"
    with warehouse.transaction() as txn:
        txn.append(
            "customers",
            make_df(spark, [(5, "Ida", "Moss", "i", "5", None)], "customers"),
        )
    orders.load_orders(warehouse, order)
    after = collect_tables(warehouse.snapshot())
    assert (
        after["store_orders"][5][:2] == (10, 5) and not after[orders.ORDER_QUARANTINE]
    )


def test_deletes_rewrite_only_affected_tables(spark, hand_checked):
    warehouse = create_working_copy(spark, hand_checked)
    before = warehouse.snapshot().files
    unused_ingredient = [(1, NOON, None, None, None, 4, None)]
    maintenance.apply_delete_requests(
        warehouse, make_df(spark, unused_ingredient, "delete_requests")
    )
    after = warehouse.snapshot().files
    version = warehouse.version()
    assert [name for name in STORED_TABLES if after[name] != before[name]] == [
        "ingredients"
    ]
    for requests in ([], unused_ingredient):
        maintenance.apply_delete_requests(
            warehouse, make_df(spark, requests, "delete_requests")
        )
    assert warehouse.version() == version


def test_deletes_cascade_set_null_and_restrict(spark, hand_checked):
    requests = [
        (1, NOON, 3, None, None, None, 4),
        (2, NOON, None, 1, 3, 4, None),
        (3, NOON, 2, 2, 1, None, None),
        (4, NOON, 4, None, None, None, None),
        # Both orders of store 2 are deleted above, but requests are validated before any delete.
        (5, NOON, None, None, 2, None, None),
    ]
    warehouse = create_working_copy(spark, hand_checked)
    for _ in range(2):
        maintenance.apply_delete_requests(
            warehouse, make_df(spark, requests, "delete_requests")
        )
        after = collect_tables(warehouse.snapshot())
        assert [row[:2] for row in after["store_orders"]] == [(1, None), (2, 2), (5, 3)]
        assert [row[0] for row in after["order_items"]] == [1, 2, 3]
        assert [row[0] for row in after["stores"]] == [1, 2]
        assert {row[0] for row in after["item_ingredients"]} == {1, 2, 3}
        assert after[maintenance.REJECTED_DELETES] == [
            (3, "stores", 1, "store_orders", 3),
            (5, "stores", 2, "store_orders", 2),
        ]


def test_daily_summary_is_independent_of_batching(spark, awkward):
    expected = run_sql(awkward, load_sql_statements()["refresh_daily_summary"])
    assert_frames_equal(refresh_daily_summary(spark, awkward, batches=4), expected)


def test_summary_refresh_is_incremental_and_idempotent(
    spark, hand_checked, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.warehouse.ROWS_PER_FILE", 1)
    monkeypatch.setattr("tillbook.sources.warehouse.SMALL_PART_BYTES", 0)
    warehouse = create_working_copy(spark, hand_checked)
    dashboards.build_daily_summary(warehouse)
    files_before = warehouse.snapshot()[dashboards.DAILY_SUMMARY].inputFiles()
    batch = make_df(spark, [(1, NOON, 1, NOON, "Cancelled", "1.00")], "order_updates")
    # The batch may be applied to the orders table before the summary is refreshed.
    maintenance.update_orders(warehouse, batch)
    for _ in range(2):
        dashboards.refresh_daily_summary(warehouse, batch)
    after = warehouse.snapshot()
    changed_day = (1, date(2024, 3, 1), 2, 2, Decimal("40.25"))
    new_files = set(after[dashboards.DAILY_SUMMARY].inputFiles()) - set(files_before)
    assert collect_sorted(spark.read.parquet(*new_files)) == [changed_day]
    assert collect_sorted(after[dashboards.DAILY_SUMMARY])[0] == changed_day


def test_line_extract_is_partitioned_by_month_and_overwritten(
    spark, warehouse, hand_checked
):
    for _ in range(2):
        dashboards.publish_line_extract(warehouse, open_tables(spark, hand_checked))
    extract = warehouse.snapshot()[dashboards.LINE_EXTRACT]
    assert extract.count() == 7
    partitions = {Path(path).parent.name for path in extract.inputFiles()}
    assert partitions == {"order_month=2024-03-01", "order_month=2024-04-01"}


def test_sample_preserves_order_histories_and_referential_integrity(
    spark, warehouse, realistic
):
    source = open_tables(spark, realistic)
    repartitioned = {name: source[name].repartition(3) for name in STORED_TABLES}
    datasets.sample_dataset(warehouse, repartitioned, rate=0.10, seed=5)
    assert is_consistent(warehouse.snapshot())

    sample = collect_tables(warehouse.snapshot())
    all_orders = collect_sorted(source["store_orders"])
    order_ids = {row[0] for row in sample["store_orders"]}
    customer_ids = {row[0] for row in sample["customers"]}
    assert all(
        (r[0] in order_ids) == (r[1] in customer_ids)
        for r in all_orders
        if r[1] is not None
    )
    assert sample["order_items"] == [
        r for r in collect_sorted(source["order_items"]) if r[1] in order_ids
    ]
    active_customer_ids = {row[1] for row in all_orders} - {None}
    guest_order_ids = {row[0] for row in all_orders if row[1] is None}
    for population, sampled in (
        (active_customer_ids, customer_ids),
        (guest_order_ids, order_ids),
    ):
        assert (
            abs(len(population & sampled) / len(population) - 0.10)
            < 2 / len(population) ** 0.5
        )

    report = collect_sorted(privacy.sample_consistent_dataset(spark, realistic, seed=5))
    assert {row[0] for row in report} == order_ids
    assert sum(row[-1] for row in report) == len(sample["order_items"])
