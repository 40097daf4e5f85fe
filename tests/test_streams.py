"""Streaming results are unaffected by duplicates, arrival order, batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_frames_equal, run_sql, collect_sorted
from tillbook.cli import STREAMS
from tillbook.jobs.orders import ORDER_QUARANTINE
from tillbook.operators.constraints import is_consistent
from tillbook.plans import load_sql_statements
from tillbook.sources.parquet import read_tables, create_working_copy
from tillbook.streaming import ingest, sales, status
from tillbook.streaming.runner import STATE_SETTINGS, StreamJob, read_messages

NUM_FILES = 4

RESULTS = {
    "load-orders": lambda t: t[ingest.STREAMED_ORDERS].join(
        t["store_orders"], "order_id"
    ),
    "mask-signups": lambda t: t[ingest.MASKED_SIGNUPS],
    "order-status": lambda t: t[status.CURRENT_STATUS],
    "overdue-orders": lambda t: t[status.OVERDUE_ORDERS],
    "hourly-orders": lambda t: t[sales.HOURLY_ORDERS],
    "revenue-by-store": lambda t: t[sales.STORE_REVENUE],
    "popular-items": lambda t: t[sales.BEST_SELLERS],
    "ingredient-usage": lambda t: t[sales.REMAINING_STOCK],
}


class StreamHarness:
    """Runs a streaming job, delivering a dataset's messages to its input directory file by file."""

    def __init__(self, spark, name: str, folder: str, inbox: Path):
        job_factory, self.inputs, static_tables = STREAMS[name]
        self.folder, self.inbox = folder, inbox
        for table in self.inputs:
            (inbox / f"{table}.parquet").mkdir()
        streams = [
            read_messages(spark, str(inbox), t, maxFilesPerTrigger=1)
            for t in self.inputs
        ]
        self.job = job_factory(*streams, *read_tables(spark, folder, *static_tables))
        self.warehouse = create_working_copy(spark, folder)

    def deliver(self, *file_indices: int) -> None:
        for table in self.inputs:
            messages = pq.read_table(f"{self.folder}/{table}.parquet")
            for n in file_indices:
                batch = messages.take(list(range(n, messages.num_rows, NUM_FILES)))
                # Write, then rename atomically, so a running stream never reads a partial file.
                pq.write_table(batch, self.inbox / "draft")
                (self.inbox / "draft").rename(
                    self.inbox / f"{table}.parquet" / f"{n}.parquet"
                )

    def catch_up(self):
        return self.job.catch_up(self.warehouse)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, stopped_before_commit, name
):
    harness = StreamHarness(spark, name, awkward, tmp_path)
    assert RESULTS[name](harness.catch_up()).isEmpty() or name == "ingredient-usage"

    harness.deliver(2)
    with stopped_before_commit():
        harness.catch_up()
    harness.catch_up()

    original_commit = StreamJob._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise InterruptedError("stopped for the test")

    harness.deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StreamJob, "_commit", commit_then_fail)
        harness.catch_up()

    harness.deliver(3, 1)
    expected = run_sql(
        awkward, load_sql_statements()[f"stream_{name.replace('-', '_')}"]
    )
    assert expected.num_rows > 0
    assert_frames_equal(RESULTS[name](harness.catch_up()), expected)
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_running_stream_keeps_output_table_up_to_date(spark, awkward, tmp_path):
    harness = StreamHarness(spark, "order-status", awkward, tmp_path)
    query = harness.job.start(harness.warehouse, every="100 milliseconds")
    try:
        for file_index in range(NUM_FILES):
            harness.deliver(file_index)
            # The first call may return early if the source was polled just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(awkward, load_sql_statements()["stream_order_status"])
    assert_frames_equal(harness.warehouse.snapshot()[status.CURRENT_STATUS], expected)


def test_late_orders_are_recorded_exactly_once(spark, awkward, tmp_path):
    harness = StreamHarness(spark, "hourly-orders", awkward, tmp_path)
    harness.deliver(*range(NUM_FILES))
    late_sql = """SELECT DISTINCT message_id, received_at, order_timestamp, order_id, store_id
              FROM new_orders WHERE order_id IS NOT NULL AND store_id IS NOT NULL
              AND received_at > order_timestamp + INTERVAL 24 HOUR"""
    assert_frames_equal(
        harness.catch_up()[sales.LATE_ORDERS], run_sql(awkward, late_sql)
    )


def test_order_stream_preserves_existing_orders_and_quarantines_once(
    spark, awkward, tmp_path
):
    harness = StreamHarness(spark, "load-orders", awkward, tmp_path)
    existing_orders = collect_sorted(harness.warehouse.snapshot()["store_orders"])
    harness.deliver(*range(NUM_FILES))
    snapshot = harness.catch_up()
    assert set(existing_orders) < set(collect_sorted(snapshot["store_orders"]))
    assert is_consistent(snapshot)
    invalid_sql = f"""SELECT message_id, outcome AS reason FROM ({load_sql_statements()["load_orders"]})
                  WHERE outcome NOT IN ('loaded', 'duplicate')"""
    assert_frames_equal(
        snapshot[ORDER_QUARANTINE].select("message_id", "reason"),
        run_sql(awkward, invalid_sql),
    )


def test_order_becomes_overdue_and_is_cleared_by_late_update(
    spark, make_folder, tmp_path
):
    def timestamp(time):
        return f"2025-01-01 {time}"

    def make_order(message_id, time, order_id=None):
        return (
            message_id,
            timestamp(time),
            order_id,
            None,
            1,
            timestamp(time),
            0.0,
            "Pending",
            [],
        )

    def make_update(message_id, order_id=None):
        return (
            message_id,
            timestamp("10:00"),
            order_id,
            timestamp("11:00"),
            "Completed",
            None,
        )

    folder = make_folder(
        new_orders=[
            make_order(0, "10:00", 7),
            make_order(1, "11:00"),
            make_order(2, "11:01"),
            make_order(3, "11:02"),
        ],
        order_updates=[
            make_update(0),
            make_update(1),
            make_update(2),
            make_update(3, 7),
        ],
    )
    harness = StreamHarness(spark, "overdue-orders", folder, tmp_path)
    overdue_counts = []
    for file_index in range(NUM_FILES):
        harness.deliver(file_index)
        overdue_counts.append(harness.catch_up()[status.OVERDUE_ORDERS].count())
    assert overdue_counts == [0, 0, 1, 0]


def test_revenue_requires_matching_order_and_uses_earliest_message(
    spark, make_folder, tmp_path
):
    def make_order(message_id, order_id, store_id):
        return (
            message_id,
            "2025-01-01",
            order_id,
            None,
            store_id,
            None,
            None,
            None,
            None,
        )

    folder = make_folder(
        new_orders=[
            make_order(9, None, 1),
            make_order(5, 7, 1),
            make_order(6, 7, 3),
            make_order(4, 7, 2),
        ],
        new_order_items=[(1, "2025-01-01", 7, None, 2, 1.5)] * NUM_FILES,
    )
    harness = StreamHarness(spark, "revenue-by-store", folder, tmp_path)
    results = []
    for file_index in range(NUM_FILES):
        harness.deliver(file_index)
        results.append(collect_sorted(harness.catch_up()[sales.STORE_REVENUE]))
    assert results == [[], [(1, 1, 1, 3)], [(1, 1, 1, 3)], [(2, 1, 1, 3)]]
