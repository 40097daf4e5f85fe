"""Transactions are atomic across tables, and cleanup only deletes files the library created."""

import re
import shutil
from pathlib import Path

import pytest

from tests.support import (
    collect_tables,
    make_df,
    get_physical_plan,
    count_new_rows,
    settings,
    collect_sorted,
)
from tillbook.session import run_concurrently
from tillbook.sources.files import Folder
from tillbook.sources.scratch import materialize, release, retain, scratch_scope
from tillbook.sources.warehouse import SecondWriter, Warehouse


def test_changes_are_invisible_until_commit(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace_all({"a": spark.range(2), "b": spark.range(1)})
        assert txn["a"].count() == 2
        assert not warehouse.snapshot()
    assert collect_tables(warehouse.snapshot()) == {"a": [(0,), (1,)], "b": [(0,)]}


def test_failed_transaction_rolls_back_and_leaves_no_files(spark, warehouse, tmp_path):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(1))
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ), warehouse.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5).selectExpr("1 / id AS ratio"))
    assert collect_tables(warehouse.snapshot()) == {"a": [(0,)]}
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_snapshot_stays_readable_after_later_commits(spark, warehouse):
    for size in range(1, 7):
        previous_snapshot = warehouse.snapshot()
        with warehouse.transaction() as txn:
            txn.replace("a", spark.range(size))
        assert warehouse.version() == size
    assert previous_snapshot["a"].count() == 5
    row_counts = [
        spark.read.parquet(folder).count() for folder in warehouse.unused_parts()
    ]
    assert sorted(row_counts) == [1, 2, 3, 4, 5]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(
        SecondWriter, match="changed nothing"
    ), warehouse.transaction() as slow_txn:
        slow_txn.replace("a", spark.range(1))
        with warehouse.transaction() as fast_txn:
            fast_txn.replace("a", spark.range(2))
    assert warehouse.snapshot()["a"].count() == 2


def test_append_resolves_columns_by_name(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", make_df(spark, [(1, "x")], "id long, text string"))
        txn.append("a", make_df(spark, [("y", 0, 2)], "text string, extra int, id int"))
        with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
            txn.append("a", spark.range(1))
    assert collect_sorted(warehouse.snapshot()["a"]) == [(1, "x"), (2, "y")]


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr("tillbook.sources.warehouse.ROWS_PER_FILE", 100)
    monkeypatch.setattr("tillbook.sources.warehouse.SMALL_PART_BYTES", 0)


def test_repeated_upserts_match_dict_updates(spark, tmp_path):
    warehouse, expected = Warehouse(spark, str(tmp_path / "100% odd+name")), {}
    for step in range(5):
        rows = [
            (key, step if (key + step) % 4 else None) for key in range(step % 3, 12, 2)
        ]
        with warehouse.transaction() as txn:
            txn.upsert(
                "a",
                make_df(spark, rows, "id int, step int"),
                ["id"],
                "step IS NOT NULL",
            )
        expected |= dict(rows)
        assert dict(txn["a"].collect()) == {
            k: v for k, v in expected.items() if v is not None
        }


def test_upsert_write_amplification_stays_bounded_as_table_grows(
    spark, warehouse, tmp_path
):
    seen_files, rows_written = set(), []
    for batch in range(30):
        # Insert 5000 new keys and update the last 500 from the previous batch.
        keys_df = spark.range(5000 * batch - 500, 5000 * (batch + 1))
        with warehouse.transaction() as txn:
            txn.upsert("a", keys_df.selectExpr("id", f"{batch} AS n"), ["id"])
        rows_written.append(count_new_rows(tmp_path, seen_files))
    assert max(rows_written) <= 2 * 5500

    df = warehouse.snapshot()["a"]
    assert collect_sorted(df) == [
        (key, min((key + 500) // 5000, 29)) for key in range(-500, 150_000)
    ]
    assert not re.search("Join|Window|Exchange|Union", get_physical_plan(df))


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_update_rewrites_only_file_with_matching_key(
    spark, warehouse, tmp_path, small_files, threshold
):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(1000, numPartitions=1).selectExpr("id", "0 AS n"))
    count_new_rows(tmp_path, seen_files := set())
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": threshold}
    with settings(spark, broadcast_conf), warehouse.transaction() as txn:
        txn.update("a", make_df(spark, [(555, 1), (5555, 1)], "id long, n int"), ["id"])
    assert count_new_rows(tmp_path, seen_files) == 100
    assert collect_sorted(txn["a"]) == [(key, int(key == 555)) for key in range(1000)]
    (superseded_path,) = warehouse.unused_parts()
    assert collect_sorted(spark.read.parquet(superseded_path)) == [
        (key, 0) for key in range(500, 600)
    ]


@pytest.mark.parametrize("threshold", ["-1", "1k", "10m"])
def test_append_never_overwrites_existing_rows(spark, warehouse, threshold):
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": threshold}
    with settings(spark, broadcast_conf), warehouse.transaction() as txn:
        txn.replace("a", spark.range(5000).selectExpr("id", "0 AS n"))
        txn.update("a", make_df(spark, [(7, 1)], "id long, n int"), ["id"])
        txn.append("a", make_df(spark, [(7, 2)], "id long, n int"))
    assert collect_sorted(txn["a"].filter("id = 7")) == [(7, 1), (7, 2)]


def test_small_and_empty_appends_are_compacted_into_one_part(spark, warehouse):
    with warehouse.transaction() as txn:
        for size in (1, 0, 2, 0, 3):
            txn.append("a", spark.range(size))
    assert len(txn.files["a"].parts) == 1 and txn["a"].count() == 6


def test_copied_warehouse_reads_from_new_location(spark, warehouse, tmp_path):
    with warehouse.transaction() as txn:
        txn.replace("a", spark.range(3))
    copy_path = shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    files = Warehouse(spark, str(copy_path)).snapshot()["a"].inputFiles()
    assert files and all("/copy/" in path for path in files)


def test_folder_discards_only_reserved_paths(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).discard("precious")
    assert (tmp_path / "precious").exists()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_tables_are_deleted_on_scope_exit_unless_retained(spark, realistic):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    external_df = spark.read.parquet(f"{realistic}/stores.parquet")
    with scratch_scope():
        with scratch_scope():
            (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
            retained_df = retain(materialize(temp_df))
        assert not exists(temp_df) and retained_df.count() == 3
    release(external_df, retained_df)
    assert not exists(retained_df) and exists(external_df)
