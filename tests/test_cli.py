"""End-to-end CLI tests, from populating an empty warehouse to running reports."""

from pathlib import Path

import pytest

from tests.datasets import HAND_CHECKED_TABLES
from tests.support import collect_tables
from tillbook.cli import main
from tillbook.plans import discover_queries
from tillbook.sources.warehouse import Warehouse


def test_populate_export_load_round_trip(spark, tmp_path, capsys):
    source_dir, export_dir, target_dir = (
        str(tmp_path / name) for name in ("first", "dump", "second")
    )
    assert (
        main(
            [
                "populate",
                source_dir,
                "--orders",
                "200",
                "--clock",
                "2025-06-01T12:00+02:00",
            ]
        )
        == 0
    )
    assert main(["export", source_dir, export_dir]) == 0
    assert main(["load", export_dir, target_dir, "--format", "csv"]) == 0
    original, restored = (
        Warehouse(spark, path).snapshot() for path in (source_dir, target_dir)
    )
    assert collect_tables(restored) == collect_tables(original)

    capsys.readouterr()
    assert main(["sql", target_dir, "SELECT count(*) FROM global_temp.orders"]) == 0
    assert "200" in capsys.readouterr().out


def test_job_on_empty_warehouse_reports_missing_table(spark, warehouse, caplog):
    assert main(["refresh-totals", warehouse.folder.location]) == 2
    assert "no table store_orders" in caplog.text


def test_query_accepts_parameters_as_cli_options(spark, hand_checked, tmp_path):
    output_dir = str(tmp_path / "top")
    assert (
        main(
            ["query", "top_customers", hand_checked, "--k", "2", "--output", output_dir]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_batch_and_streaming_jobs_update_warehouse(spark, awkward, warehouse):
    target_dir = warehouse.folder.location
    assert main(["load", awkward, target_dir]) == 0
    initial_count = warehouse.snapshot()["store_orders"].count()
    assert main(["load-batch", awkward, target_dir]) == 1
    assert warehouse.snapshot()["store_orders"].count() == initial_count
    assert main(["stream", "load-orders", awkward, target_dir]) == 0
    assert main(["load", awkward, target_dir]) == 2
    assert warehouse.snapshot()["store_orders"].count() > initial_count


def test_pseudonymize_changes_only_customer_data(spark, hand_checked, tmp_path):
    secret_path, pseudonymized_dir, output_dir = (
        str(tmp_path / name) for name in ("secret", "copy", "output")
    )
    Path(secret_path).write_text("made up for the test\n")
    assert main(["pseudonymize", hand_checked, pseudonymized_dir, secret_path]) == 0
    assert main(["diff", hand_checked, pseudonymized_dir, "--output", output_dir]) == 0
    changed_columns = {
        row.changed_columns for row in spark.read.parquet(output_dir).collect()
    }
    assert all(
        columns == "customer_id" or "email" in columns for columns in changed_columns
    )


def test_rejected_load_reports_violated_constraint(
    spark, make_folder, warehouse, capsys
):
    data_dir = make_folder(
        HAND_CHECKED_TABLES, stores=HAND_CHECKED_TABLES["stores"][1:]
    )
    assert main(["load", data_dir, warehouse.folder.location]) == 1
    assert "foreign_key:store_id" in capsys.readouterr().out
    assert not warehouse.snapshot()


@pytest.mark.parametrize(
    "arguments", [["--help"], ["query", "--help"], ["delete", "--help"]]
)
def test_help(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 0


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_queries() if f"`{name}`" not in query_docs] == []
