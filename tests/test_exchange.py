"""Test that round trips through CSV, a SQL database and the catalog are lossless."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_frames_equal,
    get_data_dir,
    make_df,
    get_physical_plan,
    count_operator_output_rows,
    collect_sorted,
)
from tillbook.schema import INGREDIENTS, STORE_ORDERS, STORED_TABLES
from tillbook.sources import catalog, csv
from tillbook.sources.parquet import open_tables


def assert_restored(tables, source_dir):
    for name in STORED_TABLES:
        assert_frames_equal(tables[name], pq.read_table(f"{source_dir}/{name}.parquet"))


def test_csv_round_trip(spark, awkward, tmp_path):
    csv.dump_dataset(open_tables(spark, awkward), str(tmp_path))
    assert_restored(csv.restore_dataset(spark, str(tmp_path)), awkward)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv.dump_dataset(open_tables(spark, awkward), str(tmp_path))


# Deliberately malformed files: swapped columns, an invalid decimal, too few and too many fields.
@pytest.mark.parametrize(
    "text",
    [
        "ingredient_id,unit,stock_quantity,name\n1,kg,1.00,Salt\n",
        "ingredient_id,name,stock_quantity,unit\n1,Salt,much,kg\n",
        "ingredient_id,name,stock_quantity,unit\n1,Salt,1.00\n",
        "ingredient_id,name,stock_quantity,unit\n1,Salt,1.00,kg,more\n",
    ],
)
def test_malformed_csv_raises_error(spark, tmp_path, text):
    (tmp_path / "ingredients").mkdir()
    (tmp_path / "ingredients" / "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        csv.read_csv(spark, INGREDIENTS, str(tmp_path)).collect()


def test_clustered_tables_preserve_rows_and_join_without_shuffle(
    spark, as_if_large, awkward, tmp_path
):
    tables = open_tables(spark, awkward)
    written_tables = catalog.write_clustered(
        tables, "laid_out", str(tmp_path), buckets=5
    )
    with pytest.raises(FileExistsError):
        catalog.write_clustered(tables, "laid_out", str(tmp_path))
    for clustered_tables in (
        written_tables,
        catalog.attach_clustered(spark, "attached", str(tmp_path)),
    ):
        for name, df in clustered_tables.items():
            assert_frames_equal(df, pq.read_table(f"{awkward}/{name}.parquet"))
        joined_df = clustered_tables["order_items"].join(
            clustered_tables["store_orders"], "order_id"
        )
        assert "Exchange" not in get_physical_plan(joined_df)
        assert joined_df.count() == tables["order_items"].count()


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    tables = open_tables(spark, get_data_dir("sf0.1"))
    location = tmp_path_factory.mktemp("layout")
    with catalog.passing_namespace(spark) as namespace:
        return catalog.write_clustered(tables, namespace, str(location))


@pytest.mark.parametrize("name, column", catalog.LOOKUP_KEYS)
def test_selective_key_lookup_avoids_full_table_scan(
    spark, clustered, monkeypatch, name, column
):
    key_counts = Counter(
        pq.read_table(f"{get_data_dir('sf0.1')}/{name}.parquet")[column].to_pylist()
    )
    keys = [*sorted(key_counts.keys() - {None})[20:22], 10**12]
    requests_df = make_df(
        spark, [(key,) for key in [*keys, *keys, None]], f"{column} long"
    )
    result_df = catalog.count_matches(clustered[name], requests_df, column)
    assert collect_sorted(result_df) == [(key, key_counts[key]) for key in keys]
    assert (
        0 < count_operator_output_rows(result_df, "Scan parquet") < key_counts.total()
    )

    monkeypatch.setattr(catalog, "LISTED_KEYS", 1)
    assert collect_sorted(
        catalog.count_matches(clustered[name], requests_df, column)
    ) == collect_sorted(result_df)


def test_reset_creates_empty_tables_with_defaults_and_preserves_files(spark, tmp_path):
    catalog.reset_tables(spark, "fresh", str(tmp_path))
    spark.sql(
        "INSERT INTO fresh.store_orders (order_id, store_id, total_amount) VALUES (1, 1, 5)"
    )
    order = spark.table("fresh.store_orders").first()
    assert order.status == "Pending"
    assert abs(
        order.order_timestamp.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=9)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            "INSERT INTO fresh.ingredients VALUES (1, 'Salt', 0, repeat('x', 21))"
        )

    files = set(tmp_path.rglob("*.parquet"))
    catalog.reset_tables(spark, "fresh", str(tmp_path))
    assert all(spark.table(f"fresh.{name}").isEmpty() for name in STORED_TABLES)
    assert files and files == set(tmp_path.rglob("*.parquet"))


def test_reset_refuses_to_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.stores")
    with pytest.raises(ValueError, match="isn't external"):
        catalog.reset_tables(spark, "theirs", str(tmp_path))
    assert spark.table("theirs.stores").count() == 3
