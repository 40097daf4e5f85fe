"""Read a directory of Parquet tables with their declared schemas."""

from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.joins import union_all
from tillbook.schema import (
    ID,
    INCOMING_TABLES,
    MONEY,
    AUXILIARY_TABLES,
    STORED_TABLES,
    TEXT,
    TIME,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.scratch import scratch_path
from tillbook.sources.warehouse import Snapshot, TableFiles, Warehouse

# Per-type sentinels, unlikely to occur in real data, that fill columns missing from a file.
_SENTINEL_DEFAULTS = {
    ID: "9223372036854775807L",
    "int": "2147483647",
    MONEY: "99999999.98BD",
    TEXT: "'\U0010ffff'",
    TIME: "TIMESTAMP_NTZ '9999-12-31 23:59:58'",
}


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return a snapshot of a warehouse or of a plain directory containing `<table>.parquet`.

    Schemas are not inferred, so opening a table does not trigger a Spark job.
    """
    warehouse = Warehouse(spark, folder)
    default_files = {
        name: TableFiles(table.ddl, [f"{name}.parquet"])
        for name, table in (STORED_TABLES | INCOMING_TABLES | AUXILIARY_TABLES).items()
    }
    return Snapshot(spark, warehouse.folder, default_files | warehouse.snapshot().files)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    tables = open_tables(spark, folder)
    return [tables[name] for name in names]


def scan_table(tables: Snapshot, table: Table) -> DataFrame:
    """Read an untrusted table, raising instead of returning nulls if any file lacks a column."""
    spark = tables.spark
    paths = tables.locate(tables.files[table.name].parts)
    _require_columns(spark, table, paths[0])
    for (uri,) in _find_suspect_files(spark, table, paths).collect():
        _require_columns(spark, table, unquote(uri))
    return tables[table.name]


def scan_dataset(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all seven stored tables from an untrusted source, checking for missing columns."""
    tables = open_tables(spark, folder)
    scans = [partial(scan_table, tables, table) for table in STORED_TABLES.values()]
    return dict(zip(STORED_TABLES, run_concurrently(spark, *scans)))


def create_working_copy(
    spark: SparkSession, folder: str, names: Iterable[str] = STORED_TABLES
) -> Warehouse:
    """Shallow-clone the tables in `folder` into a scratch warehouse for a dry run of a job.

    No data is copied, and the source is never modified.
    """
    source = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as txn:
        for name in names:
            txn.borrow(source, name)
    return warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _require_columns(spark: SparkSession, table: Table, path: str) -> None:
    actual_columns = spark.read.parquet(path).columns
    if missing := [column for column in table.columns if column not in actual_columns]:
        raise ValueError(
            f"Table {table.name} lacks the columns {', '.join(missing)} in {path}."
        )


def _find_suspect_files(
    spark: SparkSession, table: Table, paths: list[str]
) -> DataFrame:
    """Find files that may be missing a column, using a distributed scan.

    Spark fills a missing column with its default, so affected files return a sentinel value.
    Files that have the column are skipped using Parquet statistics. Spark doesn't use statistics
    for the timestamp columns, so those must be read and are checked in a separate scan.
    """
    schema = StructType.fromDDL(table.ddl)
    pushdown_predicates, timestamp_predicates = [], []
    for field in table.fields:
        schema[field.name].metadata = {"EXISTS_DEFAULT": _SENTINEL_DEFAULTS[field.type]}
        predicates = timestamp_predicates if field.type == TIME else pushdown_predicates
        predicates.append(f"{field.name} = {_SENTINEL_DEFAULTS[field.type]}")
    df = spark.read.schema(schema).parquet(*paths)
    return union_all(
        df.filter(" OR ".join(predicates)).select("_metadata.file_path")
        for predicates in (pushdown_predicates, timestamp_predicates)
        if predicates
    ).distinct()
