"""Lossless CSV import and export, with one directory per table.

Uses the common database export dialect: UTF-8, a header row, quotes escaped by doubling, an
unquoted empty field for null and a quoted empty field for the empty string.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import STORED_TABLES, TEXT, Table
from tillbook.session import run_concurrently

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, table: Table, folder: str) -> None:
    """Write a table to `<folder>/<table>`, which must not exist yet."""
    rows.selectExpr(*table.columns).write.options(
        **CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(f"{folder}/{table.name}")


def read_csv(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read `<folder>/<table>` with its declared schema, failing on an invalid header or record."""
    return spark.read.options(
        **CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        multiLine=bool(table.columns_of(TEXT)),
        mode="FAILFAST",
        enforceSchema=False,
        # With pruning enabled, the field count is only validated when a query reads every column.
        columnPruning=False,
        # nullValue defaults to "", which would turn empty strings into nulls. Use a random sentinel.
        nullValue=uuid.uuid4().hex,
    ).csv(f"{folder}/{table.name}", schema=table.ddl)


def dump_dataset(tables: Mapping[str, DataFrame], folder: str) -> None:
    writes = [
        partial(write_csv, tables[name], table, folder)
        for name, table in STORED_TABLES.items()
    ]
    run_concurrently(tables["stores"].sparkSession, *writes)


def restore_dataset(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        name: read_csv(spark, table, folder) for name, table in STORED_TABLES.items()
    }
