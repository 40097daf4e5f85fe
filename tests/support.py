"""Test helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schema import (
    ID,
    INCOMING_TABLES,
    MONEY,
    AUXILIARY_TABLES,
    STORED_TABLES,
    TEXT,
    TIME,
)

TABLES = STORED_TABLES | INCOMING_TABLES | AUXILIARY_TABLES

_ARROW_TYPES = {
    ID: pa.int64(),
    TEXT: pa.string(),
    MONEY: pa.decimal128(10, 2),
    TIME: pa.timestamp("us"),
    "int": pa.int32(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
}


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema order. Timestamps and decimals may be strings."""
    columns = {}
    for i, field in enumerate(TABLES[table_name].fields):
        values = [_coerce_value(row[i], field.type) for row in rows]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or a table name."""
    if schema in TABLES:
        return spark.createDataFrame(make_arrow_table(schema, rows), TABLES[schema].ddl)
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in rows), key=_nulls_first_key
    )


def collect_tables(tables: Mapping[str, DataFrame]) -> dict[str, list[tuple]]:
    return {name: collect_sorted(df) for name, df in tables.items()}


def assert_frames_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def count_new_rows(data_dir: Path, seen_files: set[Path]) -> int:
    """Count rows in Parquet files not yet in `seen_files`, and add those files to the set."""
    new_files = set(data_dir.rglob("*.parquet")) - seen_files
    seen_files |= new_files
    return sum(pq.read_metadata(path).num_rows for path in new_files)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_operator_output_rows(executed_df: DataFrame, operator_prefix: str) -> int:
    """Sum `numOutputRows` over matching operators. The DataFrame must already be collected."""

    def sum_output_rows(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_output_rows(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_output_rows(node.plan())
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if node_name.startswith(operator_prefix)
            else 0
        )
        return row_count + sum(
            sum_output_rows(children.apply(n)) for n in range(children.size())
        )

    return sum_output_rows(executed_df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: no auto-broadcast, no partition coalescing, salted keys."""
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillbook.operators.joins.HOT_KEY_SAMPLE", 1.0)
        yield


@contextmanager
def scalable_plans_only(spark: SparkSession) -> Iterator[None]:
    """Fail `write` or `toArrow` if the plan has a Cartesian or nested-loop join or a Python UDF."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_to_arrow = df_class.toArrow

    def validate_plan(df: DataFrame) -> DataFrame:
        assert not re.findall(
            "CartesianProduct|NestedLoop|EvalPython|InPandas", get_physical_plan(df)
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(validate_plan(df)))
        )
        patch.setattr(
            df_class, "toArrow", lambda df: original_to_arrow(validate_plan(df))
        )
        yield


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict:
    """Run queries concurrently, which is much faster on small tables. Return completed futures."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for name, query in queries.items()
        }


def _coerce_value(value: object, data_type: str) -> object:
    if value is not None and data_type == MONEY:
        return Decimal(str(value))
    if isinstance(value, str) and data_type == TIME:
        return datetime.fromisoformat(value)
    return value


def _normalize_value(value: object) -> object:
    """Convert NaN and lists to strings, since NaN != NaN and lists with nulls can't be sorted."""
    return repr(value) if value != value or isinstance(value, list) else value


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
