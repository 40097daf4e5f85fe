"""Spark catalog tables, for SQL access and for bucketed layouts that require catalog metadata.

All tables are external, so dropping or replacing one never deletes data files.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import estimate_size_bytes, build_salt_count_expr
from tillbook.schema import NOW, STORED_TABLES, TEXT, Field
from tillbook.session import run_concurrently
from tillbook.sources.files import Folder
from tillbook.sources.scratch import scratch_path

BYTES_PER_BUCKET = 512 * 2**20
MIN_BUCKETS = 8
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000
# Stores the bucket count. Written last, so it also serves as a success marker.
BUCKETS_FILE = "_buckets"
# Lookups read whole pages, so keep pages well below Parquet's default of 20,000 rows.
ROWS_PER_PAGE = 1000
# Push down up to LISTED_KEYS keys as an IN list; beyond that, use KEY_RANGES range predicates.
LISTED_KEYS, KEY_RANGES = 2000, 32


class Layout(NamedTuple):
    """Bucketing, sort order and Bloom filter settings, used in place of indexes.

    Identically bucketed tables join without a shuffle, and a point lookup reads one bucket.
    Sorting enables row group and page skipping; a Bloom filter skips data for unsorted values.
    """

    bucket_by: str
    sort_by: tuple[str, ...]
    bloom_filter: str | None = None


LAYOUTS = {
    "store_orders": Layout(
        "order_id", ("store_id", "customer_id"), bloom_filter="customer_id"
    ),
    "order_items": Layout("order_id", ("item_id", "order_id"), bloom_filter="order_id"),
    "item_ingredients": Layout("ingredient_id", ("ingredient_id",)),
}

# Foreign keys that the layouts are optimized for.
LOOKUP_KEYS = (
    ("order_items", "order_id"),
    ("order_items", "item_id"),
    ("store_orders", "customer_id"),
    ("store_orders", "store_id"),
    ("item_ingredients", "ingredient_id"),
)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register tables as session and global temp views, with `orders` aliasing `store_orders`.

    View names can be qualified with the schema set in `spark.sql.globalTempDatabase`, so
    schema-qualified queries run unchanged.
    """
    for table_name, df in tables.items():
        for view_name in (
            (table_name, "orders") if table_name == "store_orders" else (table_name,)
        ):
            df.createOrReplaceTempView(view_name)
            df.createOrReplaceGlobalTempView(view_name)


def reset_tables(spark: SparkSession, namespace: str, location: str) -> None:
    """Drop the seven stored tables and recreate them empty, with column lengths and defaults."""
    folder = _prepare_namespace(
        spark, namespace, location, drop=list(reversed(STORED_TABLES))
    )
    for name, table in STORED_TABLES.items():
        columns = ", ".join(map(_column_definition, table.fields))
        path = _quote_sql_string(folder / folder.reserve(name))
        spark.sql(
            f"CREATE TABLE `{namespace}`.{name} ({columns}) USING parquet LOCATION {path}"
        )


def append_rows(rows: DataFrame, namespace: str, table: str) -> DataFrame:
    """Insert rows by column name, with defaults for missing columns, and return the full table."""
    target = f"`{namespace}`.{STORED_TABLES[table].name}"
    rows.sparkSession.sql(
        f"INSERT INTO {target} BY NAME SELECT * FROM {{rows}}", rows=rows
    )
    return rows.sparkSession.table(target)


def rebuild_tables(
    tables: Mapping[str, DataFrame], namespace: str, location: str
) -> dict[str, DataFrame]:
    """Recreate and load the seven stored tables. Unlike a warehouse load, this is not atomic."""
    spark = tables["stores"].sparkSession
    reset_tables(spark, namespace, location)
    inserts = [
        partial(append_rows, tables[name], namespace, name) for name in STORED_TABLES
    ]
    return dict(zip(STORED_TABLES, run_concurrently(spark, *inserts)))


def write_clustered(
    tables: Mapping[str, DataFrame],
    namespace: str,
    location: str,
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Write the tables in `LAYOUTS` bucketed and sorted, and return the written tables.

    They must not already exist at `location`. Later sessions register them with `attach_clustered`.
    """
    spark = tables["store_orders"].sparkSession
    if any(map(Folder(spark, location).exists, LAYOUTS)):
        raise FileExistsError(f"{location} already holds clustered tables.")
    estimated_buckets = estimate_size_bytes(tables["order_items"]) // BYTES_PER_BUCKET
    buckets = buckets or min(max(estimated_buckets, MIN_BUCKETS), MAX_BUCKETS)
    folder = _prepare_namespace(spark, namespace, location, drop=list(LAYOUTS))

    def write_table(name: str, layout: Layout) -> DataFrame:
        # One task per bucket keeps the file count low. Only hot keys are salted across tasks.
        salt_count = build_salt_count_expr(tables[name], [layout.bucket_by]) or "1"
        salt = f"pmod(hash({', '.join(STORED_TABLES[name].key)}), {salt_count})"
        partition_id = F.expr(f"pmod(hash({layout.bucket_by}), {buckets}) + {salt}")
        df = (
            tables[name]
            .selectExpr(*STORED_TABLES[name].columns)
            .repartitionById(buckets, partition_id)
        )
        options = {"path": folder / name, "parquet.page.row.count.limit": ROWS_PER_PAGE}
        if layout.bloom_filter:
            options[f"parquet.bloom.filter.enabled#{layout.bloom_filter}"] = "true"
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        writer = df.write.bucketBy(buckets, layout.bucket_by)
        writer.sortBy(*layout.sort_by).saveAsTable(
            f"`{namespace}`.{name}", "parquet", **options
        )
        return spark.table(f"`{namespace}`.{name}")

    written_dfs = run_concurrently(
        spark, *[partial(write_table, *entry) for entry in LAYOUTS.items()]
    )
    folder.publish_text(BUCKETS_FILE, str(buckets))
    return dict(zip(LAYOUTS, written_dfs))


def attach_clustered(
    spark: SparkSession, namespace: str, location: str
) -> dict[str, DataFrame]:
    """Register previously written tables in the catalog with their bucketing and sort order."""
    buckets = int(Folder(spark, location).read_text(BUCKETS_FILE))
    folder = _prepare_namespace(spark, namespace, location, drop=list(LAYOUTS))
    for name, layout in LAYOUTS.items():
        spark.sql(
            f"CREATE TABLE `{namespace}`.{name} ({STORED_TABLES[name].ddl}) USING parquet"
            f" CLUSTERED BY ({layout.bucket_by}) SORTED BY ({', '.join(layout.sort_by)})"
            f" INTO {buckets} BUCKETS LOCATION {_quote_sql_string(folder / name)}"
        )
    return {name: spark.table(f"`{namespace}`.{name}") for name in LAYOUTS}


def count_matches(table: DataFrame, requests: DataFrame, column: str) -> DataFrame:
    """Return `key_value` and `matching_rows` for each distinct non-null key in `requests`.

    The keys are pushed down to the scan, so it skips buckets, files and pages with no matches.
    """
    keys_df = requests.selectExpr(column).dropna().distinct()
    counts_df = (
        table.filter(_build_pushdown_predicate(keys_df, column)).groupBy(column).count()
    )
    return keys_df.join(counts_df, column, "left").selectExpr(
        f"{column} AS key_value", "coalesce(count, 0) AS matching_rows"
    )


@contextmanager
def passing_namespace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary namespace and drop it on exit. External table data remains readable."""
    name = f"tillbook_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_quote_sql_string(scratch_path(spark, 'namespace'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _build_pushdown_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a bounded-size SQL predicate matching the integer keys, allowing false positives."""
    literals = [f"{value}L" for (value,) in keys_df.take(LISTED_KEYS + 1)]
    if len(literals) <= LISTED_KEYS:
        return f"{column} IN ({', '.join(literals)})" if literals else "false"
    ranges = keys_df.repartitionByRange(KEY_RANGES, column).groupBy(
        F.spark_partition_id()
    )
    bounds = ranges.agg(F.min(column), F.max(column)).collect()
    return " OR ".join(
        f"{column} BETWEEN {low}L AND {high}L" for _, low, high in bounds
    )


def _prepare_namespace(
    spark: SparkSession, namespace: str, location: str, drop: list[str]
) -> Folder:
    if not namespace.isidentifier():
        raise ValueError(f"{namespace!r} is not a valid name for a namespace.")
    folder = Folder(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(folder.location)}"
    )
    existing = [
        name for name in drop if spark.catalog.tableExists(f"`{namespace}`.{name}")
    ]
    for name in existing:
        if spark.catalog.getTable(f"`{namespace}`.{name}").tableType != "EXTERNAL":
            raise ValueError(
                f"{namespace}.{name} isn't external; dropping it would delete data."
            )
    for name in existing:
        spark.sql(f"DROP TABLE `{namespace}`.{name}")
    return folder


def _column_definition(column: Field) -> str:
    data_type = f"varchar({column.length})" if column.type == TEXT else column.type
    definition = f"{column.name} {data_type}"
    if column.default is NOW:
        return f"{definition} DEFAULT convert_timezone('UTC', localtimestamp())"
    return (
        definition
        if column.default is None
        else f"{definition} DEFAULT {column.default!r}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
