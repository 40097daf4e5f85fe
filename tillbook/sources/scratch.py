"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local
from tillbook.sources.files import Folder

# The cleanup callback for each materialized table, and the tables owned by each open scope.
_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_SCOPES: ContextVar[tuple[set[DataFrame], ...]] = ContextVar(
    "scratch scopes", default=()
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused location under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = _run_folder(spark, _shared_root(spark))
    return folder / folder.reserve(prefix)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, using `spark` if given, to truncate lineage.

    Uses Parquet rather than `checkpoint()` so that downstream steps can prune columns and the
    planner has accurate size statistics. The table is deleted when it is released, its
    `scratch_scope` closes or the application exits.
    """
    spark = spark or df.sparkSession
    folder = _run_folder(spark, _shared_root(spark))
    name = folder.reserve("table")
    try:
        df.write.parquet(folder / name)
    except Exception:
        folder.discard(name)
        raise
    table = spark.read.schema(df.schema).parquet(folder / name)
    _CLEANUP_CALLBACKS[table] = partial(folder.discard, name)
    for scope in _SCOPES.get()[-1:]:
        scope.add(table)
    return table


def materialize_once(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is already materialized."""
    return df if df in _CLEANUP_CALLBACKS else materialize(df)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the tables materialized in the block unless they were retained."""
    tables: set[DataFrame] = set()
    token = _SCOPES.set((*_SCOPES.get(), tables))
    try:
        yield
    finally:
        _SCOPES.reset(token)
        release(*tables)


def retain(table: DataFrame) -> DataFrame:
    """Exempt a table from the current scope's cleanup, moving it to the enclosing scope, if any."""
    *outer_scopes, current_scope = _SCOPES.get()
    current_scope.discard(table)
    for scope in outer_scopes[-1:]:
        scope.add(table)
    return table


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


@cache
def _run_folder(spark: SparkSession, root: str) -> Folder:
    root_folder = Folder(spark, root)
    name = root_folder.reserve("tillbook")
    root_folder.discard_on_exit(name)
    return Folder(spark, root_folder / name)
