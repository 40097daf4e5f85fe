"""A directory of plain Parquet tables with atomic multi-table commits.

Parquet has no transactions, so data files are immutable. A job writes new files and then
publishes a small, versioned commit file that lists the current parts of every table::

    <root>/store_orders/rows-<id>/*.parquet
    <root>/_commits/0000000007.json

Readers use the latest commit, so they never see partial writes from a failed job, and reading a
table is a plain scan. Updates, merges and deletes are all copy-on-write: only the files that
contain the batch's keys are rewritten, range-partitioned by the table's key.

A warehouse supports one writer at a time. A conflict is detected when the next commit version
already exists, but this is not a lock: the check and the write are only atomic on HDFS.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.joins import (
    estimate_size_bytes,
    lookup_join,
    prune_by_key_ranges,
    union_all,
)
from tillbook.operators.updates import merge, update_from
from tillbook.session import run_concurrently
from tillbook.sources.files import Folder
from tillbook.sources.scratch import materialize_once, scratch_scope

# Limits how many rows are rewritten when a single key changes.
ROWS_PER_FILE = 2_000_000
# Compact a new batch with the table's last part when both are smaller than this.
SMALL_PART_BYTES = 16 * 1024


class MissingTable(KeyError):
    """Raised when a required table hasn't been loaded or built yet."""


class FilledTarget(FileExistsError):
    """Raised when a full load would overwrite existing tables."""


class SecondWriter(FileExistsError):
    """Raised when another job or stream committed to the warehouse during this transaction."""


@dataclass(frozen=True)
class TableFiles:
    """A table's file manifest. Each part is a file, or a directory whose files are all active."""

    schema: str
    parts: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time mapping of table names to DataFrames."""

    def __init__(
        self, spark: SparkSession, folder: Folder, files: Mapping[str, TableFiles]
    ):
        self.spark = spark
        self.folder = folder
        self.files = dict(files)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTable(f"There is no table {name} in {self.folder.location}.")
        files = self.files[name]
        df = self._scan(files.parts, files.schema)
        # Restore the column order, since Spark moves partition columns to the end.
        return df.to(StructType.fromDDL(files.schema)) if files.partition_by else df

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def present(self) -> list[str]:
        """List the tables whose files exist. A plain directory may contain only some tables."""
        first_parts = {name: files.parts[0] for name, files in self.files.items()}
        return [
            name
            for name, part in first_parts.items()
            if ":" in part or self.folder.exists(part)
        ]

    def locate(self, parts: Sequence[str]) -> list[str]:
        """Resolve parts to full paths. A warehouse's own parts are relative, so it can be moved."""
        return [part if ":" in part else self.folder / part for part in parts]

    def _scan(self, parts: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self.locate(parts))

    def _part(self, uri: str) -> str:
        """Normalize a file URI reported by Spark to the path format used in commits."""
        path = re.sub(r"^(\w+):///", r"\1:/", unquote(uri))
        return path.removeprefix(f"{self.folder.location}/")


class Transaction(Snapshot):
    """A set of uncommitted changes. Reads within the transaction see its own writes.

    Each change is written eagerly and returns the written rows, so that downstream steps can
    reuse them without recomputation. `progress` is committed atomically with the tables; streams
    use it to record their last batch ID.
    """

    def __init__(self, before: Snapshot, progress: Mapping[str, int]):
        super().__init__(before.spark, before.folder, before.files)
        self.progress = dict(progress)
        self.written: list[str] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        remarks: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table. The `remarks` columns are returned but excluded from its schema."""
        part = self._write(name, df, partition_by)
        self.files[name] = TableFiles(
            _schema_ddl(df.drop(*remarks)), [part], list(partition_by)
        )
        return self._scan([part], _schema_ddl(df)) if remarks else self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if needed. Existing rows are unchanged."""
        if name not in self:
            return self.replace(name, df)
        files = self.files[name]
        if files.partition_by:
            raise ValueError(f"Table {name} is partitioned, and can't be appended to.")
        schema = StructType.fromDDL(files.schema)
        return self._continue(
            name, files.parts, df.selectExpr(*schema.names).to(schema)
        )

    def rewrite(
        self,
        name: str,
        match_dfs: Sequence[DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
    ) -> None:
        """Rewrite the files affected by a batch, applying `transform` to their rows.

        A file is affected if it has a row matching one of `match_dfs` on all of that DataFrame's
        columns. New files are range-partitioned by `key` to colocate adjacent keys. Their row count
        is capped at that of the largest batch or replaced file; otherwise a hot key range would
        become more expensive to rewrite with every batch.
        """
        table, files = self[name], self.files[name]
        affected_files = {
            self._part(uri)
            for (uri,) in _find_matching_files(table, match_dfs).collect()
        }
        if files.partition_by:
            if affected_files:
                self.replace(
                    name, transform(table).select(table.columns), files.partition_by
                )
            return
        retained_parts = files.parts
        if affected_files:
            # Expand directory parts into individual files, keeping the last part at the end.
            all_files = sorted(map(self._part, table.inputFiles()))
            all_files.sort(key=lambda path: path.startswith(files.parts[-1]))
            retained_parts = [path for path in all_files if path not in affected_files]
            if len(retained_parts) + len(affected_files) != len(all_files):
                raise RuntimeError(
                    f"Spark reports the files of {name} under differing names."
                )
        affected_df = self._scan(sorted(affected_files), files.schema)
        max_rows = _max_row_count(affected_df, match_dfs) if affected_files else None
        self._continue(
            name,
            retained_parts,
            _repartition_and_sort(transform(affected_df).select(table.columns), key),
            max_rows,
        )

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], keep: Column | str = "true"
    ) -> DataFrame:
        """Upsert rows by key. Rows that fail the `keep` condition are treated as deletes.

        `df` must be unique by key. The table is created if it doesn't exist.
        """
        df = materialize_once(df)
        if name in self:
            self.rewrite(
                name,
                [df.select(*key)],
                lambda target_df: merge(target_df, df, key, keep),
                key,
            )
        else:
            self.replace(name, _repartition_and_sort(df.filter(keep), key))
        return df

    def update(self, name: str, updates_df: DataFrame, key: Sequence[str]) -> None:
        """Update rows matching `updates_df` by key. Nulls leave the existing values unchanged."""
        transform = partial(update_from, source=updates_df, key=key, null_keeps=True)
        self.rewrite(name, [updates_df.select(*key)], transform, key)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return self._for_all(self.replace, tables)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return self._for_all(self.append, tables)

    def together(self, *operations: Callable) -> list:
        """Run operations on different tables concurrently."""
        return run_concurrently(self.spark, *operations)

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Its files are retained for readers of earlier commits."""
        self.files.pop(name, None)

    def start_afresh(self, overwrite: bool) -> None:
        """Require an empty warehouse, or drop all its tables if `overwrite` is set."""
        if self.files and not overwrite:
            raise FilledTarget(
                f"{self.folder.location} holds tables; ask to overwrite them."
            )
        if self.progress:
            raise ValueError(
                "Streams keep state in this warehouse; load into a new one instead."
            )
        self.files.clear()

    def pin(self, name: str, clone_name: str) -> None:
        """Shallow-clone the current state of a table as `clone_name`, without copying data."""
        self.files[clone_name] = self.files[name]

    def borrow(self, source: Snapshot, name: str) -> None:
        """Shallow-clone a table from `source`, referencing its files instead of copying them."""
        files = source.files[name]
        self.files[name] = replace(files, parts=source.locate(files.parts))

    def _continue(
        self,
        name: str,
        retained_parts: list[str],
        df: DataFrame,
        file_rows: int | None = None,
    ) -> DataFrame:
        """Set the table to `retained_parts` plus `df`, compacting to avoid many small files."""
        schema = self.files[name].schema
        parts = [*retained_parts, self._write(name, df, file_rows=file_rows)]
        written_df = self._scan(parts[-1:], schema)
        if retained_parts and estimate_size_bytes(written_df) < SMALL_PART_BYTES:
            if written_df.isEmpty():
                parts = retained_parts
            elif (
                estimate_size_bytes(self._scan(retained_parts[-1:], schema))
                < SMALL_PART_BYTES
            ):
                parts[-2:] = [
                    self._write(name, self._scan(parts[-2:], schema).coalesce(1))
                ]
        self.files[name] = TableFiles(schema, parts)
        return written_df

    def _for_all(
        self, operation: Callable, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        written_dfs = self.together(
            *[partial(operation, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_rows: int | None = None,
    ) -> str:
        part = self.folder.reserve(f"{name}/rows")
        self.written.append(part)
        file_rows = min(file_rows or ROWS_PER_FILE, ROWS_PER_FILE)
        writer = df.write.option("maxRecordsPerFile", file_rows)
        writer.parquet(self.folder / part, partitionBy=list(partition_by) or None)
        return part


class Warehouse:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def version(self) -> int:
        """Return the latest commit version, or 0. Uses binary search, as streams commit often."""
        low, high = 0, 1
        while self.folder.exists(_commit_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.exists(_commit_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self) -> Snapshot:
        return self._read(self.version())[0]

    def unused_parts(self) -> list[str]:
        """List unreferenced paths from old commits and failed jobs. They may contain deleted rows.

        They are safe to delete once no job is writing and no reader holds an older snapshot.
        """
        snapshot = self.snapshot()
        active_paths = set(
            snapshot.locate(
                [part for files in snapshot.files.values() for part in files.parts]
            )
        )
        active_parent_dirs = {path.rpartition("/")[0] for path in active_paths}
        unused_paths = []
        for folder in set(self.folder.matching("*/rows-*")) - active_paths:
            if folder in active_parent_dirs:
                unused_paths += (
                    set(Folder(self.spark, folder).matching("*.parquet")) - active_paths
                )
            else:
                unused_paths.append(folder)
        return sorted(unused_paths)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes on exit. If it raises, roll back by deleting its new files.

        The block runs in a `scratch_scope`, so intermediate tables are cleaned up as well.
        """
        version = self.version()
        base_snapshot, progress = self._read(version)
        txn = Transaction(base_snapshot, progress)
        try:
            with scratch_scope():
                yield txn
        except Exception:
            for part in txn.written:
                self.folder.discard(part)
            raise
        for part in txn.written:
            self.folder.keep(part)
        if txn.files != base_snapshot.files or txn.progress != progress:
            tables = {name: asdict(files) for name, files in txn.files.items()}
            commit = json.dumps({"tables": tables, "progress": txn.progress}, indent=1)
            try:
                self.folder.publish_text(_commit_path(version + 1), commit)
            except FileExistsError as exc:
                raise SecondWriter(
                    f"Another job has changed {self.folder.location} meanwhile, so this one"
                    " changed nothing. Run it again, and give each running stream a warehouse."
                ) from exc

    def _read(self, version: int) -> tuple[Snapshot, dict[str, int]]:
        if not version:
            return Snapshot(self.spark, self.folder, {}), {}
        commit = json.loads(self.folder.read_text(_commit_path(version)))
        files = {name: TableFiles(**entry) for name, entry in commit["tables"].items()}
        return Snapshot(self.spark, self.folder, files), commit["progress"]


def _find_matching_files(table: DataFrame, match_dfs: Sequence[DataFrame]) -> DataFrame:
    results = []
    for match_df in match_dfs:
        keys_df = table.select(*match_df.columns, "_metadata.file_path")
        keys_df = prune_by_key_ranges(keys_df, match_df, match_df.columns[0])
        results.append(
            lookup_join(
                keys_df, match_df.dropna().distinct(), match_df.columns, "left_semi"
            )
        )
    return union_all(results).select("file_path").distinct()


def _max_row_count(scan_df: DataFrame, batches: Sequence[DataFrame]) -> int:
    """Return the maximum row count across the scanned files and the batches."""
    labelled_dfs = [
        df.selectExpr(f"'{i}' AS file_path") for i, df in enumerate(batches)
    ]
    counts_df = (
        union_all([scan_df.select("_metadata.file_path"), *labelled_dfs])
        .groupBy("file_path")
        .count()
    )
    return counts_df.selectExpr("max(count)").first()[0]


def _repartition_and_sort(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
