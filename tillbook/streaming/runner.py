"""Read message streams and apply them to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.schema import INCOMING_TABLES
from tillbook.session import is_local
from tillbook.sources.inline import inline_values
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Snapshot, Transaction, Warehouse

# Cap the micro-batch size so that a restart during a backlog loses little work.
BYTES_PER_BATCH = 64 * 2**30

# There is no watermark, so state is never evicted and must be stored on disk, not on the heap.
# These are defaults; explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


def read_messages(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream with its declared schema.

    `options` are passed to the file source, for example `maxFilesPerTrigger`.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = spark.readStream.schema(INCOMING_TABLES[name].ddl).options(**options)
    # Use a glob pattern so that the path can be either a single file or a landing directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in its first micro-batch and drop duplicates, however late they are.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if it has been seen at only one batch timestamp.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_seen) = max(_seen) AS _new"))
        .filter("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or changed rows and a function that applies each batch to the warehouse.

    The batch ID is committed atomically with the tables, so a batch replayed after a restart is
    detected and skipped. The stream's checkpoint is also stored in the warehouse.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], None]

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _use_state_settings(warehouse.spark):
            return (
                self.rows.writeStream.outputMode("update")
                .foreachBatch(partial(self._commit, warehouse))
                .option(
                    "checkpointLocation", warehouse.folder / f"_streams/{self.name}"
                )
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, warehouse: Warehouse) -> Snapshot:
        """Process all available input and return the resulting snapshot."""
        self.start(warehouse).awaitTermination()
        with warehouse.transaction() as txn:
            if self.name not in txn.progress:
                # No input has arrived yet, so apply an empty batch to create the job's tables.
                self.apply(
                    txn, inline_values(warehouse.spark, [], self.rows.schema.toDDL())
                )
                txn.progress[self.name] = -1
        return txn

    def _commit(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn:
            # Materializing runs the stateful operators once, which replayed batches also require.
            materialized_df = materialize(batch_df, warehouse.spark)
            if batch_id > txn.progress.get(self.name, -1):
                self.apply(txn, materialized_df)
                txn.progress[self.name] = batch_id


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config on start."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens a state store; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
