"""Primary key generation and uniform foreign key sampling for synthetic rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_row_number

ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 10_000


def key_range(spark: SparkSession, key: str, count: int, first: int = 1) -> DataFrame:
    """Generate `count` sequential keys starting at `first`, in partitions of bounded size."""
    if count < 0:
        raise ValueError(f"Cannot make {count} rows.")
    parallelism = min(spark.sparkContext.defaultParallelism, count // MIN_ROWS_PER_TASK)
    num_partitions = max(1, parallelism, math.ceil(count / ROWS_PER_TASK))
    return spark.range(first, first + count, numPartitions=num_partitions).toDF(key)


class ParentKeys:
    """A parent table's unique keys, indexed by position from 0 to `count` - 1."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        key_stats = rows.selectExpr("count(*)", f"min({key})", f"max({key})")
        self.count, min_key, max_key = key_stats.first()
        self._lowest = min_key or 0
        has_gaps = self.count and max_key - min_key >= self.count
        self._index = (
            with_row_number(rows.select(key), [key], "_position", 0)
            if has_gaps
            else None
        )

    def at(self, child_df: DataFrame, position: Column) -> DataFrame:
        """Add the parent key at `position` to each child row, or null if the position is null.

        A join is only needed when the key sequence has gaps.
        """
        if self._index is None:
            return child_df.withColumn(self.key, position.cast("bigint") + self._lowest)
        indexed_df = child_df.withColumn("_position", position)
        return lookup_join(indexed_df, self._index, "_position", "left").drop(
            "_position"
        )
