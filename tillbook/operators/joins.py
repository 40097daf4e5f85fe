"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize

# Size of one key column value in a broadcast hash table, excluding string contents.
BYTES_PER_KEY = 32
# To find gaps, a batch's keys are bucketed into ranges of this many bits. The lowest
# MOST_STRETCHES ranges are examined, and the MAX_GAPS widest gaps are pushed down to the scan.
KEY_RANGE_BITS = 16
MOST_STRETCHES = 10_000
MAX_GAPS = 32
# Sample fraction for hot key detection, and the minimum count a hot key needs in the sample.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_HITS = 20
# Salt buckets hash to arbitrary partitions, so they must be small for the load to balance.
SALTS_PER_PARTITION = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def materialize_for_stats(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for accurate size statistics, unless it can already be broadcast.

    If the size was overestimated, a join can then broadcast it instead of shuffling the large side.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def prune_by_key_ranges(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter `table` to the integer key range of `rows`, excluding wide gaps between keys.

    Unlike a join, these predicates are pushed down to the scan, which skips Parquet row groups
    outside the ranges. A batch of recent keys with a few late arrivals therefore reads little
    historical data. Small tables and tables with non-integer keys are returned unfiltered.
    """
    key_types = [df.schema[column].dataType for df in (table, rows)]
    if fits_broadcast(table) or not all(
        isinstance(dtype, IntegralType) for dtype in key_types
    ):
        return table
    key = F.col(column)
    bounds = (
        rows.select(key, F.shiftright(key, KEY_RANGE_BITS).alias("_stretch"))
        .dropna()
        .rollup("_stretch")
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .orderBy(F.asc_nulls_first("_stretch"))
        .take(MOST_STRETCHES + 1)
    )
    if not bounds:
        return table.limit(0)
    full_range, *key_ranges = bounds
    gaps = nlargest(
        MAX_GAPS, pairwise(key_ranges), key=lambda gap: gap[1].low - gap[0].high
    )
    gap_filters = [(key <= lower.high) | (key >= upper.low) for lower, upper in gaps]
    return reduce(
        DataFrame.where,
        gap_filters,
        table.filter(key.between(full_range.low, full_range.high)),
    )


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large `table` to the keys in `rows` with a broadcast semi join, if possible.

    This avoids shuffling a large table to compare it with a small batch. `table` is returned
    unfiltered if it is small or the keys are too large to broadcast. File sizes are only a first
    check, as repeated keys compress heavily; the distinct keys are measured before broadcasting.
    """
    keys_df = rows.selectExpr(*key)
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    distinct_keys = keys_df.dropna().distinct()
    string_sizes = [
        f"octet_length({name})"
        for name, dtype in distinct_keys.dtypes
        if dtype == "string"
    ]
    size_expr = " + ".join([f"{BYTES_PER_KEY * len(key)}L", *string_sizes])
    if distinct_keys.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[
        0
    ] > _get_broadcast_threshold(rows):
        return table
    return prune_by_key_ranges(table, keys_df, key[0]).join(
        F.broadcast(distinct_keys), list(key), "left_semi"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` with one or a few rows per key, without triggering a job.

    `how` is inner, left, left_semi or left_anti. The table is broadcast if it is small enough.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed partitions,
    including those of null keys, by their actual size. AQE won't split a join that shares its
    shuffle with an aggregate or another join, so a derived join key forces a separate shuffle.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    # Cast so that equal keys hash identically even if their types differ in width across sides.
    cast_keys = [
        f"try_cast({name} AS {dtype})" for name, dtype in rows.selectExpr(*key).dtypes
    ]
    route_expr = f"hash({', '.join(cast_keys)}) & 1 AS _route"
    joined_df = rows.selectExpr("*", route_expr).join(
        table.selectExpr("*", route_expr), [*key, "_route"], how
    )
    return joined_df.drop("_route")


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def build_salt_count_expr(rows: DataFrame, key: Sequence[str]) -> str | None:
    """Build a SQL expression for each key's salt bucket count, or return None if no key is hot.

    A key is hot if it would fill over half a shuffle partition, so there are fewer than two hot
    keys per partition. The salt count scales with key frequency, which limits replication of
    lookup rows. Frequencies are sampled; a poor estimate affects performance but not correctness.
    """
    # Cast so that the expression also works on tables whose key types differ in width.
    cast_keys = [
        f"try_cast({name} AS {dtype})" for name, dtype in rows.selectExpr(*key).dtypes
    ]
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    top_counts = (
        rows.selectExpr(f"{key_hash} AS hash")
        .sample(HOT_KEY_SAMPLE, seed=0)
        .rollup("hash")
        .agg(F.expr("count(*) AS hits"))
        .filter(f"hits >= {HOT_KEY_MIN_HITS}")
        .orderBy(F.desc("hits"))
        .take(2 * num_partitions + 1)
    )
    counts_by_hash = dict(top_counts)
    sample_size = counts_by_hash.pop(None, 0)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in counts_by_hash.items():
        partition_load = num_partitions * count / sample_size
        if partition_load > 0.5:
            hashes_by_salt_count[
                SALTS_PER_PARTITION << math.ceil(math.log2(partition_load))
            ].append(f"{hash_value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else None
