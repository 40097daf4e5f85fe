"""Row numbers, running totals and lag over groups that are too large for one task.

A Spark window processes each group in a single task. These operators instead range-partition
the rows into equally sized slices, compute within each slice, and carry state across slice
boundaries. At most one group spans each boundary, so at most one row is carried into each
slice, regardless of data size.

Group columns must be non-null, and the sort key must be unique within a group.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, lookup_join, materialize_for_stats
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize

SLICE_COLUMN = "_slice"
# Number of slices for small inputs. Larger inputs get one slice per shuffle partition.
SMALL_SLICES = 8

SortOrder = Sequence[Column | str]


def assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition ID that is non-decreasing in the sort order.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned_df = _repartition_by_range(df, order)
    return materialize(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition for windowing; hashing would co-locate some slices."""
    return sliced_df.repartitionById(
        max(len(sliced_df.inputFiles()), SMALL_SLICES), SLICE_COLUMN
    )


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at `start`."""
    indexed_df = _with_monotonic_id(df, order)
    slice_id = "int(shiftright(_id, 33))"
    row_index = f"(_id & {2**33 - 1})"
    slice_sizes = dict(indexed_df.groupBy(F.expr(slice_id)).count().collect())
    offsets = accumulate(
        (slice_sizes.get(n, 0) for n in range(max(slice_sizes, default=0))),
        initial=start,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{slice_id}]"
    return indexed_df.withColumn(
        output_col, F.expr(f"{offset_expr} + {row_index}")
    ).drop("_id")


def with_group_row_number(
    df: DataFrame, group: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, in the given order.

    Rows are indexed within each slice as it is materialized, then shifted by an offset per slice
    and group. They are shuffled only once, provided the offsets are small enough to broadcast.
    """
    indexed_df = _with_monotonic_id(df, [*group, *order]).selectExpr(
        "*", f"shiftright(_id, 33) AS {SLICE_COLUMN}"
    )
    partition_cols = [SLICE_COLUMN, *group]
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group).orderBy(SLICE_COLUMN)
    )
    offsets_df = (
        indexed_df.groupBy(*partition_cols)
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_id) AS _last"))
        .select(*partition_cols, (running_count - 1 - F.col("_last")).alias("_offset"))
    )
    joined_df = lookup_join(
        indexed_df, materialize_for_stats(offsets_df), partition_cols
    )
    return joined_df.selectExpr(*df.columns, f"_id + _offset AS {output_col}")


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: SortOrder, totals: Mapping[str, str]
) -> DataFrame:
    """Add a running sum, including the current row, for each named SQL expression in `totals`."""
    sliced_df = assign_range_slices(df, [*group, *order])
    partition_cols = [SLICE_COLUMN, *group]
    prior_slices_window = (
        Window.partitionBy(*group)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = {
        f"_carried_{name}": F.expr(f"sum({expr})") for name, expr in totals.items()
    }
    offsets_df = (
        sliced_df.groupBy(*partition_cols)
        .agg(*[sum_expr.alias(name) for name, sum_expr in sum_exprs.items()])
        .withColumns(
            {name: F.sum(name).over(prior_slices_window) for name in sum_exprs}
        )
        .dropna(how="all", subset=list(sum_exprs))
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: sum_expr.over(running_window) + F.expr(f"coalesce({offset_col}, 0)")
        for name, (offset_col, sum_expr) in zip(totals, sum_exprs.items())
    }
    joined_df = repartition_by_slice(sliced_df).join(
        F.broadcast(offsets_df), partition_cols, "left"
    )
    return joined_df.withColumns(running_totals).selectExpr(*df.columns, *totals)


def with_previous_row(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    output_col: str = "previous",
) -> DataFrame:
    """Add a struct of the previous row's `order` columns, or null for each group's first row."""
    sliced_df = assign_range_slices(df, [*group, *order])
    partition_cols = [SLICE_COLUMN, *group]
    sort_key = f"struct({', '.join(order)})"
    # Range boundaries come from actual rows, so only the last slice can be empty.
    boundary_rows = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(
            F.expr(f"max(struct({', '.join([*group, sort_key])} AS _carried)) AS last")
        )
        .selectExpr(f"{SLICE_COLUMN} + 1 AS {SLICE_COLUMN}", "last.*")
    )
    lag_in_slice = F.expr(f"lag({sort_key})").over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    joined_df = repartition_by_slice(sliced_df).join(
        F.broadcast(boundary_rows), partition_cols, "left"
    )
    return joined_df.withColumn(
        output_col, F.coalesce(lag_in_slice, "_carried")
    ).selectExpr(*df.columns, output_col)


def _with_monotonic_id(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add `_id`, with the slice ID in the upper bits and the in-slice index in the lower 33."""
    sorted_df = _repartition_by_range(df, order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )


def _repartition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    num_slices = (
        SMALL_SLICES if fits_broadcast(df) else get_shuffle_partitions(df.sparkSession)
    )
    return df.repartitionByRange(num_slices, *order)
