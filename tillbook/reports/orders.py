"""Order-level reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.counts import clamp_count
from tillbook.functions.money import CHARGED_AMOUNT_SQL, money_sum
from tillbook.functions.times import timestamp_ntz_literal, microseconds_between
from tillbook.operators.joins import lookup_join, materialize_for_stats
from tillbook.operators.messages import filter_valid_updates
from tillbook.operators.ordering import (
    SLICE_COLUMN,
    repartition_by_slice,
    assign_range_slices,
    with_previous_row,
)
from tillbook.sources.scratch import materialize

# A segment is the subset of an order's updates that falls within one range slice.
_SEGMENT_KEY = [SLICE_COLUMN, "order_id"]


def order_sizes(
    orders: DataFrame, order_items: DataFrame, largest: int = 10
) -> DataFrame:
    """Return order count and charged revenue by line count. The top bucket is `largest` or more."""
    order_totals = order_items.groupBy("order_id").agg(
        F.expr("count(*) AS size"), money_sum(CHARGED_AMOUNT_SQL).alias("charged")
    )
    size_bucket = clamp_count(F.expr("coalesce(size, 0)"), high=largest)
    return (
        orders.join(order_totals, "order_id", "left")
        .groupBy(size_bucket.alias("lines"))
        .agg(F.expr("count(*) AS total_orders"), money_sum("charged").alias("revenue"))
    )


def double_submitted_orders(
    orders: DataFrame,
    order_items: DataFrame,
    within: timedelta = timedelta(seconds=120),
) -> DataFrame:
    """Find orders placed shortly after another with the same customer, store and basket.

    Baskets are compared exactly, as sorted arrays with one entry per distinct menu item.
    They are built only for the few candidate orders that are close in time to another.
    """
    candidates = materialize(
        _find_duplicate_candidates(
            orders.filter("customer_id IS NOT NULL").drop("status"), within
        )
    )
    baskets = (
        lookup_join(
            order_items, candidates.selectExpr("order_id"), "order_id", "left_semi"
        )
        .groupBy("order_id", "item_id")
        .agg(F.expr("sum(quantity) AS units"))
        .groupBy("order_id")
        .agg(F.expr("sort_array(collect_list(struct(item_id, units))) AS basket"))
    )
    orders_with_previous = with_previous_row(
        candidates.join(baskets, "order_id"),
        group=["customer_id", "store_id", "basket"],
        order=["order_timestamp", "order_id"],
    )
    gap = microseconds_between(
        F.col("previous.order_timestamp"), F.col("order_timestamp")
    )
    return (
        orders_with_previous.withColumn("gap_microseconds", gap)
        .filter(f"gap_microseconds <= {within // timedelta(microseconds=1)}")
        .selectExpr(
            "order_id",
            "previous.order_id AS previous_order_id",
            "gap_microseconds",
            "total_amount",
        )
    )


def _find_duplicate_candidates(orders: DataFrame, within: timedelta) -> DataFrame:
    """Return orders that share a customer and store within the same or adjacent time buckets."""
    epoch_micros = microseconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), F.col("order_timestamp")
    )
    bucketed = (
        orders.withColumn("slot", epoch_micros)
        .withColumn(
            "slot", F.expr(f"slot DIV {within // timedelta(microseconds=1) + 1}")
        )
        .selectExpr(*orders.columns, "explode(array(slot, slot + 1)) AS border")
    )
    join_keys = ["customer_id", "store_id", "border"]
    duplicate_keys = (
        bucketed.groupBy(*join_keys).count().filter("count > 1").drop("count")
    )
    return (
        lookup_join(
            bucketed, materialize_for_stats(duplicate_keys), join_keys, "left_semi"
        )
        .drop("border")
        .distinct()
    )


def order_status_history(order_updates: DataFrame) -> DataFrame:
    """Return the periods each order spent in each status. Updates may arrive out of order.

    Updates may be heavily skewed toward one order, so runs of equal status are computed within
    sorted range slices, and runs that span a slice boundary are merged afterwards.
    """
    updates = (
        filter_valid_updates(order_updates)
        .filter("status IS NOT NULL")
        .selectExpr("order_id", "changed_at", "message_id", "status")
        .distinct()
    )
    sliced_updates = assign_range_slices(
        updates, ["order_id", "changed_at", "message_id"]
    )
    # Only the first and last order of a slice can span a slice boundary.
    slice_bounds = sliced_updates.groupBy(SLICE_COLUMN).agg(
        F.expr("array(min(order_id), max(order_id)) AS ids")
    )
    boundary_orders = F.broadcast(slice_bounds.selectExpr("explode(ids) AS order_id"))
    boundary_offsets = _compute_boundary_offsets(
        _find_status_runs(sliced_updates.join(boundary_orders, "order_id", "left_semi"))
    )
    run_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("run")
    return (
        _find_status_runs(sliced_updates)
        .withColumn("next", F.lead("valid_from").over(run_window))
        .join(F.broadcast(boundary_offsets), _SEGMENT_KEY, "left")
        .groupBy(
            "order_id",
            F.expr("int(run + coalesce(shift, 0)) AS period_number"),
            "status",
        )
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr(f"max_by(coalesce(next, next_piece), {SLICE_COLUMN}) AS valid_to"),
            F.expr("sum(messages) AS messages"),
        )
    )


def _find_status_runs(sliced_updates: DataFrame) -> DataFrame:
    """Group consecutive updates with the same status into runs, numbered from 1 per segment."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(
        "changed_at", "message_id"
    )
    return (
        repartition_by_slice(sliced_updates)
        .withColumn("before", F.lag("status").over(segment_window))
        .withColumn(
            "run",
            F.expr("count_if(status IS DISTINCT FROM before)").over(segment_window),
        )
        .groupBy(*_SEGMENT_KEY, "run", "status")
        .agg(F.expr("min(changed_at) AS valid_from"), F.expr("count(*) AS messages"))
    )


def _compute_boundary_offsets(runs: DataFrame) -> DataFrame:
    """Return the run-to-period offset (`shift`) and next segment's start time (`next_piece`) for
    each segment of an order that spans slices. There are at most two such segments per slice.
    """
    order_window = Window.partitionBy("order_id").orderBy(SLICE_COLUMN)
    return (
        runs.groupBy(*_SEGMENT_KEY)
        .agg(
            F.expr("max(run) AS runs"),
            F.expr("min(valid_from) AS begins"),
            F.expr("min_by(status, run) AS first_status"),
            F.expr("max_by(status, run) AS last_status"),
        )
        .withColumns(
            {
                "before": F.lag("last_status").over(order_window),
                "next_piece": F.lead("begins").over(order_window),
            }
        )
        .filter("before IS NOT NULL OR next_piece IS NOT NULL")
        .withColumn(
            "periods",
            F.expr("sum(runs - int(before <=> first_status))").over(order_window),
        )
        .selectExpr(SLICE_COLUMN, "order_id", "periods - runs AS shift", "next_piece")
    )
