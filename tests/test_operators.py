"""Skew-resistant operators return the same results as their naive, single-task equivalents."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.plain import reference_connected_components
from tests.support import make_df, count_operator_output_rows, settings, collect_sorted
from tillbook.operators import baskets, joins, ordering
from tillbook.operators.components import connected_components
from tillbook.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    prune_by_key_ranges,
    build_salt_count_expr,
)
from tillbook.operators.updates import add_to_totals, merge, update_from
from tillbook.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 1000 END AS key"
    return spark.range(24_000, numPartitions=8).selectExpr(
        "id", key_expr, "id % 7 - 3 AS amount"
    )


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_regular_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("int(id) AS key", "id * 10 AS value")
    assert collect_sorted(lookup_join(skewed, lookup_df, "key", how)) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    counts_df = spark.range(2000).groupBy(F.expr("id % 1000 AS key")).count()
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, small_partition_conf):
        assert largest_partition_fraction(skewed.join(counts_df, "key", "left")) > 1 / 3
        assert (
            largest_partition_fraction(lookup_join(skewed, counts_df, "key", "left"))
            < 1 / 5
        )


def test_uniform_keys_are_not_salted(as_if_large, skewed):
    assert build_salt_count_expr(skewed, ["id"]) is None
    assert build_salt_count_expr(skewed.limit(0), ["key"]) is None


def test_only_small_tables_are_broadcast_or_used_to_prefilter(spark):
    small_df = spark.range(10)
    target_df = spark.range(10**7)
    large_df = spark.range(10**12)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert prefilter_by_keys(target_df, small_df, ["id"]).count() == 10
    assert prefilter_by_keys(target_df, large_df, ["id"]) is target_df


def test_prefilter_deduplicates_keys_before_broadcast(spark):
    duplicates_df = materialize(
        spark.range(5_000_000).selectExpr("IF(id % 2 = 0, 7L, NULL) AS id")
    )
    assert fits_broadcast(duplicates_df)
    filtered_df = prefilter_by_keys(spark.range(10**7), duplicates_df, ["id"])
    assert collect_sorted(filtered_df) == [(7,)]
    assert count_operator_output_rows(filtered_df, "BroadcastExchange") == 1


def test_keys_too_large_when_uncompressed_are_not_broadcast(spark):
    long_key_expr = "concat(repeat('x', 1000), id) AS id"
    target_df = spark.range(10**7).selectExpr(long_key_expr)
    batch_df = spark.range(20_000).selectExpr(long_key_expr)
    assert fits_broadcast(compressed_df := materialize(batch_df))
    assert prefilter_by_keys(target_df, compressed_df, ["id"]) is target_df


def test_range_pruning_skips_files_between_late_and_recent_keys(spark, as_if_large):
    target_df = materialize(spark.range(0, 10**7, 1000, numPartitions=10))
    batch_df = make_df(
        spark, [(key,) for key in (1000, 9_998_000, 9_999_000, 2**62, None)], "id long"
    )
    pruned_df = prune_by_key_ranges(target_df, batch_df, "id")
    assert collect_sorted(pruned_df) == [(1000,), (9_998_000,), (9_999_000,)]
    assert count_operator_output_rows(pruned_df, "Scan parquet") == 2000
    assert prune_by_key_ranges(target_df, batch_df.filter("id IS NULL"), "id").isEmpty()


@pytest.mark.parametrize("stretches", [0, 5, 1000])
def test_range_pruning_keeps_all_matching_keys(
    spark, as_if_large, monkeypatch, stretches
):
    monkeypatch.setattr(joins, "MOST_STRETCHES", stretches)
    rng = random.Random(2)
    keys = [-(2**63), 2**63 - 1, -1, 0, *rng.sample(range(-(10**7), 10**7), 400)]
    target_df, batch_df = (
        make_df(spark, list(zip(ids)), "id long") for ids in (keys, keys[:100])
    )
    assert set(collect_sorted(prune_by_key_ranges(target_df, batch_df, "id"))) >= set(
        collect_sorted(batch_df)
    )


def test_row_numbers_are_consecutive_in_sort_order(spark, as_if_large):
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**15), 10**15), 3000)]
    df = make_df(spark, [(key,) for key in keys], "key bigint").repartition(5)
    numbered_df = ordering.with_row_number(df, ["key"], "number", start=2**40)
    assert collect_sorted(numbered_df) == [
        (key, n) for n, key in enumerate(sorted(keys), 2**40)
    ]
    assert ordering.with_row_number(df.limit(0), ["key"], "number").isEmpty()


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_aggregates(as_if_large, skewed, group):
    df = skewed.dropna()
    over = f"OVER ({'PARTITION BY key' if group else ''} ORDER BY id DESC)"
    actual_df = ordering.with_running_totals(
        df, group, [F.desc("id")], {"sum": "amount", "n": "1"}
    )
    assert collect_sorted(actual_df) == collect_sorted(
        df.selectExpr("*", f"sum(amount) {over}", f"count(*) {over}")
    )


def test_group_row_number_matches_window_row_number(as_if_large, skewed):
    df = skewed.dropna()
    actual_df = ordering.with_group_row_number(df, ["key"], [F.desc("id")], "n")
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY id DESC) - 1"
    assert collect_sorted(actual_df) == collect_sorted(df.selectExpr("*", window_expr))


def test_previous_row_matches_window_lag(as_if_large, skewed):
    df = skewed.dropna()
    actual_df = ordering.with_previous_row(df, ["key"], ["amount", "id"]).select(
        "id", "previous.id"
    )
    expected_df = df.selectExpr(
        "id", "lag(id) OVER (PARTITION BY key ORDER BY amount, id)"
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_running_totals_split_single_group_across_partitions(as_if_large, skewed):
    single_group_df = skewed.withColumn("key", F.lit(0))
    totals_df = ordering.with_running_totals(
        single_group_df, ["key"], ["id"], {"sum": "amount"}
    )
    assert largest_partition_fraction(totals_df.filter("sum IS NOT NULL")) < 1 / 5


def test_update_overwrites_matches_and_inserts_nothing(spark):
    target_df = make_df(
        spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)], "id int, text string, n int"
    )
    source_df = make_df(spark, [(1, "x"), (2, None), (9, "y")], "id int, text string")
    assert collect_sorted(update_from(target_df, source_df, ["id"])) == [
        (1, "x", 1),
        (2, None, 2),
        (3, "c", 3),
    ]
    assert collect_sorted(update_from(target_df, source_df, ["id"], null_keeps=True))[
        1
    ] == (2, "b", 2)


def test_merge_updates_inserts_and_deletes(spark):
    target_df = make_df(spark, [(1, "a"), (2, "b"), (3, "c")], "id int, text string")
    changes_df = make_df(spark, [(1, "x"), (2, None), (4, "z")], "id int, text string")
    merged_df = merge(target_df, changes_df, ["id"], keep="text IS NOT NULL")
    assert collect_sorted(merged_df) == [(1, "x"), (3, "c"), (4, "z")]


def test_add_to_totals_returns_only_affected_keys(spark):
    totals_df = make_df(spark, [(1, 10), (2, 20)], "id int, n bigint")
    increments_df = make_df(spark, [(2, 1), (2, 2), (3, 5)], "id int, n bigint")
    assert collect_sorted(add_to_totals(totals_df, increments_df, ["id"])) == [
        (2, 23),
        (3, 5),
    ]


def test_connected_components_of_chain_star_and_random_graph(spark, as_if_large):
    rng = random.Random(2)
    edges = list(pairwise(range(300)))
    edges += [(1000, leaf) for leaf in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = {}
    for node, component in connected_components(
        make_df(spark, edges, "a long, b long")
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_item_pairs_and_frequent_itemsets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(baskets, "WIDE_BASKET", 4)
    rng = random.Random(3)
    orders = [rng.choices(range(-2, 9), k=rng.randint(1, 12)) for _ in range(150)]
    lines = [
        (order_id, item) for order_id, items in enumerate(orders) for item in items
    ]
    counts = Counter(
        itemset
        for items in orders
        for size in range(1, 12)
        for itemset in combinations(sorted(set(items)), size)
    )
    baskets_df = baskets.build_distinct_baskets(
        make_df(spark, lines, "order_id long, item_id long")
    )
    expected_pairs = sorted(
        (*itemset, n) for itemset, n in counts.items() if len(itemset) == 2
    )
    assert collect_sorted(baskets.count_item_pairs(baskets_df)) == expected_pairs
    frequent_itemsets = {
        tuple(items): n
        for items, n in baskets.find_frequent_itemsets(baskets_df, 6).collect()
    }
    assert frequent_itemsets == {itemset: n for itemset, n in counts.items() if n >= 6}
    assert max(map(len, frequent_itemsets)) >= 5
