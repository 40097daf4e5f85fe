"""Test model accuracy on held-out orders and check for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.datasets import HAND_CHECKED_TABLES
from tests.support import assert_frames_equal, read_rows, run_sql, collect_sorted
from tillbook.functions.times import timestamp_ntz_literal
from tillbook.models import cancellation, forecast, recommend, retention
from tillbook.plans import models
from tillbook.plans.models import CUTOFF, FORECAST_CUTOFF
from tillbook.sources.parquet import read_tables
from tillbook.sources.scratch import materialize

PURCHASES_SQL = """SELECT customer_id, item_id, category, quantity, order_timestamp < '2024-11-01' AS past
            FROM order_items JOIN store_orders USING (order_id) JOIN menu_items USING (item_id)
            WHERE customer_id IS NOT NULL"""


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return np.sign(scores[labels][:, None] - scores[~labels]).mean() / 2 + 0.5


def test_forecast_outperforms_seasonal_naive_baseline(spark, realistic):
    predictions = models.forecast_store_orders(spark, realistic)
    errors = forecast.compute_forecast_errors(predictions).first()
    assert errors.forecast_error < 0.7 * errors.baseline_error
    reference_sql = """
        SELECT store_id, DATE '2024-12-04' + day::INTEGER AS order_date,
               count(*) FILTER (placed = day) AS actual_orders,
               count(*) FILTER (placed = day % 7 - 7) AS baseline_orders
        FROM (SELECT store_id, order_timestamp::DATE - DATE '2024-12-04' AS placed,
                     unnest(range(28)) AS day FROM store_orders)
        GROUP BY store_id, day HAVING min(placed) < 0"""
    assert_frames_equal(
        predictions.drop("predicted_orders"), run_sql(realistic, reference_sql)
    )


def test_forecast_uses_three_year_old_orders(spark):
    def forecast_saturday(old_saturday_orders: int) -> float:
        days = spark.range(1, 3 * 365).selectExpr(
            "1L AS store_id",
            f"CAST(DATE '{FORECAST_CUTOFF}' - int(id) AS timestamp_ntz) AS order_timestamp",
            f"IF(id > 2 * 365 AND weekday(order_timestamp) = 5, {old_saturday_orders}, 2) AS orders",
        )
        orders = days.selectExpr(
            "store_id", "order_timestamp", "explode(sequence(1, orders))"
        )
        predictions = forecast.forecast_store_orders(orders, FORECAST_CUTOFF)
        return predictions.filter("weekday(order_date) = 5").first().predicted_orders

    assert forecast_saturday(2) == pytest.approx(2)
    assert forecast_saturday(20) > 3


def test_forecast_ignores_orders_after_cutoff(spark, realistic):
    (orders,) = read_tables(spark, realistic, "store_orders")
    history = orders.filter(
        F.col("order_timestamp") < timestamp_ntz_literal(FORECAST_CUTOFF)
    )
    full, no_holdout = (
        forecast.forecast_store_orders(df, FORECAST_CUTOFF) for df in (orders, history)
    )
    assert collect_sorted(full.drop("actual_orders")) == collect_sorted(
        no_holdout.drop("actual_orders")
    )


def test_cancellation_model_is_accurate_and_calibrated_without_leakage(
    spark, realistic
):
    orders, lines = read_tables(spark, realistic, "store_orders", "order_items")
    scored = models.predict_cancellation(spark, realistic)
    reference_sql = f"""SELECT order_id, status = 'Cancelled' AS cancelled
                FROM store_orders WHERE order_timestamp >= '{CUTOFF}'"""
    assert_frames_equal(scored.drop("probability"), run_sql(realistic, reference_sql))
    _, cancelled, probabilities = zip(*collect_sorted(scored))
    assert area_under_roc(cancelled, probabilities) > 0.63
    assert abs(np.mean(probabilities) - np.mean(cancelled)) < 0.02

    masked_status = F.when(
        F.col("order_timestamp") < timestamp_ntz_literal(CUTOFF), F.col("status")
    ).otherwise("?")
    rescored = cancellation.predict_cancellation(
        orders.withColumn("status", masked_status), lines, CUTOFF
    )
    assert tuple(row[2] for row in collect_sorted(rescored)) == probabilities


def test_retention_model_is_accurate_without_leakage(spark, realistic):
    scored = models.predict_customer_return(spark, realistic)
    reference_sql = f"""
        SELECT customer_id, count(*) FILTER (past) AS prior_orders,
               max(order_timestamp) FILTER (past) AS last_order_at,
               bool_or(NOT past AND order_timestamp < '2024-12-31') AS returned
        FROM (SELECT *, order_timestamp < '{CUTOFF}' AS past FROM store_orders)
        WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING prior_orders > 0"""
    assert_frames_equal(scored.drop("probability"), run_sql(realistic, reference_sql))
    *_, returned, probabilities = zip(*collect_sorted(scored))
    assert area_under_roc(returned, probabilities) > 0.77

    (orders,) = read_tables(spark, realistic, "store_orders")
    history = orders.filter(F.col("order_timestamp") < timestamp_ntz_literal(CUTOFF))
    rescored = retention.predict_customer_return(history, CUTOFF)
    assert tuple(row[4] for row in collect_sorted(rescored)) == probabilities


@pytest.mark.parametrize("dataset", ["realistic", "awkward", "hand_checked"])
def test_recommendations_match_brute_force_scoring(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    menu = {row["item_id"]: row["category"] for row in read_rows(folder, "menu_items")}
    history = defaultdict(list)
    item_counts = Counter(list(menu))
    category_counts = Counter(menu.values())
    for customer, item, category, _, before_cutoff in collect_sorted(
        run_sql(folder, PURCHASES_SQL)
    ):
        if before_cutoff:
            history[customer].append(item)
            item_counts[item] += 1
            category_counts[category] += 1

    actual = defaultdict(list)
    for customer, rank, item, score in collect_sorted(
        models.recommend_items(spark, folder)
    ):
        actual[customer].append((item, score))
        assert rank == len(actual[customer])
    assert set(actual) <= set(history)
    weight = recommend.CHAIN_PRIOR_WEIGHT
    total = item_counts.total()
    for customer, items in history.items():
        purchases = Counter(menu[item] for item in items)
        smoothed_total = len(items) + weight
        affinity = {
            c: (purchases[c] + weight * n / total) / smoothed_total
            for c, n in category_counts.items()
        }
        scores = {
            i: affinity[c] * item_counts[i] / category_counts[c]
            for i, c in menu.items()
            if i not in items
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [score for _, score in actual[customer]] == pytest.approx(top_scores)
        assert [scores[item] for item in dict(actual[customer])] == pytest.approx(
            top_scores
        )


def test_recommendations_outperform_popularity_baseline(spark, realistic):
    purchased = defaultdict(set)
    holdout = set()
    units = Counter()
    for customer, item, _, quantity, before_cutoff in collect_sorted(
        run_sql(realistic, PURCHASES_SQL)
    ):
        if before_cutoff:
            purchased[customer].add(item)
            units[item] += quantity
        else:
            holdout.add((customer, item))
    ranking = sorted(units, key=lambda item: (-units[item], item))
    baseline = {
        (c, i)
        for c in purchased
        for i in [i for i in ranking if i not in purchased[c]][:5]
    }
    recommended = {
        (row[0], row[2])
        for row in collect_sorted(models.recommend_items(spark, realistic))
    }
    assert len(recommended & holdout) > 1.1 * len(baseline & holdout)


def test_recommender_bounds_partition_size_without_changing_results(spark, monkeypatch):
    num_customers = 200 * spark.sparkContext.defaultParallelism
    menu = spark.range(12).selectExpr("id AS item_id", "string(id % 3) AS category")
    orders = spark.range(12 * num_customers).selectExpr(
        "id AS order_id",
        "id DIV 12 AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' order_timestamp",
    )
    items_expr = "explode(array(customer_id % 5, 5 + customer_id % 7)) AS item_id"
    lines = orders.selectExpr("order_id", items_expr)
    expected = collect_sorted(recommend.recommend_items(orders, lines, menu, CUTOFF))

    def get_max_partition_size(df) -> int:
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        return max(Counter(partition_ids.to_pylist()).values())

    def materialize_with_size_check(df):
        assert 12 * get_max_partition_size(df) < 2 * recommend.ROWS_PER_TASK
        return materialize(df)

    # Each customer orders two items twelve times, and has ten items left to rank.
    monkeypatch.setattr(recommend, "ROWS_PER_TASK", 1200)
    monkeypatch.setattr(recommend, "materialize", materialize_with_size_check)
    recommended = recommend.recommend_items(orders, lines, menu, CUTOFF)
    assert (
        10 * get_max_partition_size(recommended.filter("item_rank = 1"))
        < recommend.ROWS_PER_TASK
    )
    assert (
        collect_sorted(recommended) == expected and len(expected) == 5 * num_customers
    )


def test_segments_have_low_within_cluster_variance(spark, realistic):
    units = defaultdict(Counter)
    for customer, _, category, quantity, _ in collect_sorted(
        run_sql(realistic, PURCHASES_SQL)
    ):
        units[customer][category] += quantity
    categories = sorted(set().union(*units.values()))
    counts = np.array(
        [[units[customer][c] for c in categories] for customer in sorted(units)]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    ids, totals, top_shares, labels = zip(
        *collect_sorted(models.segment_customers(spark, realistic))
    )
    assert list(ids) == sorted(units) and list(totals) == counts.sum(axis=1).tolist()
    assert list(top_shares) == profiles.max(axis=1).tolist()
    assert set(labels) == set(range(6))
    labels = np.array(labels)
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() < 0.55 * total_sum_of_squares


def test_identical_profiles_form_single_segment(spark, make_folder):
    lines = [(1, 1, 1, 1, 5), (2, 1, 3, 2, 5), (3, 2, 2, 3, 5), (4, 2, 3, 6, 5)]
    actual = models.segment_customers(
        spark, make_folder(HAND_CHECKED_TABLES, order_items=lines)
    )
    assert collect_sorted(actual) == [(1, 3, 2 / 3, 0), (2, 9, 2 / 3, 0)]


@pytest.mark.parametrize("dataset", ["awkward", "hand_checked", "empty"])
@pytest.mark.parametrize(
    "query, highest",
    [
        (models.forecast_store_orders, 10**6),
        (models.predict_cancellation, 1),
        (models.predict_customer_return, 1),
        (models.recommend_items, 1),
        (models.segment_customers, 5),
    ],
)
def test_predictions_stay_in_range_on_sparse_and_edge_case_data(
    spark, scalable_plans_only, request, dataset, query, highest
):
    rows = collect_sorted(query(spark, request.getfixturevalue(dataset)))
    assert all(0 <= row[-1] <= highest for row in rows)


def test_cancellation_model_scores_orders_without_training_data(spark, make_folder):
    folder = make_folder(
        store_orders=[(1, None, 1, datetime(2024, 12, 1), 5, "Cancelled")]
    )
    assert collect_sorted(models.predict_cancellation(spark, folder)) == [
        (1, True, 0.5)
    ]
