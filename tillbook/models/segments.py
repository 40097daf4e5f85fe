"""Customer segmentation by menu category preferences."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

# A poor initialisation can merge two real segments, so keep the best of several runs.
KMEANS_RUNS = 3


def segment_customers(
    orders: DataFrame,
    order_items: DataFrame,
    menu_items: DataFrame,
    num_segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers with k-means on the share of their units in each menu category."""
    profiles = materialize(build_category_profiles(orders, order_items, menu_items))
    distinct_profiles = materialize(profiles.groupBy("shares").count())
    if distinct_profiles.isEmpty():
        labelled = profiles.withColumn("segment", F.lit(0))
    else:
        features = array_to_vector(F.col("shares"))
        model = _fit_best_kmeans(
            distinct_profiles.withColumn("features", features), num_segments, seed
        )
        # Number segments by dominant category, since k-means cluster ids vary between runs.
        sort_keys = [
            (centroid.argmax(), tuple(centroid)) for centroid in model.clusterCenters()
        ]
        segment_ids = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
        clustered = model.transform(profiles.withColumn("features", features))
        labelled = clustered.withColumn("segment", F.get(segment_ids, "prediction"))
    return labelled.selectExpr(
        "customer_id", "units", "array_max(shares) AS top_share", "segment"
    )


def build_category_profiles(
    orders: DataFrame, order_items: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Return `customer_id`, `units` and `shares`, an array of unit shares in category name order."""
    num_categories = menu_items.selectExpr("category").distinct().count()
    category_indices = menu_items.selectExpr(
        "item_id", "dense_rank() OVER (ORDER BY category) AS place"
    )
    customer_orders = orders.filter("customer_id IS NOT NULL").selectExpr(
        "order_id", "customer_id"
    )
    order_lines = lookup_join(
        order_items.filter("quantity > 0"), customer_orders, "order_id"
    )
    share_exprs = [
        f"sum(IF(place = {i + 1}, quantity, 0)) / sum(quantity)"
        for i in range(num_categories)
    ]
    return (
        lookup_join(order_lines, category_indices, "item_id")
        .groupBy("customer_id")
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr(f"CAST(array({', '.join(share_exprs)}) AS array<double>) AS shares"),
        )
    )


def _fit_best_kmeans(train_df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    # The default block solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(
            k=num_segments, seed=seed + run, weightCol="count", solver="row", tol=2e-3
        )
        for run in range(KMEANS_RUNS)
    ]
    models = run_concurrently(
        train_df.sparkSession, *[partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
