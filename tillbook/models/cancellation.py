"""Order cancellation risk model."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import timestamp_ntz_literal
from tillbook.models import logistic

# Size of the hashed feature space. Hashing stores and hours means new stores need no indexing.
HASHED_FEATURES = 2**14


def predict_cancellation(
    orders: DataFrame, order_items: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders before the cutoff and score orders on or after it.

    The features are the order's store, hour, size and value, and whether a guest placed it.
    """
    line_counts = order_items.groupBy("order_id").agg(F.expr("count(*) AS lines"))
    features_df = orders.join(line_counts, "order_id", "left").selectExpr(
        "order_id",
        "order_timestamp",
        "status = 'Cancelled' AS label",
        "store_id",
        "hour(order_timestamp) AS hour",
        "int(customer_id IS NULL) AS guest",
        "round(2 * log2(1 + coalesce(lines, 0))) / 2 AS size",
        "round(log2(1 + greatest(total_amount, 0))) AS value",
    )
    encoder = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=["store_id", "hour", "guest", "size", "value"],
        categoricalCols=["store_id", "hour"],
        outputCol="features",
    )
    is_train = F.col("order_timestamp") < timestamp_ntz_literal(cutoff)
    scored = logistic.score(
        features_df.filter(is_train), features_df.filter(~is_train), encoder, penalty=5
    )
    return scored.selectExpr("order_id", "label AS cancelled", "probability")
