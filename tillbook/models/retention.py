"""Customer retention model that predicts repeat orders."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models import logistic

# Point-in-time customer features. `age` is the number of days from an order to the as-of date.
_HISTORY_FEATURES = {
    "frequency": "count_if(age > 0)",
    "last_month": "count_if(age BETWEEN 1 AND 30)",
    "last_quarter": "count_if(age BETWEEN 1 AND 90)",
    "recency": "min(IF(age > 0, age, NULL))",
    "tenure": "max(age)",
}


def predict_customer_return(
    orders: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Predict each existing customer's probability of ordering within `horizon_days` of the cutoff.

    The model is trained on a snapshot from `horizon_days` earlier, so all training labels are known
    at the cutoff. `returned` is the actual outcome after the cutoff.
    """
    encoder = VectorAssembler(inputCols=list(_HISTORY_FEATURES), outputCol="features")
    train_df = _build_customer_features(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    scored = logistic.score(
        train_df,
        _build_customer_features(orders, cutoff, horizon_days),
        encoder,
        penalty=1,
    )
    return scored.selectExpr(
        "customer_id",
        "prior_orders",
        "last_order_at",
        "label AS returned",
        "probability",
    )


def _build_customer_features(
    orders: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build log-scaled customer features from orders before `as_of_date`, with a return label."""
    features = [
        F.expr(f"round(log1p({agg_sql}), 1) AS {name}")
        for name, agg_sql in _HISTORY_FEATURES.items()
    ]
    return (
        orders.filter("customer_id IS NOT NULL")
        .filter(
            f"order_timestamp < TIMESTAMP_NTZ '{as_of_date + timedelta(horizon_days)}'"
        )
        .withColumn(
            "age", F.expr(f"datediff(DATE '{as_of_date}', date(order_timestamp))")
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age > 0) AS prior_orders"),
            F.expr("max(IF(age > 0, order_timestamp, NULL)) AS last_order_at"),
            F.expr("min(age) <= 0 AS label"),
            *features,
        )
        .filter("prior_orders > 0")
    )
