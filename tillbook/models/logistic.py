"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize


def score(
    train_df: DataFrame, scoring_df: DataFrame, encoder: Transformer, penalty: float
) -> DataFrame:
    """Train on the boolean `label` of `train_df` and add a `probability` column to `scoring_df`.

    `encoder` transforms its input columns into `features`. Identical examples are first aggregated
    into one weighted row, so with binned inputs each iteration scans a small table regardless of
    the length of the history. `penalty` is the L2 regularisation strength, in units of examples.
    """
    weighted_df = materialize(
        train_df.groupBy(*encoder.getInputCols(), "label").count()
    )
    num_examples, num_positive = weighted_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(IF(label, count, 0)), 0)"
    ).first()
    if num_positive in (0, num_examples):
        return scoring_df.withColumn(
            "probability", F.lit((num_positive + 1) / (num_examples + 2))
        )

    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty / num_examples,
        standardization=False,
        tol=1e-4,
        rawPredictionCol="",
        predictionCol="",
    )
    model = estimator.fit(
        encoder.transform(weighted_df.withColumn("label", F.expr("double(label)")))
    )
    scored = model.transform(encoder.transform(scoring_df))
    # Round to remove floating-point noise caused by the order of gradient aggregation across tasks.
    probability = F.round(vector_to_array(scored["probability"])[1], 6)
    return scored.withColumn("probability", probability).drop("features")
