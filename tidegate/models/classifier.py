"""The binary classifier shared by the other model modules."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_probability(df: DataFrame, train_df: DataFrame, penalty: float) -> DataFrame:
    """Add the ``probability`` of a true ``label``, fitted on ``features`` in ``train_df``.

    Uses logistic regression. If either class is missing from the training data, every row gets the
    Laplace-smoothed positive rate instead.
    """
    num_examples, num_positives = train_df.select(
        F.count("*"), F.count_if("label")
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    estimator = LogisticRegression(regParam=penalty, maxIter=25, tol=1e-4)
    model = estimator.fit(train_df.select("features", F.col("label").cast("double")))
    scored_df = model.transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
