"""Forecast the next usage snapshot to anticipate the upcoming batch."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.models.classifier import with_probability
from tidegate.models.features import Examples, as_vector, clip, log_usage
from tidegate.operators.classify import meets_threshold
from tidegate.policy import DEFAULT_POLICY, Policy

# Cap forecasts at the largest count that a snapshot can store.
_MAX_LOG_USAGE = math.log(2**63)


def predict_crossings(
    snapshots_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    hold_out_latest: bool = True,
) -> DataFrame:
    """Predict the ``probability`` that each item below the add threshold reaches it next snapshot.

    With ``hold_out_latest``, the latest snapshot is the target and ``reached`` holds the outcome.
    """
    examples = Examples.of(snapshots_df, hold_out_latest)
    features = _crossing_features(policy.add_threshold)

    def select_below_threshold(df: DataFrame) -> DataFrame:
        return df.filter(F.col("usage_count") < policy.add_threshold).select(
            "qid",
            "usage_count",
            meets_threshold(F.col("next_usage"), policy.add_threshold).alias("label"),
            features.alias("features"),
        )

    current_df = select_below_threshold(examples.present)
    train_df = select_below_threshold(examples.past)
    scored_df = with_probability(current_df, train_df, penalty=1e-4)
    return scored_df.drop("features").withColumnRenamed("label", "reached")


def forecast_usage(
    snapshots_df: DataFrame, confidence: float = 0.8, *, hold_out_latest: bool = True
) -> DataFrame:
    """Predict each item's next usage as a ``forecast`` with an interval from ``low`` to ``high``.

    A linear model learns trend persistence and mean reversion after jumps. The prediction interval
    uses quantiles of its residuals on the last known snapshot, each scaled by the item's own
    spread, so stable items get narrow intervals and volatile items wide ones.
    """
    examples = Examples.of(snapshots_df, hold_out_latest)
    log_change = log_usage(F.col("next_usage")) - F.col("level")
    columns = {"features": _step_features(), "step": log_change}
    past_df, recent_df, current_df = (
        df.withColumns(columns)
        for df in (examples.past, examples.recent, examples.present)
    )
    train_df = past_df.filter(F.col("next_usage").isNotNull())
    if train_df.filter(F.col("step") != 0).isEmpty():
        predictions_df = current_df.withColumn("prediction", F.lit(0.0))
        lower = 0.0
        upper = 0.0
    else:
        model = LinearRegression(labelCol="step", regParam=1e-4, solver="normal").fit(
            train_df
        )
        residual = (F.col("step") - F.col("prediction")) / F.col("spread")
        residuals_df = model.transform(recent_df).select(residual.alias("error"))
        probabilities = [(1 - confidence) / 2, (1 + confidence) / 2]
        lower, upper = residuals_df.approxQuantile("error", probabilities, 1e-4) or (
            0.0,
            0.0,
        )
        predictions_df = model.transform(current_df)

    def estimate_usage(scaled_residual: float) -> Column:
        level = F.col("level") + F.col("prediction") + F.col("spread") * scaled_residual
        return F.expm1(F.greatest(F.least(level, F.lit(_MAX_LOG_USAGE)), F.lit(0.0)))

    return predictions_df.select(
        "qid",
        F.col("usage_count").alias("last_usage"),
        F.col("next_usage").alias("actual_usage"),
        estimate_usage(0.0).alias("forecast"),
        estimate_usage(min(lower, 0.0)).alias("low"),
        estimate_usage(max(upper, 0.0)).alias("high"),
    )


def _crossing_features(add_threshold: int) -> Column:
    """Build features from the distance of current, projected and median usage to the threshold."""
    threshold = math.log1p(max(add_threshold, 1))
    distance = F.col("level") - threshold
    spread = F.col("spread")
    return as_vector(
        clip(distance, 2.0),
        F.log(-distance),
        F.asinh((distance + _damped_trend()) / spread),
        F.asinh((distance - F.col("jump")) / spread),
        F.asinh((distance - F.col("offset")) / spread),
        (F.col("peak") >= threshold).cast("double"),
        _volatility(),
        F.log(spread),
    )


def _step_features() -> Column:
    """Build trend and mean-reversion features for predicting the next change in log usage."""
    jump = F.col("jump")
    offset = F.col("offset")
    volatility = _volatility()
    is_zero = (F.col("usage_count") <= 0).cast("double")
    return as_vector(
        _damped_trend(),
        F.greatest(jump, F.lit(0.0)),
        F.least(jump, F.lit(0.0)),
        clip(jump, 0.3),
        offset,
        volatility,
        volatility * jump,
        volatility * offset,
        is_zero,
        is_zero * offset,
    )


def _volatility() -> Column:
    """Return a volatility score: 0 for no noise, approaching 1 as noise far exceeds 5 percent."""
    return F.col("noise") / (F.col("noise") + 0.05)


def _damped_trend() -> Column:
    """Return the clipped trend damped by volatility, or 0 with fewer than three observations."""
    damped = clip(F.col("trend"), 0.3) * (1 - _volatility())
    return F.when(F.col("seen") > 2, damped).otherwise(0.0)
