"""Feature engineering for predicting an item's next usage count from its recent usage.

Usage spans many orders of magnitude, so all features are on the scale ln(1 + usage). They are based
on medians, which are robust to a one-week spike or a missing snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.history import SnapshotCalendar, usage_series
from tidegate.operators.sizing import repartition_if_small
from tidegate.operators.usage import item_usage, get_snapshot
from tidegate.storage import materialize

# The number of an item's observations used for an example's features, including the current one.
_LOOKBACK_SNAPSHOTS = 8


@dataclass(frozen=True)
class Examples:
    """Item features per snapshot, with its ``usage_count`` and the following one's ``next_usage``.

    Attributes:
        past: The training examples. Their labels never come from the snapshot being predicted.
        recent: The latest training examples, which most resemble those in ``present``.
        present: The examples to predict for. Their ``next_usage`` is for evaluation only.
    """

    past: DataFrame
    recent: DataFrame
    present: DataFrame

    @classmethod
    def of(cls, snapshots_df: DataFrame, hold_out_latest: bool) -> Examples:
        """Build examples to predict the latest snapshot if held out, or else the upcoming one."""
        calendar = SnapshotCalendar.of(snapshots_df)
        train_calendar = (
            SnapshotCalendar(calendar.dates[:-1]) if hold_out_latest else calendar
        )
        holdout_df = get_snapshot(
            snapshots_df, calendar.from_end(0) if hold_out_latest else None
        )
        actual_df = item_usage(holdout_df).withColumnRenamed(
            "usage_count", "next_usage"
        )
        series_df = repartition_if_small(usage_series(snapshots_df, train_calendar))
        df = materialize(
            _build_usage_features(series_df), "examples", partition_by=["slot"]
        )
        slot = F.col("slot")
        current_slot = len(train_calendar) - 1
        current_df = (
            df.filter(slot == current_slot)
            .drop("next_usage")
            .join(actual_df, "qid", "left")
        )
        return cls(
            df.filter(slot < current_slot),
            df.filter(slot == current_slot - 1),
            current_df,
        )


def log_usage(usage: Column) -> Column:
    """Return ln(1 + usage), treating negative counts as 0."""
    return F.log1p(F.when(usage < 0, 0).otherwise(usage))


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def clip(value: Column, bound: float) -> Column:
    """Clip ``value`` to the range ``[-bound, bound]``."""
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))


def as_vector(*features: Column) -> Column:
    """Assemble numeric columns into one MLlib vector."""
    return array_to_vector(F.array(*features).cast("array<double>"))


def _build_usage_features(series_df: DataFrame) -> DataFrame:
    """Build one feature row per item and snapshot with usage, from that and earlier snapshots.

    ``level`` is the current log usage and ``peak`` its recent maximum. ``trend`` is the median
    difference between consecutive levels, and ``noise`` is half the interquartile range of those
    differences. ``jump`` and ``offset`` are the level's deviations from the median of the last
    three and of all recent levels. ``spread`` roughly estimates the uncertainty of the next change.
    """
    index, slot = F.col("index"), F.col("slot")
    level = F.get("levels", index)
    q1_index = F.shiftright(F.size("steps"), 2)
    iqr = F.get("steps", F.size("steps") - 1 - q1_index) - F.get("steps", q1_index)
    features_df = _recent_levels(series_df).select(
        "qid",
        slot,
        F.get("series", slot).alias("usage_count"),
        F.get("series", slot + 1).alias("next_usage"),
        F.size("recent").alias("seen"),
        level.alias("level"),
        F.element_at("recent", -1).alias("peak"),
        F.ifnull(sorted_array_median(F.col("steps")), F.lit(0.0)).alias("trend"),
        F.ifnull(iqr / 2, F.lit(0.0)).alias("noise"),
        (level - sorted_array_median(F.col("last_three"))).alias("jump"),
        (level - sorted_array_median(F.col("recent"))).alias("offset"),
    )
    deviation = F.abs(F.col("jump") - F.col("trend"))
    cold_start_penalty = F.when(F.col("seen") < 4, 0.1).otherwise(0.0)
    return features_df.withColumn(
        "spread", 0.01 + F.col("noise") + deviation / 4 + cold_start_penalty
    )


def _recent_levels(series_df: DataFrame) -> DataFrame:
    """Return one row per observation, with its lookback window's sorted levels and differences."""
    levels_df = series_df.select(
        "*",
        F.transform(F.array_compact("series"), log_usage).alias("levels"),
        F.transform(
            "series", lambda usage, slot: F.when(usage.isNotNull(), slot)
        ).alias("slots"),
    )
    next_levels = F.slice("levels", 2, F.size("levels"))
    levels_df = levels_df.withColumn(
        "steps",
        F.transform(next_levels, lambda level, index: level - F.get("levels", index)),
    )

    def get_sorted_window(column: str, end: Column, window_size: int) -> Column:
        length = F.least(end, F.lit(window_size))
        return F.sort_array(F.slice(column, end - length + 1, length))

    index = F.col("index")
    observed_slots = F.posexplode(F.array_compact("slots")).alias("index", "slot")
    return levels_df.select("*", observed_slots).withColumns(
        {
            "recent": get_sorted_window("levels", index + 1, _LOOKBACK_SNAPSHOTS),
            "last_three": get_sorted_window("levels", index + 1, 3),
            "steps": get_sorted_window("steps", index, _LOOKBACK_SNAPSHOTS - 1),
        }
    )
