"""Approximate reports using sketches: fixed-size summaries built per task and merged by Spark.

Each sketch takes a single pass, and its shuffle size does not grow with cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidegate.functions.literals import literal_array
from tidegate.operators.events import ITEM_NAMESPACE
from tidegate.operators.usage import complete_rows, filter_usage_range, usage_by_date
from tidegate.policy import DEFAULT_POLICY, Policy

# 2 ** 14 entries give a standard error of 0.8 percent, so 5 percent is six standard errors.
_DISTINCT_SKETCH_BITS = 14

# Number of intermediate tasks that merge per-partition sketches before the final merge.
_MERGE_TASKS = 64


def estimate_usage_quantiles(
    snapshots: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate usage percentiles per snapshot, with relative rank error at most ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("usage_count", quantiles, math.ceil(1 / rank_error))
    percentile = literal_array(percentiles, IntegerType())[F.col("index")]
    return (
        usage_by_date(snapshots)
        .groupBy("snapshot_date")
        .agg(estimates.alias("estimates"))
        .select(
            "snapshot_date", F.posexplode("estimates").alias("index", "usage_estimate")
        )
        .select("snapshot_date", percentile.alias("pct"), "usage_estimate")
    )


def estimate_log_cardinality(audit_log: DataFrame) -> DataFrame:
    """Count events and estimate distinct pages and accounts per log type and period.

    Sketches are built per month only. The yearly and "all" rollups union the monthly sketches.
    """
    monthly = audit_log.groupBy(
        "log_type", F.substring("log_timestamp", 1, 6).cast("string").alias("month")
    ).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(
            F.xxhash64("log_namespace", "log_title"), _DISTINCT_SKETCH_BITS
        ).alias("pages"),
        F.hll_sketch_agg("log_actor", _DISTINCT_SKETCH_BITS).alias("accounts"),
    )
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("log_type", "period")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("pages_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
                "accounts_estimate"
            ),
        )
    )


def find_heavy_hitters(audit_log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the items and accounts with at least ``min_share`` of all item events.

    The result includes every such heavy hitter and nothing below half of ``min_share``. The
    frequent-items sketch is sized to keep the count error under a quarter of ``min_share``, and
    the cutoff is set at three quarters of it.
    """
    item_events = audit_log.filter(F.col("log_namespace") == ITEM_NAMESPACE).select(
        (F.spark_partition_id() % _MERGE_TASKS).alias("merger"),
        F.col("log_title").cast("string").alias("item"),
        F.col("log_actor").cast("string").alias("account"),
    )
    dimensions = ("item", "account")
    max_tracked = F.lit(math.ceil(16 / min_share))
    k = F.lit(math.ceil(2 / min_share))

    def build_sketch_aggs(func_name: str) -> list[Column]:
        return [
            F.call_function(func_name, name, max_tracked).alias(name)
            for name in dimensions
        ]

    partial_sketches = item_events.groupBy("merger").agg(
        F.count("*").alias("events"), *build_sketch_aggs("approx_top_k_accumulate")
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("events").alias("events"), *build_sketch_aggs("approx_top_k_combine")
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", k)
    return (
        merged.unpivot("events", dimensions, "dimension", "sketch")
        .select(
            "dimension", "events", F.inline(top_k).alias("subject", "events_estimate")
        )
        .filter(F.col("events_estimate") >= F.col("events") * (0.75 * min_share))
        .drop("events")
    )


def estimate_qualifying_overlap(
    snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the union and intersection sizes of qualifying items for each snapshot pair.

    Items are scanned once to build one theta sketch per snapshot. Only the sketches are joined.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("qid"), _DISTINCT_SKETCH_BITS)
    per_snapshot = (
        filter_usage_range(complete_rows(snapshots), policy.add_threshold)
        .groupBy("snapshot_date")
        .agg(sketch.alias("sketch"))
    )
    # An unpartitioned window is safe with one row per date.
    following_window = Window.orderBy("earlier_date").rowsBetween(
        1, Window.unboundedFollowing
    )
    earlier = (
        per_snapshot.toDF("earlier_date", "earlier")
        .withColumn(
            "later_dates", F.collect_list("earlier_date").over(following_window)
        )
        .withColumn("later_date", F.explode("later_dates"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("earlier", "later", _DISTINCT_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("earlier", "later")
    )
    return earlier.join(per_snapshot.toDF("later_date", "later"), "later_date").select(
        "earlier_date",
        "later_date",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )
