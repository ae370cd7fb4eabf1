"""Week-over-week trends and data quality checks for usage snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.functions.log_fields import utc_date
from tidegate.operators.classify import COOLDOWN, meets_threshold
from tidegate.operators.history import SnapshotCalendar, usage_series, week_on_week
from tidegate.operators.ordering import top_n_per_group
from tidegate.operators.summary import percent_of, format_percent
from tidegate.operators.usage import complete_rows
from tidegate.policy import ADD, LIFT, DEFAULT_POLICY, Policy


def detect_band_changes(
    snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a per-snapshot change feed of items that changed band, appeared or disappeared."""

    def classify_band(usage: Column) -> Column:
        return (
            F.when(usage >= policy.add_threshold, "high")
            .when(usage >= policy.lift_threshold, "middle")
            .when(usage.isNotNull(), "low")
            .otherwise("absent")
        )

    calendar = SnapshotCalendar.of(snapshots)
    banded = week_on_week(usage_series(snapshots, calendar)).select(
        calendar.date_at(F.col("slot")).alias("snapshot_date"),
        "qid",
        classify_band(F.col("old_usage")).alias("old_band"),
        classify_band(F.col("new_usage")).alias("new_band"),
        "old_usage",
        "new_usage",
    )
    return banded.filter(F.col("old_band") != F.col("new_band"))


def find_top_movers(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """Find the top ``n`` usage increases and decreases per snapshot.

    Only items that are also present in the previous snapshot are considered.
    """
    calendar = SnapshotCalendar.of(snapshots)
    delta = F.col("new_usage") - F.col("old_usage")
    changes = week_on_week(usage_series(snapshots, calendar)).filter(delta != 0)
    changes = changes.withColumn("trend", F.when(delta > 0, "rise").otherwise("fall"))
    return top_n_per_group(
        changes, ["slot", "trend"], [F.abs(delta).desc(), "qid"], n
    ).select(
        calendar.date_at(F.col("slot")).alias("snapshot_date"),
        "trend",
        F.col("position").cast("int"),
        "qid",
        "old_usage",
        "new_usage",
    )


def check_snapshot_health(
    snapshots: DataFrame,
    manifests: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    min_percent: int = 80,
) -> DataFrame:
    """Check each date for a missing or truncated snapshot, which would wrongly lift protections.

    The baseline is the previous non-empty snapshot. ``shrunk`` flags an item count below
    ``min_percent`` of the baseline. ``vanished_items`` counts the items that qualified in the
    baseline but are now absent.
    """
    item_count = F.col("listed_items")
    per_date = (
        snapshots.groupBy("snapshot_date")
        .agg(F.count("*").alias("row_count"))
        .join(
            _compute_snapshot_sizes(snapshots, policy.add_threshold),
            "snapshot_date",
            "left",
        )
        .join(manifests.groupBy("snapshot_date").count(), "snapshot_date", "full")
        .fillna(0)
    )
    # An unpartitioned window is safe with one row per date.
    preceding_window = Window.orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    predecessor = F.last(
        F.when(item_count > 0, F.struct(item_count, "qualifying")), True
    ).over(preceding_window)
    has_shrunk = item_count * 100 < F.col("predecessor.listed_items") * min_percent
    missing_count = F.col("predecessor.qualifying") - F.col("stayed")
    return per_date.withColumn("predecessor", predecessor).select(
        "snapshot_date",
        (F.col("count") > 0).alias("announced"),
        "row_count",
        "listed_items",
        F.ifnull(missing_count, F.lit(0)).alias("vanished_items"),
        F.ifnull(has_shrunk, F.lit(False)).alias("shrunk"),
    )


def _compute_snapshot_sizes(snapshots: DataFrame, threshold: int) -> DataFrame:
    """Count the total, qualifying and previously qualifying items in each non-empty snapshot."""
    calendar = SnapshotCalendar.of(complete_rows(snapshots))
    usage = F.posexplode("series").alias("slot", "usage")
    return (
        usage_series(snapshots, calendar)
        .select("series", usage)
        .filter(F.col("usage").isNotNull())
        .groupBy(calendar.date_at(F.col("slot")).alias("snapshot_date"))
        .agg(
            F.count("*").alias("listed_items"),
            F.count_if(F.col("usage") >= threshold).alias("qualifying"),
            F.count_if(F.get("series", F.col("slot") - 1) >= threshold).alias("stayed"),
        )
    )


def compute_qualifying_shares(
    snapshots: DataFrame, site_totals: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute qualifying items as a share of the latest site total as of each snapshot date."""
    usage = F.when(F.col("qid").isNotNull(), F.max("usage_count")).alias("usage")
    snapshot_counts = (
        snapshots.groupBy("snapshot_date", "qid")
        .agg(usage)
        .groupBy("snapshot_date")
        .agg(
            F.count("usage").alias("listed_items"),
            F.count_if(F.col("usage") >= policy.add_threshold).alias(
                "qualifying_items"
            ),
        )
    )
    daily_totals = (
        site_totals.filter(F.col("total_items").isNotNull())
        .groupBy(utc_date(F.col("fetched_at")).alias("snapshot_date"))
        .agg(
            F.max_by("total_items", F.struct("fetched_at", "fetch_id")).alias(
                "total_items"
            )
        )
    )
    # An unpartitioned window is safe because both sides of the join have one row per date.
    latest_total = F.last("total_items", True).over(Window.orderBy("snapshot_date"))
    qualifying = F.col("qualifying_items")
    total = F.col("total_items")
    return (
        snapshot_counts.join(daily_totals, "snapshot_date", "full")
        .withColumn("total_items", latest_total)
        .filter(qualifying.isNotNull())
        .withColumn("qualifying_percent", percent_of(qualifying, total))
        .withColumn("percent_text", format_percent(qualifying, total))
    )


def compute_waiting_times(
    classified: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the consecutive snapshots in which each item's usage has implied its current action.

    The result also includes the start date of that streak.
    """

    def classify_action(usage: Column) -> Column:
        cooldown_or_lift = F.when(
            meets_threshold(usage, policy.lift_threshold), COOLDOWN
        ).otherwise(LIFT)
        return F.when(usage >= policy.add_threshold, ADD).otherwise(cooldown_or_lift)

    calendar = SnapshotCalendar.of(snapshots)
    streak = F.aggregate(
        "series",
        F.lit(0),
        lambda acc, usage: F.when(
            classify_action(usage) == F.col("action"), acc + 1
        ).otherwise(0),
    )
    # Only a lift candidate can have a null series, meaning it was absent from every snapshot.
    snapshots_waiting = F.ifnull(streak, F.lit(len(calendar))).alias(
        "snapshots_waiting"
    )
    return (
        classified.filter(F.col("action").isin(ADD, LIFT, COOLDOWN))
        .join(usage_series(snapshots, calendar), "qid", "left")
        .select("qid", "action", snapshots_waiting)
        .withColumn(
            "since_date", calendar.date_at(len(calendar) - F.col("snapshots_waiting"))
        )
    )
