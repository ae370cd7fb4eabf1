"""Compute per-item usage from snapshots that may contain incomplete or duplicate rows.

Deduplication keeps an item's highest count, which errs on the side of protection.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot. The date filter is pushed down, so the scan skips the others."""
    latest_date = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.filter(F.col("snapshot_date") == latest_date)


def get_snapshot(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the rows for ``snapshot_date``, or no rows if it is ``None``."""
    return snapshots.filter(F.col("snapshot_date") == F.lit(snapshot_date))


def complete_rows(df: DataFrame) -> DataFrame:
    """Return rows where both ``qid`` and ``usage_count`` are non-null."""
    return df.filter(F.col("qid").isNotNull() & F.col("usage_count").isNotNull())


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows where ``qid`` or ``usage_count`` is null."""
    return df.filter(F.col("qid").isNull() | F.col("usage_count").isNull())


def filter_usage_range(
    df: DataFrame, at_least: int | None = None, below: int | None = None
) -> DataFrame:
    """Return rows with usage between ``at_least`` (inclusive) and ``below`` (exclusive)."""
    usage = F.col("usage_count")
    df = df if at_least is None else df.filter(usage >= at_least)
    return df if below is None else df.filter(usage < below)


def item_usage(df: DataFrame) -> DataFrame:
    """Return the highest ``usage_count`` per ``qid`` in one snapshot, ignoring incomplete rows."""
    return (
        complete_rows(df).groupBy("qid").agg(F.max("usage_count").alias("usage_count"))
    )


def current_usage(snapshots: DataFrame) -> DataFrame:
    """Return :func:`item_usage` for the latest snapshot."""
    return item_usage(get_latest_snapshot(snapshots))


def usage_by_date(snapshots: DataFrame) -> DataFrame:
    """Return the highest ``usage_count`` per ``snapshot_date`` and ``qid``."""
    grouped = complete_rows(snapshots).groupBy("snapshot_date", "qid")
    return grouped.agg(F.max("usage_count").alias("usage_count"))


def find_duplicate_items(snapshots: DataFrame) -> DataFrame:
    """Return items duplicated within a snapshot, with their minimum and maximum usage counts."""
    return (
        snapshots.filter(F.col("qid").isNotNull())
        .groupBy("snapshot_date", "qid")
        .agg(
            F.count("*").alias("times_listed"),
            F.min("usage_count").alias("lowest_count"),
            F.max("usage_count").alias("highest_count"),
        )
        .filter(F.col("times_listed") > 1)
    )
