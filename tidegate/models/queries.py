"""Predefined model queries. Each takes a SparkSession and the tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.models import (
    inflated_usage,
    legacy_suggestions,
    next_usage,
    trend_clusters,
)
from tidegate.operators.queries import load_classified_items, load_protected_items
from tidegate.operators.subscribers import current_sites
from tidegate.sources.tables import Tables


def predict_threshold_crossing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each below-threshold item's probability of qualifying in the latest snapshot.

    The result also includes the actual outcome.
    """
    return next_usage.predict_crossings(Tables(spark, tables_dir).usage_snapshots)


def forecast_item_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast item usage in the latest snapshot from earlier ones, with a prediction interval."""
    return next_usage.forecast_usage(Tables(spark, tables_dir).usage_snapshots)


def cluster_usage_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group items into six usage trend clusters to show fluctuations the cooldown must absorb."""
    return trend_clusters.cluster_trends(Tables(spark, tables_dir).usage_snapshots)


def suggest_legacy_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each manual protection by its similarity to those on the legacy list."""
    tables = Tables(spark, tables_dir)
    protected_df = load_protected_items(tables)
    return legacy_suggestions.suggest_entries(
        protected_df, tables.audit_log, tables.usage_snapshots
    )


def flag_inflated_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all add candidates, flagging those whose usage spiked and comes from very few sites."""
    tables = Tables(spark, tables_dir)
    item_sites_df = current_sites(tables.subscriber_responses)
    return inflated_usage.flag_candidates(
        load_classified_items(tables), tables.usage_snapshots, item_sites_df
    )
