"""Predefined queries on saved JSON responses. Each takes a session and the tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.sinks.quarantine import write_quarantine
from tidegate.sources import payloads
from tidegate.sources.tables import Tables
from tidegate.storage import new_scratch_path


def scan_blacklist_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per blacklist entry and quarantine invalid documents."""
    documents_df = Tables(spark, tables_dir).blacklist_docs
    quarantine_dir = new_scratch_path(spark, "quarantine")
    write_quarantine(
        payloads.find_invalid_blacklists(documents_df),
        f"{quarantine_dir}/blacklist_unreadable",
    )
    return payloads.blacklist_entries(documents_df)


def scan_subscribers_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode subscriber responses into item and site rows, and quarantine invalid responses."""
    entries_df, invalid_df = payloads.split_responses(
        Tables(spark, tables_dir).subscriber_responses
    )
    write_quarantine(
        invalid_df, f"{new_scratch_path(spark, 'quarantine')}/response_unusable"
    )
    return entries_df


def scan_site_stats_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the site's total item count from each saved statistics response."""
    return payloads.parse_site_totals(Tables(spark, tables_dir).site_stats_responses)
