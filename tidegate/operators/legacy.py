"""The manually maintained list of legacy, admin-set protections that the job may lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.events import (
    EVENT_ORDER,
    PROTECT,
    protection_events,
    with_username,
)
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.ordering import top_row_per_key


def latest_entries(legacy: DataFrame) -> DataFrame:
    """Return the entry with the highest log ID per item, with the entry count as ``entries``."""
    return (
        legacy.filter(F.col("qid").isNotNull())
        .groupBy("qid")
        .agg(
            F.max(F.struct("log_id", "admin_name")).alias("entry"),
            F.count("*").alias("entries"),
        )
        .select("qid", "entry.*", "entries")
    )


def incomplete_entries(legacy: DataFrame) -> DataFrame:
    """Return entries with a null in any required field."""
    return legacy.filter(F.isnull("qid") | F.isnull("log_id") | F.isnull("admin_name"))


def latest_protect_events(
    audit_log: DataFrame, actors: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Return each item's latest protect event by a known actor, optionally limited to ``items``."""
    filtered = events = protection_events(audit_log, [PROTECT]).drop(
        "page_id", "log_action"
    )
    skew = SkewProfile(events, "qid", "actor_id")
    if items is not None:
        filtered = lookup(
            events, items.select("qid").distinct(), "qid", "left_semi", skew
        )
    enriched = with_username(filtered, actors, skew=skew).drop("actor_id")
    return top_row_per_key(enriched, ["qid"], EVENT_ORDER)


def matches_event(entry: Column, event: Column) -> Column:
    """Return whether a legacy entry matches an event's log ID and username. Never null."""
    is_match = (entry["log_id"] == event["log_id"]) & (
        entry["admin_name"] == event["username"]
    )
    return F.ifnull(is_match, F.lit(False))


def verify_entries(
    legacy: DataFrame, audit_log: DataFrame, actors: DataFrame
) -> DataFrame:
    """Flag each item's entry as ``verified`` if it matches the item's latest protect event.

    A later modify event leaves the entry valid. A later protect event invalidates it: that
    protection was set for a separate reason, and the job must not lift it.
    """
    entries = latest_entries(legacy).select("qid", F.struct("*").alias("entry"))
    events = latest_protect_events(audit_log, actors, legacy)
    entry, event = F.col("entry"), F.col("event")
    return entries.join(
        events.select("qid", F.struct("*").alias("event")), "qid", "left"
    ).select(
        "qid",
        entry["log_id"].alias("listed_log_id"),
        entry["admin_name"].alias("listed_admin"),
        event["log_id"].alias("event_log_id"),
        event["username"].alias("event_username"),
        matches_event(entry, event).alias("verified"),
    )
