"""Decode item protection events from the site's raw audit log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import (
    decode_stamp,
    decode_text,
    stamp_to_month,
    datetime_to_stamp,
    stamp_to_epoch_seconds,
    stamp_to_datetime,
)
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.sizing import materialize_for_stats

ITEM_NAMESPACE = 0
PROTECTION_LOG = "protect"
PROTECT = "protect"
MODIFY = "modify"
UNPROTECT = "unprotect"
ACTIONS = (PROTECT, MODIFY, UNPROTECT)

# Rows can arrive late, so order by event time; the ID only breaks ties within the same second.
EVENT_ORDER = ("log_ts", "log_id")

ACTION_COUNTS = {"protects": PROTECT, "modifies": MODIFY, "unprotects": UNPROTECT}


def is_protection_event(actions: Sequence[str] = ACTIONS) -> Column:
    """Return whether a raw log row is an item protection event with one of ``actions``."""
    return (
        (F.col("log_namespace") == ITEM_NAMESPACE)
        & (F.col("log_type") == PROTECTION_LOG)
        & F.col("log_action").isin(*actions)
    )


def protection_events(
    audit_log: DataFrame, actions: Sequence[str] = ACTIONS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode protection events matching ``actions``, retaining the raw columns in ``keep``."""
    return audit_log.filter(is_protection_event(actions)).select(
        "log_id",
        F.col("log_title").cast("string").alias("qid"),
        F.col("log_page").alias("page_id"),
        "log_action",
        decode_stamp(F.col("log_timestamp")).alias("log_ts"),
        F.col("log_actor").alias("actor_id"),
        *keep,
    )


def filter_log_since(audit_log: DataFrame, start_time: datetime) -> DataFrame:
    """Keep log rows at or after ``start_time``. Compares raw bytes to allow predicate pushdown."""
    return audit_log.filter(
        F.col("log_timestamp") >= b"%014d" % datetime_to_stamp(start_time)
    )


def get_latest_event_time(audit_log: DataFrame) -> datetime | None:
    """Return the latest event time in the log, or ``None`` if the log is empty."""
    latest_ts = audit_log.select(F.max(decode_stamp(F.col("log_timestamp")))).first()[0]
    return None if latest_ts is None else stamp_to_datetime(latest_ts)


def with_username(
    events: DataFrame,
    actors: DataFrame,
    how: str = "inner",
    skew: SkewProfile | None = None,
    *,
    recurring: bool = False,
) -> DataFrame:
    """Add ``username`` (null if hidden). Drops rows with unknown actors unless ``how="left"``."""
    usernames = actors.select(
        "actor_id", decode_text(F.col("actor_name")).alias("username")
    )
    return lookup(events, usernames, "actor_id", how, skew, recurring=recurring)


def account_ids(actors: DataFrame, account_name: str) -> DataFrame:
    """Return the ``actor_id`` of every actor whose name exactly matches ``account_name``."""
    return actors.filter(F.col("actor_name") == F.lit(account_name.encode())).select(
        "actor_id"
    )


def with_bot_flag(events: DataFrame, actors: DataFrame, bot_name: str) -> DataFrame:
    """Add ``by_bot``, true for events by ``bot_name``. Unknown or unnamed actors count as human."""
    bot_ids = materialize_for_stats(account_ids(actors, bot_name)).withColumn(
        "by_bot", F.lit(True)
    )
    joined = lookup(events, bot_ids, "actor_id", "left")
    return joined.withColumn("by_bot", F.col("by_bot").isNotNull())


def action_counts() -> list[Column]:
    """Return aggregate expressions that count events by action, named as in ``ACTION_COUNTS``."""
    return [
        F.count_if(F.col("log_action") == action).alias(name)
        for name, action in ACTION_COUNTS.items()
    ]


def decode_log(audit_log: DataFrame, actors: DataFrame) -> DataFrame:
    """Decode each log row's timestamp and title (null if invalid UTF-8) and add its username."""
    decoded = audit_log.select(
        "log_id",
        decode_stamp(F.col("log_timestamp")).alias("log_ts"),
        "log_type",
        "log_action",
        "log_namespace",
        "log_page",
        decode_text(F.col("log_title")).alias("title"),
        F.col("log_actor").alias("actor_id"),
    )
    log_ts = F.col("log_ts")
    return with_username(decoded, actors, "left").select(
        "log_id",
        stamp_to_month(log_ts).alias("log_month"),
        "log_ts",
        F.timestamp_seconds(stamp_to_epoch_seconds(log_ts)).alias("event_time"),
        "log_type",
        "log_action",
        "log_namespace",
        "log_page",
        "title",
        "username",
    )
