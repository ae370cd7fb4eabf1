"""Determine from the audit log which of the job's own changes can be reverted."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.operators.checks import CheckInputs, check_items
from tidegate.operators.events import (
    EVENT_ORDER,
    PROTECT,
    UNPROTECT,
    filter_log_since,
    protection_events,
    with_bot_flag,
)
from tidegate.policy import ADD, LIFT, DEFAULT_POLICY, Policy

SUPERSEDED = "superseded"

# Skip usage and ownership checks: a reversal ignores usage and only undoes the job's own change.
_WAIVED_CHECKS = ("belowlimit", "overlimit", "notwhitelisted")


def get_latest_bot_changes(
    audit_log: DataFrame,
    actors: DataFrame,
    start_time: datetime,
    end_time: datetime | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ``log_id`` of the job's latest protect or unprotect per item in a time range.

    ``direction`` is the action that reverts the change. ``superseded_by`` is the ID of the item's
    latest event by any actor if it follows the change, otherwise null. Both bounds are inclusive.
    """
    events_df = protection_events(filter_log_since(audit_log, start_time))
    is_bot_change = F.col("by_bot") & F.col("log_action").isin(PROTECT, UNPROTECT)
    if end_time is not None:
        is_bot_change &= F.col("log_ts") <= datetime_to_stamp(end_time)
    event = F.struct(*EVENT_ORDER, "log_action")
    bot_change = F.col("change")
    latest_event = F.col("last")
    return (
        with_bot_flag(events_df, actors, policy.account)
        .groupBy("qid")
        .agg(
            F.max(F.when(is_bot_change, event)).alias("change"),
            F.max(event).alias("last"),
        )
        .filter(bot_change.isNotNull())
        .select(
            "qid",
            bot_change["log_id"].alias("log_id"),
            F.when(bot_change["log_action"] == PROTECT, LIFT)
            .otherwise(ADD)
            .alias("direction"),
            F.when(latest_event != bot_change, latest_event["log_id"]).alias(
                "superseded_by"
            ),
        )
    )


def check_reversals(
    changes: DataFrame, check_inputs: CheckInputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``outcome`` of reverting each change: ``superseded``, or the usual check result."""
    null_col_types = {"usage_count": "long", "username": "string"}
    items_df = changes.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_col_types.items()}
    )
    checked_df = check_items(
        items_df, check_inputs, replace(policy, min_subscribers=None), _WAIVED_CHECKS
    )
    is_current = F.col("superseded_by").isNull()
    return checked_df.withColumns(
        {
            "outcome": F.when(is_current, F.col("outcome")).otherwise(SUPERSEDED),
            "found_restrictions": F.when(is_current, F.col("found_restrictions")),
        }
    )
