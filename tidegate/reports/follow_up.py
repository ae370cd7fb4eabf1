"""Post-run reports that verify commands were applied and track other restriction changes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions import restriction_state
from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.operators.events import (
    EVENT_ORDER,
    PROTECT,
    UNPROTECT,
    filter_log_since,
    protection_events,
    with_bot_flag,
)
from tidegate.operators.ordering import top_row_per_key
from tidegate.operators.protection import page_states
from tidegate.policy import ADD, DEFAULT_POLICY, Policy


def verify_commands(
    commands: DataFrame,
    run_time: datetime,
    restrictions: DataFrame,
    audit_log: DataFrame,
    actors: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Verify a run's commands against a later snapshot of the site's ``restrictions`` and log.

    A command is ``confirmed`` if the page is in the expected state, regardless of who changed it.
    Otherwise, it is ``undone`` if the job's account applied it and ``not_applied`` if it did not.
    A revert is attributed to the most recent actor.
    """

    def get_first_bot_log_id(action: str) -> Column:
        is_bot_action = F.col("by_bot") & (F.col("log_action") == action)
        return F.min(F.when(is_bot_action, F.struct(*EVENT_ORDER)))["log_id"].alias(
            action
        )

    events = protection_events(filter_log_since(audit_log, run_time))
    latest_event = F.max(F.struct(*EVENT_ORDER, "actor_id")).alias("last")
    events_by_item = with_bot_flag(events, actors, policy.account).groupBy("qid")
    history = events_by_item.agg(
        get_first_bot_log_id(PROTECT), get_first_bot_log_id(UNPROTECT), latest_event
    )

    is_add = F.col("direction") == ADD
    state = F.ifnull("state", restriction_state.no_restrictions())
    is_lifted = ~F.map_contains_key(state, policy.target.kind)
    is_confirmed = F.when(
        is_add, restriction_state.has_restriction(state, policy.target)
    ).otherwise(is_lifted)
    applied_log_id = F.when(is_add, F.col(PROTECT)).otherwise(F.col(UNPROTECT))
    status = (
        F.when(is_confirmed, "confirmed")
        .when(applied_log_id.isNotNull(), "undone")
        .otherwise("not_applied")
    )
    undone_by = F.when(
        ~is_confirmed & (F.col("last.log_id") != applied_log_id), F.col("last.actor_id")
    )
    enriched = commands.join(page_states(restrictions), "page_id", "left").join(
        history, "qid", "left"
    )
    return enriched.select(
        "qid",
        "direction",
        "page_id",
        restriction_state.format_restrictions(state).alias("found_restrictions"),
        applied_log_id.alias("applied_log_id"),
        status.alias("status"),
        undone_by.alias("undone_by"),
    )


def diff_restrictions(
    before: DataFrame,
    after: DataFrame,
    snapshot_times: tuple[datetime, datetime],
    audit_log: DataFrame,
    actors: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Diff two snapshots of the restriction table, taken at ``snapshot_times``.

    Each change's ``cause`` is the bot or a person, based on the page's latest event since the first
    snapshot. If there is no event, a restriction removed after its expiry is marked ``expired``.
    """

    def project_snapshot(restrictions: DataFrame, prefix: str) -> DataFrame:
        fields = (
            F.col(f"pr_{field}").alias(f"{prefix}_{field}")
            for field in ("level", "expiry")
        )
        return restrictions.select(
            "pr_page", "pr_type", F.struct(*fields).alias(prefix)
        )

    events = protection_events(
        filter_log_since(audit_log, snapshot_times[0] + timedelta(seconds=1))
    )
    page_events = events.select(
        F.col("page_id").alias("pr_page"), *EVENT_ORDER, "actor_id"
    )
    latest_events = top_row_per_key(
        with_bot_flag(page_events, actors, policy.account), ["pr_page"], EVENT_ORDER
    )

    old, new, by_bot, expiry = map(F.col, ("old", "new", "by_bot", "old.old_expiry"))
    is_expired = expiry.rlike(r"\A[0-9]{14}\z") & (
        expiry <= f"{datetime_to_stamp(snapshot_times[1]):014d}"
    )
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("altered")
    )
    cause = (
        F.when(by_bot, "bot")
        .when(~by_bot, "person")
        .when(new.isNull() & is_expired, "expired")
    )
    return (
        project_snapshot(before, "old")
        .join(project_snapshot(after, "new"), ["pr_page", "pr_type"], "full")
        .filter(~old.eqNullSafe(new))
        .join(latest_events, "pr_page", "left")
        .withColumns({"change": change, "cause": cause.otherwise("unexplained")})
        .select("pr_page", "pr_type", "change", "old.*", "new.*", "log_id", "cause")
    )
