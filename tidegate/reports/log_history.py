"""Audit log reports on historical protection coverage, latency and account activity."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.functions.log_fields import (
    date_to_epoch_seconds,
    stamp_to_date,
    stamp_to_month,
    stamp_to_epoch_seconds,
)
from tidegate.operators.classify import meets_threshold
from tidegate.operators.events import (
    ACTION_COUNTS,
    EVENT_ORDER,
    PROTECT,
    UNPROTECT,
    action_counts,
    filter_log_since,
    protection_events,
    with_bot_flag,
    with_username,
)
from tidegate.operators.history import SnapshotCalendar, usage_series, week_on_week
from tidegate.operators.joins import lookup
from tidegate.operators.ordering import Timelines, with_row_numbers
from tidegate.operators.spells import get_interval_boundaries
from tidegate.operators.usage import filter_usage_range, usage_by_date
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.storage import materialize


def count_daily_protections(audit_log: DataFrame) -> DataFrame:
    """Count the protection intervals opened, closed and still open on each day.

    The result covers every day from the start of the first interval to the last change.
    """
    day, opens = F.col("day"), F.col("opens")
    daily_counts = (
        get_interval_boundaries(audit_log)
        .groupBy(stamp_to_date(F.col("log_ts")).alias("day"))
        .agg(F.count_if(opens).alias("opened"), F.count_if(~opens).alias("closed"))
    )
    # An unpartitioned window is safe with one row per day. Days without changes are forward-filled.
    day_window = Window.orderBy(day)
    running_totals = daily_counts.withColumns(
        {
            "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(day_window),
            "until": F.ifnull(F.date_sub(F.lead(day).over(day_window), 1), day),
        }
    )
    has_changes = F.col("log_date") == day
    return running_totals.withColumn(
        "log_date", F.explode(F.sequence(day, "until"))
    ).select(
        "log_date",
        F.when(has_changes, F.col("opened")).otherwise(0).alias("opened"),
        F.when(has_changes, F.col("closed")).otherwise(0).alias("closed"),
        "open_at_end",
    )


def compute_protection_coverage(
    audit_log: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of qualifying items protected at the start of each snapshot date.

    An item is protected at a given time if its latest prior event is not an unprotect. Only the
    last event between two snapshots matters, so the snapshot count bounds the events kept per item.
    """
    calendar = SnapshotCalendar.of(snapshots)
    slot = F.col("slot")
    is_protected = F.max_by(F.col("log_action") != UNPROTECT, F.struct(*EVENT_ORDER))
    last_events = _aggregate_per_slot(
        protection_events(audit_log), calendar, is_protected
    )
    latest_prior_event = F.array_max(
        F.filter("per_slot", lambda event: event["slot"] < slot)
    )
    covered = F.col("covered")
    coverage_stats = (
        usage_series(filter_usage_range(snapshots, policy.add_threshold), calendar)
        .join(last_events, "qid", "left")
        .select("per_slot", F.posexplode("series").alias("slot", "usage"))
        .filter(F.col("usage").isNotNull())
        .withColumn("covered", F.ifnull(latest_prior_event["value"], F.lit(False)))
        .groupBy(slot)
        .agg(
            F.count("*").alias("qualifying_items"),
            F.count_if(covered).alias("covered_items"),
            F.sum(F.when(~covered, F.col("usage"))).alias("exposed_usage"),
        )
    )
    per_snapshot = (
        calendar.table(snapshots.sparkSession)
        .join(coverage_stats, "slot", "left")
        .fillna(0)
    )
    return per_snapshot.select(
        "snapshot_date",
        "qualifying_items",
        "covered_items",
        F.try_divide("covered_items", "qualifying_items").alias("coverage"),
        "exposed_usage",
    )


def compute_protection_delays(
    audit_log: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the delay until the next protect event for each snapshot's newly qualifying items.

    The median is exact. It uses a distributed sort, so no task holds all delays for a snapshot.
    """
    calendar = SnapshotCalendar.of(snapshots)
    slot = F.col("slot")
    delay = F.col("delay")
    protect_events = protection_events(
        _filter_since_first_snapshot(audit_log, calendar), [PROTECT]
    )
    first_protect_times = _aggregate_per_slot(
        protect_events, calendar, F.min(stamp_to_epoch_seconds(F.col("log_ts")))
    )
    next_protect_time = F.array_min(
        F.filter("per_slot", lambda event: event["slot"] >= slot)
    )["value"]
    delay_seconds = next_protect_time - date_to_epoch_seconds(calendar.date_at(slot))
    qualifying = filter_usage_range(snapshots, policy.add_threshold)
    newly_qualifying = (
        week_on_week(
            usage_series(qualifying, calendar).join(first_protect_times, "qid", "left")
        )
        .filter(F.col("new_usage").isNotNull() & F.col("old_usage").isNull())
        .select(slot, "qid", delay_seconds.alias("delay"))
        .withColumn("served", delay.isNotNull())
    )
    is_median_row = (F.col("position") * 2 - F.col("group_size")).between(0, 2)
    delay_stats = (
        with_row_numbers(newly_qualifying, ["slot", "served"], ["delay", "qid"])
        .groupBy(slot)
        .agg(
            F.count("*").alias("newcomers"),
            F.count(delay).alias("protected_later"),
            F.avg(F.when(is_median_row, delay)).alias("median_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )
    later_snapshots = calendar.table(snapshots.sparkSession).filter(slot > 0)
    per_snapshot = later_snapshots.join(delay_stats, "slot", "left").drop("slot")
    return per_snapshot.fillna(0, ["newcomers", "protected_later"])


def find_ownership_changes(
    audit_log: DataFrame, actors: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find events that transferred an active protection from the bot to a person, or vice versa."""
    events = with_bot_flag(
        protection_events(audit_log).drop("page_id"), actors, policy.account
    )
    timelines = Timelines.of(events, "qid", EVENT_ORDER)
    event_pairs = timelines.with_previous(
        "log_id", "log_action", "log_ts", "actor_id", "by_bot"
    ).rows()
    previous = F.col("previous")
    by_bot = F.col("by_bot")
    remains_protected = (F.col("log_action") != UNPROTECT) & (
        previous["log_action"] != UNPROTECT
    )
    elapsed_seconds = stamp_to_epoch_seconds(F.col("log_ts")) - stamp_to_epoch_seconds(
        previous["log_ts"]
    )
    return event_pairs.filter(
        remains_protected & (by_bot != previous["by_bot"])
    ).select(
        "log_id",
        "qid",
        previous["log_id"].alias("previous_log_id"),
        F.when(by_bot, "to_bot").otherwise("to_person").alias("handover"),
        F.when(by_bot, previous["actor_id"])
        .otherwise(F.col("actor_id"))
        .alias("person_id"),
        elapsed_seconds.alias("seconds_between"),
    )


def check_policy_compliance(
    audit_log: DataFrame,
    actors: DataFrame,
    snapshots: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Check each past bot action against the policy, using the usage snapshot as of its date."""
    calendar = SnapshotCalendar.of(snapshots)
    events = protection_events(
        _filter_since_first_snapshot(audit_log, calendar), [PROTECT, UNPROTECT]
    )
    snapshot_date = calendar.date_at(calendar.slot_on(stamp_to_date(F.col("log_ts"))))
    bot_events = with_bot_flag(events, actors, policy.account).filter("by_bot")
    changes = bot_events.select(
        "log_id", "qid", "log_action", snapshot_date.alias("snapshot_date")
    )
    usage = F.col("usage_count")
    compliant = F.when(
        F.col("log_action") == PROTECT, meets_threshold(usage, policy.add_threshold)
    ).otherwise(~meets_threshold(usage, policy.lift_threshold))
    changes_with_usage = lookup(
        changes, usage_by_date(snapshots), ["snapshot_date", "qid"], "left"
    )
    return changes_with_usage.select(
        *changes.columns, usage, compliant.alias("compliant")
    )


def compute_monthly_activity(audit_log: DataFrame, actors: DataFrame) -> DataFrame:
    """Compute each account's monthly protection event counts, share of the total and rank.

    Ranks are derived from a histogram of event counts. A month has few distinct counts regardless
    of how many accounts it has, which avoids sorting the accounts themselves.
    """
    account_stats = materialize(
        protection_events(audit_log)
        .groupBy(stamp_to_month(F.col("log_ts")).alias("log_month"), "actor_id")
        .agg(
            *action_counts(),
            F.count_distinct("qid").alias("item_count"),
            F.count("*").alias("events"),
        ),
        "accounts",
    )
    month_window = Window.partitionBy("log_month")
    events = F.col("events")
    count = F.col("count")
    histogram = account_stats.groupBy("log_month", "events").count()
    ranked = histogram.select(
        "log_month",
        "events",
        (events / F.sum(events * count).over(month_window)).alias("month_share"),
        (F.sum(count).over(month_window.orderBy(events.desc())) - count + 1).alias(
            "month_rank"
        ),
    )
    stats_with_username = with_username(account_stats, actors, "left")
    return lookup(stats_with_username, ranked, ["log_month", "events"]).select(
        "log_month",
        "actor_id",
        "username",
        *ACTION_COUNTS,
        "item_count",
        "month_share",
        "month_rank",
    )


def _filter_since_first_snapshot(
    audit_log: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Filter the audit log to events on or after the first snapshot date."""
    if not calendar:
        return audit_log.filter(F.lit(False))
    return filter_log_since(audit_log, datetime.combine(calendar.dates[0], time.min))


def _aggregate_per_slot(
    events: DataFrame, calendar: SnapshotCalendar, agg_expr: Column
) -> DataFrame:
    """Evaluate ``agg_expr`` per item and snapshot period into one ``per_slot`` array per item."""
    slot = calendar.slot_on(stamp_to_date(F.col("log_ts"))).alias("slot")
    slot_values = events.groupBy("qid", slot).agg(agg_expr.alias("value"))
    return slot_values.groupBy("qid").agg(
        F.collect_list(F.struct("slot", "value")).alias("per_slot")
    )
