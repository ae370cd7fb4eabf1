"""Determine which items are protected and who owns each protection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions import restriction_state
from tidegate.operators.events import (
    EVENT_ORDER,
    MODIFY,
    PROTECT,
    protection_events,
    with_username,
)
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.legacy import latest_entries, matches_event
from tidegate.operators.ordering import top_row_per_key
from tidegate.policy import ADD, LIFT, DEFAULT_POLICY, Policy, Restriction

# Actions that make the acting account the owner of a protection.
PROTECT_OR_MODIFY = (PROTECT, MODIFY)


def is_target(target: Restriction) -> Column:
    """Return whether a row of the restriction table matches ``target`` exactly."""
    return (
        (F.col("pr_type") == target.kind)
        & (F.col("pr_level") == target.level)
        & (F.col("pr_expiry") == target.expiry)
    )


def is_trusted(policy: Policy) -> Column:
    """Return whether ``username`` is an account whose protections the job may lift. Never null."""
    return F.ifnull(F.col("username").isin(*policy.trusted_accounts), F.lit(False))


def restriction_history(
    audit_log: DataFrame,
    restrictions: DataFrame,
    actors: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return protect and modify events for pages that currently have the target restriction.

    Events by unknown actors are excluded.
    """
    events_df = protection_events(audit_log, PROTECT_OR_MODIFY)
    skew = SkewProfile(events_df, "page_id", "actor_id")
    target_events_df = lookup(
        events_df, _target_pages(restrictions, policy), "page_id", skew=skew
    )
    enriched_df = with_username(target_events_df, actors, skew=skew)
    return enriched_df.select("log_id", "page_id", "qid", "log_ts", "username")


def protected_items(
    audit_log: DataFrame,
    restrictions: DataFrame,
    actors: DataFrame,
    legacy: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    verify: bool = False,
) -> DataFrame:
    """Return one row per protected item, with its latest protect or modify event.

    An item is ``managed`` if that event is from a trusted account or the item is on the legacy
    list. A user who modifies the job's protection of a non-legacy item therefore takes ownership.

    With ``verify``, the same log scan also computes whether the item's legacy entry is
    ``verified``. This requires the protect events of legacy items across all of their pages.
    """
    events_df = protection_events(audit_log, PROTECT_OR_MODIFY)
    skew = SkewProfile(events_df, "page_id", "qid", "actor_id")
    entries_df = latest_entries(legacy).select(
        "qid", F.struct("log_id", "admin_name").alias("entry")
    )
    has_target = F.col("has_target")
    is_protect = F.col("log_action") == PROTECT

    # Only the latest event per item, page, actor and action can affect the result.
    deduped_df = top_row_per_key(
        events_df, ["qid", "page_id", "actor_id", "log_action"], EVENT_ORDER
    )
    pages_df = _target_pages(restrictions, policy)
    flagged_df = lookup(
        deduped_df,
        pages_df,
        "page_id",
        "left" if verify else "inner",
        skew,
        recurring=True,
    )
    relevant_df = lookup(
        flagged_df, entries_df, "qid", "left", skew, recurring=True
    ).filter(has_target | (is_protect & F.col("entry").isNotNull()))
    event = F.struct(*EVENT_ORDER, "username")
    latest_df = (
        with_username(relevant_df, actors, skew=skew, recurring=True)
        .groupBy("qid")
        .agg(
            F.max(F.when(has_target, event)).alias("touch"),
            F.max(F.when(is_protect, event)).alias("protect"),
            F.max("entry").alias("entry"),
        )
    )
    is_managed = is_trusted(policy) | F.col("entry").isNotNull()
    verified_cols = (
        [matches_event(F.col("entry"), F.col("protect")).alias("verified")]
        if verify
        else []
    )
    return (
        latest_df.filter(F.col("touch").isNotNull())
        .select("qid", "touch.*", "protect", "entry")
        .select(
            "qid",
            "log_id",
            "log_ts",
            "username",
            is_managed.alias("managed"),
            *verified_cols,
        )
    )


def _target_pages(restrictions: DataFrame, policy: Policy) -> DataFrame:
    return restrictions.filter(is_target(policy.target)).select(
        F.col("pr_page").alias("page_id"), F.lit(True).alias("has_target")
    )


def select_ownership_events(events: DataFrame) -> DataFrame:
    """Reduce materialized protect and modify events to those that can still determine ownership.

    Keeps the latest event per item and page (``newest_on_page``) and the latest protect event per
    item (``newest_protect``). A run makes the same decisions on this subset as on all events,
    regardless of later restriction changes. Incremental and single-pass reduction are equivalent.
    """
    page_events_df = events.filter(F.col("page_id").isNotNull())
    protect_events_df = events.filter(F.col("log_action") == PROTECT)
    latest_per_page_df = top_row_per_key(
        page_events_df, ["qid", "page_id"], EVENT_ORDER
    )
    latest_per_item_df = top_row_per_key(protect_events_df, ["qid"], EVENT_ORDER)
    return (
        latest_per_page_df.withColumn("on_page", F.lit(True))
        .unionByName(latest_per_item_df.withColumn("on_page", F.lit(False)))
        .groupBy(*events.columns)
        .agg(F.bool_or("on_page"), ~F.bool_and("on_page"))
        .toDF(*events.columns, "newest_on_page", "newest_protect")
    )


def page_states(restrictions: DataFrame) -> DataFrame:
    """Return a ``state`` map per restricted ``page_id``, with at most one restriction per kind."""
    settings = F.struct(
        F.col("pr_level").alias("level"), F.col("pr_expiry").alias("expiry")
    )
    return restrictions.groupBy(F.col("pr_page").alias("page_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("pr_type", settings))).alias("state")
    )


def item_states(
    item_pages: DataFrame, restrictions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each item's restrictions as text: current, after an add and after a lift."""
    state = F.ifnull("state", restriction_state.no_restrictions())
    target = policy.target
    format_state = restriction_state.format_restrictions
    return item_pages.join(page_states(restrictions), "page_id", "left").select(
        "qid",
        "is_redirect",
        format_state(state).alias("restrictions"),
        restriction_state.is_unrestricted(state).alias("is_unprotected"),
        restriction_state.has_only_restriction(state, target).alias("is_semiprotected"),
        format_state(restriction_state.upsert_restriction(state, target)).alias(
            "after_add"
        ),
        format_state(restriction_state.remove_restriction(state, target.kind)).alias(
            "after_lift"
        ),
    )


def detect_state_drift(
    item_pages: DataFrame,
    before: DataFrame,
    after: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return items whose restrictions differ between two snapshots, with both states as text.

    ``open_to_before`` and ``open_to_after`` hold the direction, if any, whose restriction check the
    item passes. They show which planned changes the drift has invalidated.
    """

    def build_state_columns(side: str) -> list[Column]:
        state = F.ifnull(side, restriction_state.no_restrictions())
        is_unrestricted = restriction_state.is_unrestricted(state)
        target = policy.target
        direction = F.when(is_unrestricted, ADD).when(
            restriction_state.has_only_restriction(state, target), LIFT
        )
        text = restriction_state.format_restrictions(state)
        return [text.alias(f"restrictions_{side}"), direction.alias(f"open_to_{side}")]

    return (
        item_pages.join(
            page_states(before).toDF("page_id", "before"), "page_id", "left"
        )
        .join(page_states(after).toDF("page_id", "after"), "page_id", "left")
        .select(
            "qid",
            "page_id",
            *build_state_columns("before"),
            *build_state_columns("after"),
        )
        .filter(F.col("restrictions_before") != F.col("restrictions_after"))
    )
