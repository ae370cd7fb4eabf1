"""Validation checks that an item must pass before its protection is changed."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions import restriction_state
from tidegate.operators.classify import meets_threshold
from tidegate.operators.joins import flag_listed
from tidegate.operators.protection import is_trusted, page_states
from tidegate.operators.sizing import hint_recurring_join
from tidegate.policy import ADD, LIFT, DEFAULT_POLICY, Policy

SUCCESSFUL = "successful"
SAVE_FAILED = "savefailed"

# Outcome codes and labels for each direction, in evaluation and reporting order.
OUTCOMES = {
    ADD: {
        "belowlimit": "usage is below the add threshold",
        "blacklisted": "the blacklist names the item",
        "belowsubscribedprojects": "too few sites use the item",
        "itemnotexists": "there is no such item",
        "itemisredirect": "the item redirects to another",
        "itemhassomeprotection": "the page has a restriction already",
        "couldntchangetosemiprotection": "the add would not give the intended restriction",
        SAVE_FAILED: "the site refused the write",
        SUCCESSFUL: "protection added",
    },
    LIFT: {
        "overlimit": "usage reaches the add threshold",
        "notwhitelisted": "the protection is not the job's to lift",
        "itemnotexists": "there is no such item",
        "itemisredirect": "the item redirects to another",
        "itemisnotsemiprotected": "the page's restrictions are not just the one that the job sets",
        "couldntremoveprotection": "the lift would leave a restriction behind",
        SAVE_FAILED: "the site refused the write",
        SUCCESSFUL: "protection lifted",
    },
}


@dataclass(frozen=True)
class CheckInputs:
    """Reference tables used by the checks. Omitted lists are treated as empty.

    Attributes:
        item_pages: Existing items.
        restrictions: All recorded restrictions. These may be more recent than the ones used to
            select the candidates.
        blacklist: The ``qid`` of items that must never be protected.
        failures: The ``qid`` of items for which the site rejects writes.
        subscribers: ``subscribers`` per ``qid``. Required if the policy sets ``min_subscribers``.
    """

    item_pages: DataFrame
    restrictions: DataFrame
    blacklist: DataFrame | None = None
    failures: DataFrame | None = None
    subscribers: DataFrame | None = None


def check_items(
    items: DataFrame,
    inputs: CheckInputs,
    policy: Policy = DEFAULT_POLICY,
    skip_checks: Collection[str] = (),
) -> DataFrame:
    """Add each item's ``page_id`` and ``outcome``: its first failed check, or ``SUCCESSFUL``.

    ``items`` has one row per ``qid``, with ``direction``, ``usage_count``, the ``username`` that
    set its protection and whether its legacy entry is ``verified``. The last three are nullable.
    If an item fails because of its page's restrictions, ``found_restrictions`` lists them. Checks
    whose outcome codes are in ``skip_checks`` always pass.
    """
    enriched = flag_listed(items, inputs.blacklist, "blacklisted")
    enriched = flag_listed(
        enriched, None if policy.dry_run else inputs.failures, "refused"
    )
    enriched = flag_few_subscribers(enriched, inputs.subscribers, policy)
    enriched = _with_page_state(enriched, inputs)
    conditions = _failure_conditions(policy)
    overrides = dict.fromkeys(skip_checks, F.lit(False))
    add_code, lift_code = (
        _first_failed_check(d, conditions[d] | overrides) for d in (ADD, LIFT)
    )
    outcome = F.when(F.col("direction") == ADD, add_code).otherwise(lift_code)
    restriction_failed = F.col("outcome").isin(
        "itemhassomeprotection", "itemisnotsemiprotected"
    )
    found = F.when(
        restriction_failed, restriction_state.format_restrictions(F.col("restrictions"))
    )
    checked = enriched.withColumn("outcome", outcome)
    return checked.select(
        *items.columns, "page_id", "outcome", found.alias("found_restrictions")
    )


def flag_few_subscribers(
    items: DataFrame, subscribers: DataFrame | None, policy: Policy
) -> DataFrame:
    """Add the ``few_subscribers`` flag. Missing subscriber counts are treated as zero."""
    if policy.min_subscribers is None:
        return items.withColumn("few_subscribers", F.lit(False))
    if subscribers is None:
        raise ValueError("A policy with min_subscribers needs subscriber responses")
    joined = items.join(
        hint_recurring_join(subscribers.select("qid", "subscribers")), "qid", "left"
    )
    joined = joined.fillna(0, "subscribers")
    return joined.withColumn(
        "few_subscribers", F.col("subscribers") < policy.min_subscribers
    )


def _with_page_state(items: DataFrame, inputs: CheckInputs) -> DataFrame:
    """Join each item to its page and all of the page's ``restrictions``."""
    states = hint_recurring_join(
        page_states(inputs.restrictions).toDF("pr_page", "restrictions")
    )
    pages = hint_recurring_join(
        inputs.item_pages.select("qid", "page_id", "is_redirect")
    )
    # Replace null join keys to avoid skew. Any value is safe: missing items fail an earlier check.
    join_key = F.ifnull("page_id", F.xxhash64("qid"))
    joined = items.join(pages, "qid", "left").join(
        states, join_key == F.col("pr_page"), "left"
    )
    restrictions = F.ifnull("restrictions", restriction_state.no_restrictions())
    return joined.withColumn("restrictions", restrictions)


def _failure_conditions(policy: Policy) -> dict[str, dict[str, Column]]:
    """Return the condition for each reachable failure code, by direction.

    Three codes have no condition and exist only for reporting: protection can be lifted from
    redirects, and a change always yields the intended state once the restriction check passes.
    """
    is_high_usage = meets_threshold(F.col("usage_count"), policy.add_threshold)
    is_missing = F.col("page_id").isNull()
    restrictions = F.col("restrictions")
    return {
        ADD: {
            "belowlimit": ~is_high_usage,
            "blacklisted": F.col("blacklisted"),
            "belowsubscribedprojects": F.col("few_subscribers"),
            "itemnotexists": is_missing,
            "itemisredirect": F.col("is_redirect"),
            "itemhassomeprotection": ~restriction_state.is_unrestricted(restrictions),
            SAVE_FAILED: F.col("refused"),
        },
        LIFT: {
            "overlimit": is_high_usage,
            "notwhitelisted": ~(
                is_trusted(policy) | F.col("verified").eqNullSafe(True)
            ),
            "itemnotexists": is_missing,
            "itemisnotsemiprotected": ~restriction_state.has_only_restriction(
                restrictions, policy.target
            ),
            SAVE_FAILED: F.col("refused"),
        },
    }


def _first_failed_check(direction: str, conditions: dict[str, Column]) -> Column:
    failed = [
        F.when(conditions[code], code)
        for code in OUTCOMES[direction]
        if code in conditions
    ]
    return F.coalesce(*failed, F.lit(SUCCESSFUL))
