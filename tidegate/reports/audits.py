"""Audit reports on gaps in current protection coverage and inconsistent records."""

from __future__ import annotations

import string
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.operators.checks import SAVE_FAILED
from tidegate.operators.classify import UNPROTECTED
from tidegate.operators.events import EVENT_ORDER, UNPROTECT, protection_events
from tidegate.operators.joins import flag_listed
from tidegate.operators.ordering import top_n_per_group, top_row_per_key
from tidegate.operators.usage import filter_usage_range
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.storage import materialize

# Usage band names mapped to their inclusive lower bounds.
_USAGE_BANDS = {"10000_up": 10_000, "1000_9999": 1000, "500_999": 500, "300_499": 300}
_ALL = "all"

# Full-width letters and digits are at a fixed Unicode offset from their ASCII equivalents.
_ASCII_ALPHANUMERIC = string.ascii_letters + string.digits
_FULL_WIDTH_ALPHANUMERIC = "".join(
    chr(ord(character) + 0xFEE0) for character in _ASCII_ALPHANUMERIC
)


def find_log_mismatches(
    audit_log: DataFrame, restrictions: DataFrame, item_pages: DataFrame
) -> DataFrame:
    """Return pages whose restrictions and latest log event disagree, with the ``problem`` type."""
    events = protection_events(audit_log).select("page_id", "log_action", *EVENT_ORDER)
    latest_events = top_row_per_key(events, ["page_id"], EVENT_ORDER)
    restricted_pages = restrictions.groupBy(F.col("pr_page").alias("page_id")).count()
    is_restricted = F.col("count").isNotNull()
    latest_action = F.col("log_action")
    problem = (
        F.when(is_restricted & F.col("qid").isNull(), "no_item")
        .when(is_restricted & latest_action.isNull(), "unlogged")
        .when(is_restricted & (latest_action == UNPROTECT), "logged_unprotected")
        .when(~is_restricted & (latest_action != UNPROTECT), "lapsed")
    )
    return (
        item_pages.join(restricted_pages, "page_id", "full")
        .join(latest_events, "page_id", "left")
        .select(
            "page_id",
            "qid",
            problem.alias("problem"),
            F.col("log_id").alias("last_log_id"),
        )
        .filter(F.col("problem").isNotNull())
    )


def classify_blacklist_entries(
    blacklist: DataFrame,
    classified: DataFrame,
    item_pages: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify each blacklisted ID as stale, already protected, blocking an add, or idle."""
    entry_counts = blacklist.groupBy("qid").agg(F.count("*").alias("entries"))
    status = (
        F.when(F.col("page_id").isNull(), "no_item")
        .when(F.col("username") == policy.account, "protected_by_bot")
        .when(F.col("state") != UNPROTECTED, "protected_by_person")
        .when(F.col("usage_count") >= policy.add_threshold, "blocking")
        .otherwise("idle")
    )
    enriched = entry_counts.join(classified, "qid", "left").join(
        item_pages, "qid", "left"
    )
    return enriched.select("qid", "entries", "usage_count", status.alias("status"))


def compute_band_coverage(classified: DataFrame) -> DataFrame:
    """Aggregate item counts and usage by usage band and state, with subtotals labeled "all"."""
    usage = F.col("usage_count")
    band = F.coalesce(
        *(
            F.when(usage >= lower_bound, name)
            for name, lower_bound in _USAGE_BANDS.items()
        ),
        F.when(usage.isNull(), "missing").otherwise("under_300"),
    )
    # Pre-aggregate before the cube, which would otherwise expand every item into four rows.
    aggregated = classified.groupBy(band.alias("band"), "state").agg(
        F.count("*").alias("items"), F.sum(F.ifnull(usage, F.lit(0))).alias("usage")
    )
    band_total = F.max("item_count").over(Window.partitionBy("band"))
    return (
        aggregated.cube("band", "state")
        .agg(F.sum("items").alias("item_count"), F.sum("usage").alias("usage_sum"))
        .fillna(_ALL)
        .withColumn("share_of_band", F.col("item_count") / band_total)
    )


def compute_exposure_by_site(
    item_sites: DataFrame, classified: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the unprotected qualifying items each site uses, and identify the most used one."""
    is_exposed = F.col("state") == UNPROTECTED
    qualifying = filter_usage_range(classified, policy.add_threshold)
    top_exposed = F.min(F.when(is_exposed, F.struct(-F.col("usage_count"), "qid")))
    return (
        item_sites.join(qualifying, "qid", "left")
        .select("qid", "usage_count", "state", F.explode("sites").alias("site"))
        .groupBy("site")
        .agg(
            F.count("*").alias("item_count"),
            F.count("state").alias("qualifying_items"),
            F.count_if(is_exposed).alias("exposed_items"),
            F.try_divide(F.count_if(is_exposed), F.count("state")).alias(
                "exposed_share"
            ),
            top_exposed["qid"].alias("top_exposed_qid"),
        )
    )


def find_expiring_protections(
    restrictions: DataFrame,
    item_pages: DataFrame,
    usage: DataFrame,
    run_time: datetime,
    horizon: timedelta = timedelta(days=90),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return qualifying items whose restrictions have all expired or will within ``horizon``.

    The job skips items that have any restriction, so these stay unprotected from ``free_from``
    until the first run after the expired row is purged.
    """
    expiry = F.col("pr_expiry")
    expiry_ts = F.when(expiry.rlike(r"\A[0-9]{14}\z"), expiry.try_cast("long"))
    expiring_pages = (
        restrictions.select(
            F.col("pr_page").alias("page_id"), expiry_ts.alias("ends_at")
        )
        .groupBy("page_id")
        .agg(
            F.max("ends_at").alias("free_from"),
            F.bool_and(F.isnotnull("ends_at")).alias("ends"),
        )
        .filter(
            F.col("ends")
            & (F.col("free_from") <= datetime_to_stamp(run_time + horizon))
        )
    )
    is_expired = F.col("free_from") <= datetime_to_stamp(run_time)
    return (
        item_pages.join(expiring_pages, "page_id")
        .join(filter_usage_range(usage, policy.add_threshold), "qid")
        .select("qid", "usage_count", "free_from", is_expired.alias("overdue"))
    )


def compute_redirected_usage(
    resolved_redirects: DataFrame,
    usage: DataFrame,
    protected: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate redirect usage by target item.

    An item is flagged as ``overlooked`` if it is unprotected and reaches the add threshold only
    when its redirected usage is included.
    """
    usage_count = F.ifnull("usage_count", F.lit(0))
    redirect_totals = (
        resolved_redirects.filter(F.col("final_qid").isNotNull())
        .join(usage, "qid", "left")
        .groupBy(F.col("final_qid").alias("qid"))
        .agg(
            F.count("*").alias("redirects"),
            F.sum(usage_count).alias("redirected_usage"),
        )
    )
    shortfall = policy.add_threshold - usage_count
    is_overlooked = (
        (shortfall > 0) & (F.col("redirected_usage") >= shortfall) & ~F.col("protected")
    )
    return flag_listed(
        redirect_totals.join(usage, "qid", "left"), protected, "protected"
    ).select(
        "qid",
        "redirects",
        usage_count.alias("own_usage"),
        "redirected_usage",
        is_overlooked.alias("overlooked"),
    )


def find_mistyped_ids(
    sources: Mapping[str, DataFrame], item_pages: DataFrame
) -> DataFrame:
    """Return the IDs in ``sources`` that match an item only after normalization.

    The job matches IDs exactly, so a mistyped blacklist entry has no effect and a mistyped usage
    row makes its item appear unused. ``meant_qid`` is the normalized ID: trimmed, uppercased and
    with full-width characters converted to ASCII.
    """
    source_ids = [
        df.select(F.lit(name).alias("source"), "qid") for name, df in sources.items()
    ]
    uppercase_qid = F.translate(
        "qid",
        _ASCII_ALPHANUMERIC + _FULL_WIDTH_ALPHANUMERIC,
        _ASCII_ALPHANUMERIC.upper() * 2,
    )
    normalized_qid = F.regexp_replace(uppercase_qid, r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    candidates = (
        reduce(DataFrame.unionByName, source_ids)
        .withColumn("meant_qid", normalized_qid)
        .filter(F.col("meant_qid") != F.col("qid"))
        .groupBy("source", "qid", "meant_qid")
        .agg(F.count("*").alias("entries"))
    )
    unmatched = candidates.join(item_pages, "qid", "left_anti")
    valid_ids = item_pages.select(F.col("qid").alias("meant_qid"))
    return unmatched.join(valid_ids, "meant_qid", "left_semi").select(
        *candidates.columns
    )


def find_refused_changes(outcomes: DataFrame, failures: DataFrame) -> DataFrame:
    """Return changes that pass every check but are rejected by the site, with failure statistics.

    These recur in every run, count towards its size limits and require manual intervention.
    """
    failure_stats = failures.groupBy("qid").agg(
        F.count_distinct("failed_at").alias("refusals"),
        F.min("failed_at").alias("first_refused_at"),
        F.max(F.struct("failed_at", "error_text")).alias("last"),
    )
    return (
        outcomes.filter(F.col("outcome") == SAVE_FAILED)
        .join(failure_stats, "qid")
        .select(
            "qid",
            "direction",
            "usage_count",
            "refusals",
            "first_refused_at",
            F.col("last.failed_at").alias("last_refused_at"),
            F.col("last.error_text").alias("last_error"),
        )
    )


def stratified_sample(outcomes: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a deterministic sample stratified by direction and outcome, with sampling weights.

    Within each stratum, the candidates whose IDs have the smallest SHA-256 digests are selected.
    """
    strata = ["direction", "outcome"]
    population = materialize(outcomes.select("qid", *strata, "usage_count"), "outcomes")
    stratum_sizes = population.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    sampled = top_n_per_group(population, strata, [F.sha2("qid", 256)], per_stratum)
    return sampled.join(stratum_sizes, strata).select(
        *population.columns, "stratum_size", weight.alias("weight")
    )
