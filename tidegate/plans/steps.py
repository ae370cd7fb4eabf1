"""Queries that expose each intermediate result of a run, for tracing how a decision was made.

The queries are listed in execution order. Each takes a Spark session and the tables directory,
uses the default policy unless noted otherwise, and writes no output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.operators import (
    checks,
    classify,
    events,
    gates,
    legacy,
    protection,
    summary,
    usage,
)
from tidegate.operators.bloom import build_key_prefilter
from tidegate.operators.joins import flag_listed
from tidegate.operators.ordering import with_row_numbers
from tidegate.operators.queries import (
    TWO_SITES,
    load_classified_items,
    lookup_item_state,
)
from tidegate.operators.subscribers import count_subscribers
from tidegate.plans.inputs import RunInputs
from tidegate.plans.queries import DECISION_VIEW, outcome_counts
from tidegate.plans.reconcile import check_all_candidates, reconcile
from tidegate.policy import ADD, DEFAULT_RUN_TIME, LIFT, DEFAULT_POLICY, Policy
from tidegate.sources.payloads import blacklist_entries, parse_site_totals
from tidegate.sources.tables import Tables
from tidegate.storage import materialize


def decode_log_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full audit log with binary columns decoded to strings and timestamps."""
    tables = Tables(spark, tables_dir)
    return events.decode_log(tables.audit_log, tables.actors)


def filter_audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the audit log events that set or modify an item's protection."""
    return events.protection_events(
        Tables(spark, tables_dir).audit_log, protection.PROTECT_OR_MODIFY
    )


def filter_target_restrictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the restrictions that match the policy's target restriction."""
    return Tables(spark, tables_dir).page_restrictions.filter(
        protection.is_target(DEFAULT_POLICY.target)
    )


def restriction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return who set or modified each target restriction, and when."""
    tables = Tables(spark, tables_dir)
    return protection.restriction_history(
        tables.audit_log, tables.page_restrictions, tables.actors
    )


def latest_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest legacy list entry for each item."""
    return legacy.latest_entries(Tables(spark, tables_dir).legacy_protections)


def latest_protect_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each item's latest protect event, which a legacy entry must reference."""
    tables = Tables(spark, tables_dir)
    return legacy.latest_protect_events(tables.audit_log, tables.actors)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop usage rows with a null item ID or usage count."""
    return usage.complete_rows(Tables(spark, tables_dir).usage_snapshots)


def filter_usage_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return items between the lift and add thresholds, whose protection is left unchanged."""
    current_usage = usage.current_usage(Tables(spark, tables_dir).usage_snapshots)
    return usage.filter_usage_range(
        current_usage, DEFAULT_POLICY.lift_threshold, DEFAULT_POLICY.add_threshold
    )


def managed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return protected items that are owned by the job or on the legacy list."""
    return _item_set(spark, tables_dir, "managed")


def other_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return items that users protected for reasons unrelated to the job."""
    return _item_set(spark, tables_dir, "other")


def to_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return unprotected qualifying items, sorted by descending usage."""
    return _item_set(spark, tables_dir, "to_add")


def to_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return managed items with usage missing or below the lift threshold, by descending usage."""
    return _item_set(spark, tables_dir, "to_lift")


def in_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return managed items that no longer qualify but stay protected, by descending usage."""
    return _item_set(spark, tables_dir, "in_cooldown")


def already_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return qualifying items that users have already protected for other reasons."""
    return _item_set(spark, tables_dir, "already_set")


def set_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row with the sizes of the usage list, item sets, legacy list and blacklist."""
    tables = Tables(spark, tables_dir)
    counts = classify.count_item_sets(load_classified_items(tables))
    return counts.withColumns(RunInputs.from_tables(tables).list_sizes())


def sort_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the add, lift and cooldown items by descending usage within each action."""
    items = load_classified_items(Tables(spark, tables_dir)).select(
        "action", "qid", "usage_count"
    )
    items_to_rank = items.filter(F.col("action").isin(ADD, LIFT, classify.COOLDOWN))
    return with_row_numbers(
        items_to_rank, ["action"], classify.usage_desc_order()
    ).drop("group_size")


def processing_order(
    spark: SparkSession, tables_dir: str, cap: int | None = None
) -> DataFrame:
    """Return each candidate's position in the processing order of a run without size limits."""
    candidates = classify.candidates(
        load_classified_items(Tables(spark, tables_dir))
    ).drop("username")
    return gates.cap_candidates(candidates, Policy(hard_limit=cap))


def hard_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the candidates processed by a trial run capped at ten attempts per direction."""
    return processing_order(spark, tables_dir, cap=10)


def flag_blacklisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag add candidates that are on the blacklist."""
    entries = blacklist_entries(Tables(spark, tables_dir).blacklist_docs)
    return flag_listed(to_add(spark, tables_dir), entries, "blacklisted")


def flag_low_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag add candidates with fewer than two subscribing sites."""
    items = materialize(to_add(spark, tables_dir), "to-add")
    responses = build_key_prefilter(items.select("qid"), "qid")(
        Tables(spark, tables_dir).subscriber_responses
    )
    return checks.flag_few_subscribers(items, count_subscribers(responses), TWO_SITES)


def compare_restriction_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each item's restrictions meet the precondition for an add or a lift."""
    return lookup_item_state(spark, tables_dir).select(
        "qid", "is_unprotected", "is_semiprotected"
    )


def edit_restriction_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the restrictions each item would have after an add or a lift."""
    return lookup_item_state(spark, tables_dir).select("qid", "after_add", "after_lift")


def decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the check outcome, page and account for every lift and add candidate."""
    outcomes = check_all_candidates(RunInputs.from_tables(Tables(spark, tables_dir)))
    return outcomes.drop("verified", "found_restrictions")


def gated_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the decisions the weekly run would make, with size limits applied."""
    result = reconcile(RunInputs.from_tables(Tables(spark, tables_dir)))
    return result.decisions.select(*DECISION_VIEW, "username", "page_id")


def outcome_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the report's counts for the outcomes that occur, sorted by direction and check order."""
    visible_counts = outcome_counts(spark, tables_dir).filter("shown")
    return visible_counts.select("direction", "ordinal", "label", "cases").orderBy(
        "direction", "ordinal"
    )


def cooldown_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the report's full cooldown list, paginated at 1,000 links per page."""
    return summary.cooldown_pages(load_classified_items(Tables(spark, tables_dir)))


def format_summary_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the run time and the percentage of qualifying items for the report."""
    tables = Tables(spark, tables_dir)
    total = summary.get_latest_total(
        parse_site_totals(tables.site_stats_responses)
    ).scalar()
    qualifying = usage.filter_usage_range(
        usage.current_usage(tables.usage_snapshots), DEFAULT_POLICY.add_threshold
    )
    return qualifying.select(F.count("*").alias("items")).select(
        summary.format_run_time(DEFAULT_RUN_TIME).alias("run_time"),
        summary.format_percent(F.col("items"), total).alias("percent_text"),
    )


def _item_set(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return classify.ITEM_SETS[name].of(load_classified_items(Tables(spark, tables_dir)))
