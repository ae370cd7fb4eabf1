"""Report entry points. Each takes a session and a tables directory and uses the default policy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.chains import resolve_redirects
from tidegate.operators.queries import load_classified_items, load_protected_items
from tidegate.operators.subscribers import count_subscribers, current_sites
from tidegate.operators.usage import current_usage, get_latest_snapshot
from tidegate.plans.inputs import RunInputs
from tidegate.plans.reconcile import check_all_candidates
from tidegate.policy import DEFAULT_RUN_TIME
from tidegate.reports import (
    audits,
    follow_up,
    log_history,
    sketches,
    tuning,
    usage_trends,
)
from tidegate.sources.payloads import blacklist_entries, parse_site_totals
from tidegate.sources.tables import Tables

# The site dumps its tables an hour before each weekly run.
_COPIES_TAKEN_AT = tuple(
    DEFAULT_RUN_TIME + timedelta(weeks=week, hours=-1) for week in (0, 1)
)


def qualifying_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each snapshot's qualifying item count and its share of all items on the site."""
    tables = Tables(spark, tables_dir)
    totals = parse_site_totals(tables.site_stats_responses)
    return usage_trends.compute_qualifying_shares(tables.usage_snapshots, totals)


def usage_band_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the items that crossed a threshold, appeared or disappeared in each snapshot."""
    return usage_trends.detect_band_changes(Tables(spark, tables_dir).usage_snapshots)


def snapshot_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag usage snapshots that are missing, lack a manifest or are truncated."""
    tables = Tables(spark, tables_dir)
    return usage_trends.check_snapshot_health(
        tables.usage_snapshots, tables.snapshot_manifests
    )


def top_usage_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the top 20 usage increases and decreases for each week."""
    return usage_trends.find_top_movers(Tables(spark, tables_dir).usage_snapshots)


def backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how long each item has been pending an add or lift, or has been in cooldown."""
    tables = Tables(spark, tables_dir)
    return usage_trends.compute_waiting_times(
        load_classified_items(tables), tables.usage_snapshots
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the items that would gain, lose or keep protection under other threshold pairs."""
    return tuning.sweep_thresholds(load_classified_items(Tables(spark, tables_dir)))


def subscriber_minimum_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the qualifying items that each subscriber minimum would exclude from protection."""
    tables = Tables(spark, tables_dir)
    subscribers = count_subscribers(tables.subscriber_responses)
    return tuning.sweep_subscriber_minimum(load_classified_items(tables), subscribers)


def cooldown_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much flapping each lift threshold prevents and how much protection it adds."""
    return tuning.sweep_cooldown(Tables(spark, tables_dir).usage_snapshots)


def calibrate_gate_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest size limits of three times the average weekly change and flag weeks above them."""
    return tuning.suggest_limits(Tables(spark, tables_dir).usage_snapshots)


def gated_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the suggested size limits to show which weekly batches would have been held."""
    return tuning.backtest_size_limits(Tables(spark, tables_dir).usage_snapshots)


def capped_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which run first attempts each candidate if runs are capped at 25% of the backlog."""
    return tuning.plan_rollout(_compute_outcomes(spark, tables_dir))


def protected_stock_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the protected items on each day according to the audit log."""
    return log_history.count_daily_protections(Tables(spark, tables_dir).audit_log)


def coverage_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the share of each snapshot's qualifying items that were protected."""
    tables = Tables(spark, tables_dir)
    return log_history.compute_protection_coverage(
        tables.audit_log, tables.usage_snapshots
    )


def protection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the time to protection for each snapshot's newly qualifying items."""
    tables = Tables(spark, tables_dir)
    return log_history.compute_protection_delays(
        tables.audit_log, tables.usage_snapshots
    )


def ownership_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the events that transferred a protection from the bot to a person, or vice versa."""
    tables = Tables(spark, tables_dir)
    return log_history.find_ownership_changes(tables.audit_log, tables.actors)


def bot_action_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each past bot action against the usage snapshot in effect at the time."""
    tables = Tables(spark, tables_dir)
    return log_history.check_policy_compliance(
        tables.audit_log, tables.actors, tables.usage_snapshots
    )


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report monthly protection activity per account."""
    tables = Tables(spark, tables_dir)
    return log_history.compute_monthly_activity(tables.audit_log, tables.actors)


def restriction_log_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List pages whose restrictions and log disagree, which the job misclassifies or cannot manage."""
    tables = Tables(spark, tables_dir)
    return audits.find_log_mismatches(
        tables.audit_log, tables.page_restrictions, tables.item_pages
    )


def restriction_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute a week's restriction changes to the bot, a person, expiry or an unknown cause."""
    tables = Tables(spark, tables_dir)
    dumps = tables.page_restrictions, tables.later_restrictions
    return follow_up.diff_restrictions(
        *dumps, _COPIES_TAKEN_AT, tables.later_log, tables.actors
    )


def blacklist_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each blacklisted ID is stale, blocks a protection or is protected anyway."""
    tables = Tables(spark, tables_dir)
    entries = blacklist_entries(tables.blacklist_docs)
    return audits.classify_blacklist_entries(
        entries, load_classified_items(tables), tables.item_pages
    )


def usage_band_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the protected item count and protected usage in each usage band."""
    return audits.compute_band_coverage(
        load_classified_items(Tables(spark, tables_dir))
    )


def site_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the unprotected qualifying items that each subscribing site depends on."""
    tables = Tables(spark, tables_dir)
    item_sites = current_sites(tables.subscriber_responses)
    return audits.compute_exposure_by_site(item_sites, load_classified_items(tables))


def expiring_restrictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the qualifying items whose temporary restrictions all expire within 90 days."""
    tables = Tables(spark, tables_dir)
    usage = current_usage(tables.usage_snapshots)
    return audits.find_expiring_protections(
        tables.page_restrictions, tables.item_pages, usage, DEFAULT_RUN_TIME
    )


def usage_through_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report redirected usage per item and flag the items that qualify only when it is included."""
    tables = Tables(spark, tables_dir)
    resolved = resolve_redirects(tables.item_pages)
    usage = current_usage(tables.usage_snapshots)
    return audits.compute_redirected_usage(
        resolved, usage, load_protected_items(tables)
    )


def mistyped_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List likely mistyped item IDs in the latest usage snapshot, blacklist and legacy list."""
    tables = Tables(spark, tables_dir)
    sources = {
        "usage": get_latest_snapshot(tables.usage_snapshots),
        "blacklist": blacklist_entries(tables.blacklist_docs),
        "legacy": tables.legacy_protections,
    }
    return audits.find_mistyped_ids(sources, tables.item_pages)


def stuck_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the changes blocked only by the site rejecting them, with the latest error message."""
    failures = Tables(spark, tables_dir).apply_failures
    return audits.find_refused_changes(_compute_outcomes(spark, tables_dir), failures)


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample 20 candidates per direction and outcome for spot-checking a large batch."""
    return audits.stratified_sample(_compute_outcomes(spark, tables_dir))


def approx_usage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate usage quantiles per snapshot to show where the thresholds fall."""
    return sketches.estimate_usage_quantiles(Tables(spark, tables_dir).usage_snapshots)


def approx_log_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct pages and accounts per log type by month, by year and overall."""
    return sketches.estimate_log_cardinality(Tables(spark, tables_dir).audit_log)


def approx_log_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the most frequent items and accounts in the log, such as sandboxes to blacklist."""
    return sketches.find_heavy_hitters(Tables(spark, tables_dir).audit_log)


def approx_snapshot_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the overlap in qualifying items for each pair of usage snapshots."""
    return sketches.estimate_qualifying_overlap(
        Tables(spark, tables_dir).usage_snapshots
    )


def _compute_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_all_candidates(RunInputs.from_tables(Tables(spark, tables_dir)))
