"""Standalone queries for individual steps of a run. Each takes a session and the tables directory.

They use the default policy and the latest usage snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.operators import (
    chains,
    checks,
    classify,
    gates,
    history,
    legacy,
    protection,
    spells,
)
from tidegate.operators.subscribers import count_subscribers
from tidegate.operators.usage import current_usage
from tidegate.policy import ADD, LIFT, Policy
from tidegate.sinks.page_copies import BucketedPageTables
from tidegate.sources.payloads import blacklist_entries
from tidegate.sources.tables import Tables
from tidegate.storage import new_scratch_path

TWO_SITES = Policy(min_subscribers=2)


def load_protected_items(tables: Tables, *, verify: bool = False) -> DataFrame:
    """Load the protected items from ``tables``."""
    site_tables = tables.audit_log, tables.page_restrictions, tables.actors
    return protection.protected_items(
        *site_tables, tables.legacy_protections, verify=verify
    )


def load_classified_items(tables: Tables) -> DataFrame:
    """Load items that are protected or in the usage snapshot, with their state and action."""
    return classify.classify(
        current_usage(tables.usage_snapshots), load_protected_items(tables)
    )


def latest_protection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each protected item, who last set its protection, and whether the job manages it."""
    return load_protected_items(Tables(spark, tables_dir))


def classify_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify items that are protected or in the usage snapshot under the two-threshold policy."""
    return load_classified_items(Tables(spark, tables_dir)).select(
        "qid", "usage_count", "state", "action"
    )


def verify_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each item's legacy entry still matches its latest protection."""
    tables = Tables(spark, tables_dir)
    return legacy.verify_entries(
        tables.legacy_protections, tables.audit_log, tables.actors
    )


def lookup_item_state(
    spark: SparkSession, tables_dir: str, copies_dir: str | None = None
) -> DataFrame:
    """Return each item's restrictions: current, after an add and after a lift."""
    tables = Tables(spark, tables_dir)
    if copies_dir is None:
        return protection.item_states(tables.item_pages, tables.page_restrictions)
    bucketed = BucketedPageTables(tables, copies_dir)
    return protection.item_states(
        bucketed.read("item_pages"), bucketed.read("page_restrictions")
    )


def item_state_drift(
    spark: SparkSession, tables_dir: str, copies_dir: str | None = None
) -> DataFrame:
    """Return items whose restrictions differ a week later, joining tables bucketed by page."""
    bucketed = BucketedPageTables(
        Tables(spark, tables_dir), copies_dir or new_scratch_path(spark, "page-copies")
    )
    table_names = "item_pages", "page_restrictions", "later_restrictions"
    return protection.detect_state_drift(*map(bucketed.read, table_names))


def subscriber_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of sites that use each item, from its latest valid response."""
    return count_subscribers(Tables(spark, tables_dir).subscriber_responses)


def add_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the add check outcome for each snapshot item, requiring at least two subscribers."""
    tables = Tables(spark, tables_dir)
    check_inputs = checks.CheckInputs(
        tables.item_pages,
        tables.page_restrictions,
        blacklist=blacklist_entries(tables.blacklist_docs),
        failures=tables.optional("apply_failures"),
        subscribers=count_subscribers(tables.subscriber_responses),
    )
    items_df = current_usage(tables.usage_snapshots).withColumns(
        {"direction": F.lit(ADD), "username": F.lit(None), "verified": F.lit(None)}
    )
    return checks.check_items(items_df, check_inputs, TWO_SITES).select(
        "qid", "usage_count", "outcome"
    )


def lift_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lift check outcome for each protected item."""
    tables = Tables(spark, tables_dir)
    failures_df = tables.optional("apply_failures")
    check_inputs = checks.CheckInputs(
        tables.item_pages, tables.page_restrictions, failures=failures_df
    )
    protected_df = load_protected_items(tables, verify=True)
    items_df = protected_df.join(current_usage(tables.usage_snapshots), "qid", "left")
    checked_df = checks.check_items(
        items_df.withColumn("direction", F.lit(LIFT)), check_inputs
    )
    return checked_df.select("qid", "username", "usage_count", "outcome")


def batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each direction's batch is within its size limit or would be held."""
    sizes = (
        classify.count_item_sets(load_classified_items(Tables(spark, tables_dir)))
        .first()
        .asDict()
    )
    return gates.gates_to_dataframe(spark, gates.check_gates(sizes))


def hysteresis_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return item states and transitions across all snapshots, using only the two thresholds."""
    return history.apply_hysteresis(Tables(spark, tables_dir).usage_snapshots)


def protection_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each item's protection intervals, derived from the audit log."""
    return spells.build_protection_intervals(Tables(spark, tables_dir).audit_log)


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each redirect to its final target item, unless its chain is broken or cyclic."""
    return chains.resolve_redirects(Tables(spark, tables_dir).item_pages)
