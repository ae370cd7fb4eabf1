"""Compute a run's candidate outcomes and summary from its inputs, without applying changes."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.operators import summary
from tidegate.operators.bloom import build_key_prefilter
from tidegate.operators.checks import CheckInputs, check_items
from tidegate.operators.classify import (
    UNPROTECTED,
    candidates,
    classify,
    count_item_sets,
)
from tidegate.operators.gates import HELD, cap_candidates, check_gates
from tidegate.operators.legacy import verify_entries
from tidegate.operators.protection import protected_items
from tidegate.operators.sizing import materialize_for_stats
from tidegate.operators.subscribers import count_subscribers
from tidegate.operators.usage import incomplete_rows, item_usage
from tidegate.plans.inputs import RunInputs
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.session import run_concurrently
from tidegate.sources.payloads import blacklist_entries, parse_site_totals
from tidegate.storage import materialize

_REPORTED_SETTINGS = (
    "add_threshold",
    "lift_threshold",
    "add_limit",
    "lift_limit",
    "hard_limit",
    "min_subscribers",
)


@dataclass(frozen=True)
class Reconciliation:
    """The result of reconciling a run's inputs.

    Attributes:
        inputs: The run's input tables.
        policy: The policy that was applied.
        classified: Materialized table of every listed or protected item with its state and action.
        sizes: Counts of listed and qualifying items, and the size of each item set.
        decisions: Every candidate with its position and outcome.
    """

    inputs: RunInputs
    policy: Policy
    classified: DataFrame
    sizes: dict[str, int]
    decisions: DataFrame

    def summary(self, run_time: datetime) -> DataFrame:
        """Return a single row with the run's metrics and full cooldown list."""
        return summary.with_cooldown_list(self.figures(run_time), self.cooldown_pages())

    def cooldown_pages(self) -> DataFrame:
        """Return the full cooldown list, paginated."""
        item_count = self.sizes["n_in_cooldown"]
        return summary.cooldown_pages(self.classified, summary.PAGE_SIZE, item_count)

    def figures(self, run_time: datetime) -> DataFrame:
        """Return the run's settings and metrics as one row. Set sizes are taken before changes."""
        inputs, policy = self.inputs, self.policy
        total_items = F.lit(None).cast("long")
        if inputs.site_stats is not None:
            total_items = summary.get_latest_total(
                parse_site_totals(inputs.site_stats)
            ).scalar()
        quarantined_count = incomplete_rows(inputs.usage).select(F.count("*")).scalar()
        values = {
            **{name: getattr(policy, name) for name in _REPORTED_SETTINGS},
            **self.sizes,
        }
        literal_cols = {
            name: F.lit(value).cast("long").alias(name)
            for name, value in values.items()
        }
        return summary.outcome_totals(self.decisions).select(
            summary.format_run_time(run_time).alias("run_time"),
            F.lit(inputs.usage_source).alias("usage_source"),
            F.lit(inputs.blacklist_source).alias("blacklist_source"),
            *(col for name, col in literal_cols.items() if not name.startswith("n_")),
            summary.percent_of(literal_cols["qualifying_items"], total_items).alias(
                "qualifying_percent"
            ),
            total_items.alias("total_items"),
            quarantined_count.alias("quarantined_rows"),
            *(size.alias(name) for name, size in inputs.list_sizes().items()),
            *(col for name, col in literal_cols.items() if name.startswith("n_")),
            "*",
            F.lit(policy.dry_run).alias("dry_run"),
            F.lit(datetime_to_stamp(run_time)).alias("run_ts"),
        )


def reconcile(inputs: RunInputs, policy: Policy = DEFAULT_POLICY) -> Reconciliation:
    """Classify all items, hold oversized batches, then rank and check the remaining candidates.

    The classification is materialized eagerly because the gates need its counts. A held direction
    skips further processing: its candidates get the outcome ``held`` and a null position.
    """
    classified, sizes = _classified_with_sizes(inputs, policy)
    open_directions = [
        gate.direction for gate in check_gates(sizes, policy) if gate.is_open
    ]
    candidates_df = candidates(classified)
    is_open = F.col("direction").isin(open_directions)
    null_long = F.lit(None).cast("long")
    held_cols = {"position": null_long, "page_id": null_long, "outcome": F.lit(HELD)}
    decisions = candidates_df.filter(~is_open).withColumns(
        {**held_cols, "found_restrictions": null_long.cast("string")}
    )
    if open_directions:
        decisions = _check_capped_candidates(
            candidates_df.filter(is_open), inputs, policy
        ).unionByName(decisions)
    return Reconciliation(inputs, policy, classified, sizes, decisions)


def classify_inputs(inputs: RunInputs, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return every listed or protected item with its state and action."""
    return classify(
        item_usage(inputs.usage), _get_protected_items(inputs, policy), policy
    )


def build_check_inputs(
    inputs: RunInputs, policy: Policy = DEFAULT_POLICY
) -> CheckInputs:
    """Build the lookup tables used by the checks."""
    subscribers = None
    if policy.min_subscribers is not None and inputs.subscriber_responses is not None:
        subscribers = count_subscribers(inputs.subscriber_responses, policy)
    return CheckInputs(
        item_pages=inputs.item_pages,
        restrictions=inputs.restrictions,
        blacklist=blacklist_entries(inputs.blacklist_docs),
        failures=inputs.failures,
        subscribers=subscribers,
    )


def build_check_inputs_for_items(
    items: DataFrame, inputs: RunInputs, policy: Policy = DEFAULT_POLICY
) -> CheckInputs:
    """Build the lookup tables used by the checks, prefiltered to the materialized ``items``."""
    return build_check_inputs(_prefilter_inputs(items, inputs), policy)


def check_all_candidates(
    inputs: RunInputs, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every candidate's outcome, ignoring the gates and cap. Requires no sort or count."""
    candidates_df = candidates(classify_inputs(inputs, policy))
    return check_items(candidates_df, build_check_inputs(inputs, policy), policy)


def recheck(
    batch: DataFrame, inputs: RunInputs, policy: Policy = DEFAULT_POLICY
) -> Reconciliation:
    """Recheck every candidate in an earlier ``batch`` against the current ``inputs``.

    The batch's usage becomes ``planned_usage``. Usage and ownership are refreshed, but no new
    candidates are added. An item that is no longer protected keeps its previous username.
    """
    classified, sizes = _classified_with_sizes(inputs, policy)
    legacy_checks = verify_entries(inputs.legacy, inputs.audit_log, inputs.actors)
    planned = batch.selectExpr(
        "direction",
        "qid",
        "usage_count AS planned_usage",
        "username AS earlier_username",
    )
    owner = F.when(F.col("state") != UNPROTECTED, F.col("username"))
    candidates_df = materialize(
        planned.join(
            classified.select("qid", "usage_count", "state", "username"), "qid", "left"
        )
        .join(legacy_checks.select("qid", "verified"), "qid", "left")
        .withColumn("username", owner.otherwise(F.col("earlier_username")))
        .drop("state", "earlier_username"),
        "batch",
    )
    decisions = _check_capped_candidates(
        candidates_df, inputs, replace(policy, hard_limit=None)
    )
    return Reconciliation(inputs, policy, classified, sizes, decisions)


def _classified_with_sizes(
    inputs: RunInputs, policy: Policy
) -> tuple[DataFrame, dict[str, int]]:
    classified = materialize(classify_inputs(inputs, policy), "classified")
    return classified, count_item_sets(classified, policy).first().asDict()


def _check_capped_candidates(
    candidates_df: DataFrame, inputs: RunInputs, policy: Policy
) -> DataFrame:
    """Rank the candidates and run the checks on those within the cap."""
    capped_df, check_inputs = run_concurrently(
        candidates_df.sparkSession,
        lambda: cap_candidates(candidates_df, policy),
        lambda: build_check_inputs_for_items(candidates_df, inputs, policy),
    )
    return check_items(capped_df, check_inputs, policy)


def _get_protected_items(inputs: RunInputs, policy: Policy) -> DataFrame:
    site_tables = inputs.audit_log, inputs.restrictions, inputs.actors
    return protected_items(*site_tables, inputs.legacy, policy, verify=True)


def _prefilter_inputs(items: DataFrame, inputs: RunInputs) -> RunInputs:
    """Prefilter the checks' lookup tables to ``items`` at scan time, before any shuffle.

    A batch that passed a size gate is small enough to broadcast. For larger batches, a Bloom filter
    drops nearly all other rows. Either way, few subscriber responses for other items are parsed.
    """
    qid_prefilter = build_key_prefilter(
        materialize_for_stats(items.select("qid"), recurring=True), "qid"
    )

    def apply_prefilter(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else qid_prefilter(df)

    pages = materialize_for_stats(apply_prefilter(inputs.item_pages), recurring=True)
    page_ids = pages.select(F.col("page_id").alias("pr_page"))
    return replace(
        inputs,
        item_pages=pages,
        restrictions=build_key_prefilter(page_ids, "pr_page")(inputs.restrictions),
        subscriber_responses=apply_prefilter(inputs.subscriber_responses),
        failures=apply_prefilter(inputs.failures),
    )
