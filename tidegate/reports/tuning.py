"""What-if analysis for thresholds, subscriber minimums, size limits and per-run caps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidegate.functions.literals import (
    literal_array,
    explode_literal_rows,
    literal_table,
)
from tidegate.functions.log_fields import integer_divide
from tidegate.operators.chains import RESOLVED, resolve_chains
from tidegate.operators.checks import SUCCESSFUL
from tidegate.operators.classify import (
    ITEM_SETS,
    UNPROTECTED,
    action_for,
    usage_desc_order,
)
from tidegate.operators.history import (
    SnapshotCalendar,
    threshold_signals,
    accumulate_states,
    usage_series,
)
from tidegate.operators.ordering import with_row_numbers
from tidegate.operators.usage import filter_usage_range
from tidegate.policy import ADD, LIFT, DEFAULT_POLICY, Policy
from tidegate.storage import materialize


def sweep_thresholds(
    classified: DataFrame,
    add_thresholds: Sequence[int] = (300, 500, 1000, 2000, 5000),
    lift_thresholds: Sequence[int] = (100, 200, 300, 500, 1000),
) -> DataFrame:
    """Compute the current item set sizes for every threshold pair where lift <= add."""
    pairs = [
        (add, lift) for add in add_thresholds for lift in lift_thresholds if lift <= add
    ]
    # Only the highest threshold an item reaches matters, so pre-aggregate into a few buckets.
    usage = F.col("usage_count")
    boundaries = sorted({*add_thresholds, *lift_thresholds}, reverse=True)
    buckets = classified.groupBy(
        "state",
        F.when(F.col("username").isNotNull(), "named").alias("username"),
        F.coalesce(*(F.when(usage >= bound, bound) for bound in boundaries)).alias(
            "usage_count"
        ),
    ).count()
    action = action_for(F.col("add_threshold"), F.col("lift_threshold"))
    sizes = {
        f"n_{name}": F.when(action.isin(*ITEM_SETS[name].values), F.col("count"))
        for name in ("to_add", "to_lift", "in_cooldown", "already_set")
    }
    return _sum_per_setting(
        buckets, pairs, "add_threshold long, lift_threshold long", sizes
    )


def sweep_subscriber_minimum(
    classified: DataFrame,
    subscribers: DataFrame,
    minimums: Sequence[int] = (0, 1, 2, 3, 5, 10, 20, 50),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the qualifying items excluded by each subscriber minimum.

    The result also includes their total usage and how many of them are unprotected.
    """
    buckets = (
        filter_usage_range(classified, policy.add_threshold)
        .join(subscribers, "qid", "left")
        .groupBy("state", F.ifnull("subscribers", F.lit(0)).alias("subscribers"))
        .agg(F.count("*").alias("items"), F.sum("usage_count").alias("usage"))
    )
    excluded = F.col("subscribers") < F.col("min_subscribers")
    metrics = {
        "excluded_items": F.when(excluded, F.col("items")),
        "excluded_usage": F.when(excluded, F.col("usage")),
        "excluded_candidates": F.when(
            excluded & (F.col("state") == UNPROTECTED), F.col("items")
        ),
    }
    return _sum_per_setting(
        buckets, [(value,) for value in minimums], "min_subscribers int", metrics
    )


def sweep_cooldown(
    snapshots: DataFrame,
    lift_thresholds: Sequence[int] = (100, 200, 300, 400, 500),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure flapping and extra protection across all snapshots for each lift threshold."""
    settings = [(value,) for value in lift_thresholds]
    schema = "lift_threshold long"
    signals = threshold_signals(
        F.col("series"), policy.add_threshold, F.col("lift_threshold")
    )
    patterns = (
        usage_series(snapshots, SnapshotCalendar.of(snapshots))
        .select("series", explode_literal_rows(settings, schema))
        .groupBy("lift_threshold", signals.alias("asked"))
        .agg(F.count("*").alias("items"))
        .withColumn("states", accumulate_states(F.col("asked")))
    )

    def count_signals(expected: bool | None, while_protected: bool) -> Column:
        def matches(signal: Column, slot: Column) -> Column:
            return signal.eqNullSafe(expected) & (
                F.get("states", slot) == while_protected
            )

        return F.size(F.filter("asked", matches))

    items = F.col("items")
    adds = count_signals(True, while_protected=False)
    metrics = {
        "adds": items * adds,
        "lifts": items * count_signals(False, while_protected=True),
        "flapping_items": F.when(adds >= 2, items),
        "cooldown_rows": items * count_signals(None, while_protected=True),
        "protected_at_end": F.when(F.element_at("states", -1), items),
    }
    return _sum_by(
        literal_table(snapshots.sparkSession, settings, schema), patterns, metrics
    )


def suggest_limits(
    snapshots: DataFrame, policy: Policy = DEFAULT_POLICY, factor: int = 3
) -> DataFrame:
    """Suggest size limits and flag the snapshots that exceed them.

    Each limit is ``factor`` times the average number of changes per snapshot. The first snapshot
    only sets the initial state.
    """
    calendar = SnapshotCalendar.of(snapshots)
    weeks = _replay_patterns(
        _count_signal_patterns(snapshots, calendar, policy),
        calendar,
        _HoldFlags.none(calendar),
    )
    changes = weeks.select(
        "snapshot_date", F.col("n_to_add").alias(ADD), F.col("n_to_lift").alias(LIFT)
    ).unpivot("snapshot_date", [ADD, LIFT], "direction", "changes")
    num_periods = max(len(calendar) - 1, 1)
    total = F.sum("changes").over(Window.partitionBy("direction"))
    with_limits = changes.withColumn(
        "suggested_limit", integer_divide(total * factor + num_periods - 1, num_periods)
    )
    return with_limits.withColumn(
        "exceeds", F.col("changes") > F.col("suggested_limit")
    )


def backtest_size_limits(
    snapshots: DataFrame, policy: Policy = DEFAULT_POLICY, factor: int | None = 3
) -> DataFrame:
    """Backtest size limits over all snapshots, carrying the effect of held batches forward.

    The limits come from :func:`suggest_limits`, or from the policy if ``factor`` is ``None``.
    Holds are found by fixed-point iteration: each pass replays all snapshots with the current
    holds and derives new ones from the counts. A snapshot depends only on earlier ones, so each
    pass finalizes at least one more snapshot, and usually all of them.
    """
    calendar = SnapshotCalendar.of(snapshots)
    patterns = materialize(
        _count_signal_patterns(snapshots, calendar, policy), "patterns"
    )
    holds = _HoldFlags.none(calendar)
    weeks = sorted(_replay_patterns(patterns, calendar, holds).collect())
    limits = {direction: policy.size_limit(direction) for direction in (ADD, LIFT)}
    if factor is not None and weeks:
        totals = {
            direction: sum(week[f"n_to_{direction}"] for week in weeks)
            for direction in limits
        }
        limits = {
            direction: -(-total * factor // len(weeks))
            for direction, total in totals.items()
        }

    def flag_over_limit(direction: str) -> tuple[bool, ...]:
        limit = limits[direction]
        return False, *(
            limit is not None and week[f"n_to_{direction}"] > limit for week in weeks
        )

    while (
        weeks
        and (next_holds := _HoldFlags(flag_over_limit(ADD), flag_over_limit(LIFT)))
        != holds
    ):
        holds = next_holds
        weeks = sorted(_replay_patterns(patterns, calendar, holds).collect())
    return literal_table(
        snapshots.sparkSession,
        weeks,
        _replay_patterns(patterns, calendar, holds).schema,
    )


def plan_rollout(outcomes: DataFrame, num_runs: int = 4) -> DataFrame:
    """Find each candidate's first run when runs are capped at 1 / ``num_runs`` of the backlog.

    Rejected candidates stay in the queue for every later run, while each success frees capacity
    for one more candidate in the next run. The k-th candidate beyond the cap is therefore first
    attempted one run after the k-th success, or never if that success is not ahead of it in the
    queue. Resolving these dependencies back to the first run gives ``first_run`` without
    simulating each run.
    """
    position = F.col("position")
    queue = with_row_numbers(
        outcomes.select("direction", "qid", "usage_count", "outcome"),
        ["direction"],
        usage_desc_order(),
    ).withColumn(
        "beyond_cap",
        position - integer_divide(F.col("group_size") + num_runs - 1, num_runs),
    )
    successes = queue.filter(F.col("outcome") == SUCCESSFUL).select(
        "direction", F.col("qid").alias("target"), position.alias("target_position")
    )
    ranked_successes = with_row_numbers(
        successes, ["direction"], ["target_position"]
    ).select("direction", position.alias("beyond_cap"), "target", "target_position")
    in_first_run = F.col("beyond_cap") <= 0
    edges = (
        queue.join(ranked_successes, ["direction", "beyond_cap"], "left")
        .filter(in_first_run | (F.col("target_position") < position))
        .withColumn("status", F.when(in_first_run, RESOLVED))
        .select(F.col("qid").alias("node"), "target", "status")
    )
    first_runs = resolve_chains(edges).select(
        F.col("node").alias("qid"), F.col("hops").cast("int").alias("first_run")
    )
    changed = F.col("first_run").isNotNull() & (F.col("outcome") == SUCCESSFUL)
    return queue.join(first_runs, "qid", "left").select(
        "direction", "qid", "outcome", "first_run", changed.alias("changed")
    )


@dataclass(frozen=True)
class _HoldFlags:
    """Per-slot flags marking which add and lift batches are held."""

    adds: tuple[bool, ...]
    lifts: tuple[bool, ...]

    @classmethod
    def none(cls, calendar: SnapshotCalendar) -> _HoldFlags:
        return cls((False,) * len(calendar), (False,) * len(calendar))


def _count_signal_patterns(
    snapshots: DataFrame, calendar: SnapshotCalendar, policy: Policy
) -> DataFrame:
    """Count the ``items`` for each distinct signal sequence (column ``asked``)."""
    signals = threshold_signals(
        F.col("series"), policy.add_threshold, policy.lift_threshold
    ).alias("asked")
    return (
        usage_series(snapshots, calendar)
        .groupBy(signals)
        .agg(F.count("*").alias("items"))
    )


def _replay_patterns(
    patterns: DataFrame, calendar: SnapshotCalendar, holds: _HoldFlags
) -> DataFrame:
    """Count the candidates and resulting protected items for each snapshot after the first."""
    add_held, lift_held = (
        literal_array(flags, BooleanType()) for flags in (holds.adds, holds.lifts)
    )

    def mask_held_signal(signal: Column, slot: Column) -> Column:
        return F.when(
            ~F.when(signal, add_held[slot]).otherwise(lift_held[slot]), signal
        )

    slot = F.col("slot")
    signal = F.col("signal")
    items = F.col("items")
    slot_signals = patterns.withColumn(
        "states", accumulate_states(F.transform("asked", mask_held_signal))
    ).select("items", "states", F.posexplode_outer("asked").alias("slot", "signal"))
    metrics = {
        "n_to_add": F.when(signal & ~F.get("states", slot), items),
        "n_to_lift": F.when(~signal & F.get("states", slot), items),
        "protected_after": F.when(F.get("states", slot + 1), items),
    }
    slots = calendar.table(patterns.sparkSession).select("slot")
    return (
        _sum_by(slots, slot_signals, metrics)
        .filter(slot > 0)
        .select(
            calendar.date_at(slot).alias("snapshot_date"),
            "n_to_add",
            "n_to_lift",
            add_held[slot].alias("add_held"),
            lift_held[slot].alias("lift_held"),
            "protected_after",
        )
    )


def _sum_per_setting(
    buckets: DataFrame,
    settings: Sequence[tuple],
    schema: str,
    metrics: dict[str, Column],
) -> DataFrame:
    """Sum ``metrics`` over the small, pre-aggregated ``buckets`` for each of ``settings``."""
    exploded = buckets.select("*", explode_literal_rows(settings, schema))
    return _sum_by(
        literal_table(buckets.sparkSession, settings, schema), exploded, metrics
    )


def _sum_by(groups: DataFrame, df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Sum ``metrics`` over ``df`` for each key in ``groups``, returning 0 for empty groups."""
    values = df.select(
        *groups.columns, *(expr.alias(name) for name, expr in metrics.items())
    )
    sums = [F.ifnull(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    return (
        values.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(*sums)
    )
