"""Classify items under the two-threshold policy and define the resulting item sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.ordering import sort_materialized
from tidegate.policy import ADD, DIRECTIONS, LIFT, DEFAULT_POLICY, Policy

MANAGED = "managed"
OTHER = "other"
UNPROTECTED = "unprotected"
COOLDOWN = "cooldown"
ALREADY_SET = "already_set"
NO_ACTION = "none"


def meets_threshold(usage: Column, threshold: Column | int) -> Column:
    """Return whether ``usage`` is at least ``threshold``. Null usage evaluates to false."""
    return F.ifnull(usage >= threshold, F.lit(False))


def usage_desc_order() -> list[Column]:
    """Return the sort order for processing and listing items: usage descending, then ``qid``."""
    return [F.desc_nulls_last("usage_count"), F.asc("qid")]


def action_for(add_threshold: Column | int, lift_threshold: Column | int) -> Column:
    """Derive an item's action from its ``state``, ``username`` and ``usage_count``.

    Protections set by hidden accounts are left unchanged, even if the item is on the legacy list.
    """
    state = F.col("state")
    usage = F.col("usage_count")
    is_high_usage = meets_threshold(usage, add_threshold)
    is_liftable = (state == MANAGED) & F.col("username").isNotNull()
    return (
        F.when((state == UNPROTECTED) & is_high_usage, ADD)
        .when((state == OTHER) & is_high_usage, ALREADY_SET)
        .when(is_liftable & ~meets_threshold(usage, lift_threshold), LIFT)
        .when(is_liftable & ~is_high_usage, COOLDOWN)
        .otherwise(NO_ACTION)
    )


def classify(
    usage: DataFrame, protected: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign a ``state`` and ``action`` to every item that has usage or is protected.

    All seven item sets of a run are filters on this single full outer join.
    """
    is_managed = F.col("managed")
    state = F.when(is_managed, MANAGED).when(~is_managed, OTHER).otherwise(UNPROTECTED)
    return (
        usage.join(protected, "qid", "full")
        .withColumn("state", state)
        .drop("log_id", "managed")
        .withColumn("action", action_for(policy.add_threshold, policy.lift_threshold))
    )


def candidates(classified: DataFrame) -> DataFrame:
    """Select items with an add or lift action, renaming ``action`` to ``direction``."""
    filtered = classified.filter(F.col("action").isin(*DIRECTIONS))
    return filtered.select(F.col("action").alias("direction"), "*").drop(
        "action", "state", "log_ts"
    )


@dataclass(frozen=True)
class ItemSet:
    """Classified items whose ``column`` is in ``values``, projected to the ``shown`` columns."""

    column: str
    values: tuple[str, ...]
    shown: tuple[str, ...]

    def contains(self) -> Column:
        """Return a predicate matching the classified items in this set."""
        return F.col(self.column).isin(*self.values)

    def of(self, classified: DataFrame) -> DataFrame:
        """Select this set's rows, sorted by descending usage if ``usage_count`` is included."""
        df = classified.filter(self.contains()).select(*self.shown)
        return (
            sort_materialized(df, usage_desc_order())
            if "usage_count" in self.shown
            else df
        )


_PROTECTION = ("qid", "log_ts", "username")

ITEM_SETS = {
    "protected": ItemSet("state", (MANAGED, OTHER), _PROTECTION),
    "managed": ItemSet("state", (MANAGED,), _PROTECTION),
    "other": ItemSet("state", (OTHER,), _PROTECTION),
    "already_set": ItemSet("action", (ALREADY_SET,), _PROTECTION),
    "to_add": ItemSet("action", (ADD,), ("qid", "usage_count")),
    "to_lift": ItemSet("action", (LIFT,), (*_PROTECTION, "usage_count")),
    "in_cooldown": ItemSet("action", (COOLDOWN,), (*_PROTECTION, "usage_count")),
}


def count_item_sets(
    classified: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row with the listed and qualifying item counts and ``n_<set>`` per item set."""
    return classified.agg(
        F.count("usage_count").alias("listed_items"),
        F.count_if(F.col("usage_count") >= policy.add_threshold).alias(
            "qualifying_items"
        ),
        *(
            F.count_if(item_set.contains()).alias(f"n_{name}")
            for name, item_set in ITEM_SETS.items()
        ),
    )
