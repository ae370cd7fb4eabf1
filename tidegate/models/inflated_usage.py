"""Flag add candidates with possibly inflated usage for review before permanent protection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.models.features import sorted_array_median
from tidegate.operators.history import SnapshotCalendar, usage_series
from tidegate.policy import ADD, DEFAULT_POLICY, Policy


def flag_candidates(
    classified_df: DataFrame,
    snapshots_df: DataFrame,
    item_sites_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    spike_factor: float = 3.0,
    max_sites: int = 2,
) -> DataFrame:
    """Return one row per add candidate, ``flagged`` if its usage spiked and comes from few sites.

    A single template edit can add an item to thousands of pages on one site overnight, and another
    can remove it. ``usual_usage`` is the baseline: the median over earlier snapshots containing the
    item. ``sudden_jump`` means usage is at least ``spike_factor`` times a baseline below the add
    threshold, or the item is absent from all earlier snapshots. ``narrow_base`` means at most
    ``max_sites`` sites use the item. An item without a usable subscriber response has null
    ``sites`` and a false ``narrow_base``.
    """
    prior_calendar = SnapshotCalendar(SnapshotCalendar.of(snapshots_df).dates[:-1])
    history_df = usage_series(snapshots_df, prior_calendar).select(
        "qid",
        F.sort_array(F.array_compact("series")).cast("array<double>").alias("ranked"),
    )
    usage = F.col("usage_count")
    baseline = F.col("usual_usage")
    growth = F.when(baseline.isNotNull(), usage / F.greatest(baseline, F.lit(1.0)))
    is_spike = (baseline < policy.add_threshold) & (growth >= spike_factor)
    indicators = {
        "growth": growth,
        "sudden_jump": F.ifnull(is_spike, F.lit(len(prior_calendar) > 0)),
        "narrow_base": F.ifnull(F.col("sites") <= max_sites, F.lit(False)),
    }
    return (
        classified_df.filter(F.col("action") == ADD)
        .join(history_df, "qid", "left")
        .join(
            item_sites_df.select("qid", F.array_size("sites").alias("sites")),
            "qid",
            "left",
        )
        .select(
            "qid",
            usage,
            sorted_array_median(F.col("ranked")).alias("usual_usage"),
            "sites",
        )
        .withColumns(indicators)
        .withColumn("flagged", F.col("sudden_jump") & F.col("narrow_base"))
    )
