"""Usage history: the snapshot calendar, per-item time series and derived protection states.

There is at most one snapshot per day, so the calendar and each series grow with time, not with the
number of items. Once an item's history is in a single array, querying it needs no further shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from tidegate.functions.literals import literal_array, literal_table
from tidegate.functions.log_fields import integer_divide
from tidegate.operators.classify import meets_threshold
from tidegate.operators.usage import complete_rows
from tidegate.policy import ADD, LIFT, DEFAULT_POLICY, Policy

# Number of snapshots pivoted into columns per aggregation: six months of weekly snapshots.
_BLOCK = 26


@dataclass(frozen=True)
class SnapshotCalendar:
    """Sorted usage snapshot dates. A snapshot's *slot* is its zero-based index."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, snapshots: DataFrame) -> SnapshotCalendar:
        """Build a calendar from the distinct dates in ``snapshots``."""
        rows = snapshots.select("snapshot_date").distinct().collect()
        return cls(tuple(sorted(row[0] for row in rows)))

    def __len__(self) -> int:
        return len(self.dates)

    def from_end(self, offset: int) -> date | None:
        """Return the date ``offset`` snapshots before the latest, or ``None`` if there is none."""
        return self.dates[-1 - offset] if offset < len(self) else None

    def date_at(self, slot: Column) -> Column:
        """Return the date at ``slot``, or null if it is out of range."""
        return F.get(literal_array(self.dates, DateType()), slot)

    def slot_on(self, as_of_date: Column) -> Column:
        """Return the slot of the latest snapshot on or before ``as_of_date``, or -1 if none."""
        if not self.dates:
            return F.lit(-1)
        start = self.dates[0]
        span = (self.dates[-1] - self.dates[0]).days
        slot_by_day = [
            bisect_right(self.dates, start + timedelta(i)) - 1 for i in range(span + 1)
        ]
        offset = F.least(F.datediff(as_of_date, F.lit(start)), F.lit(span))
        return F.ifnull(
            F.get(literal_array(slot_by_day, IntegerType()), offset), F.lit(-1)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the ``slot`` and ``snapshot_date`` of each snapshot."""
        return literal_table(
            spark, enumerate(self.dates), "slot int, snapshot_date date"
        )


def usage_series(snapshots: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Build a ``series`` per item with usage in ``calendar``: one count per slot, null if missing.

    Duplicate rows are combined map-side. Up to six months of weekly snapshots take one shuffle.
    """
    start = calendar.dates[:1] or (None,)
    end = calendar.from_end(0)
    df = complete_rows(snapshots).filter(F.col("snapshot_date").between(*start, end))
    df = df.withColumn("slot", calendar.slot_on(F.col("snapshot_date")))
    block_size = min(max(len(calendar), 1), _BLOCK)
    offset = F.col("slot") % block_size
    counts = F.array(
        *(F.max(F.when(offset == i, F.col("usage_count"))) for i in range(block_size))
    )
    if len(calendar) <= _BLOCK:
        return df.groupBy("qid").agg(counts.alias("series"))

    block = integer_divide(F.col("slot"), block_size).cast("int").alias("block")
    by_block = F.map_from_entries(F.collect_list(F.struct("block", "counts"))).alias(
        "by_block"
    )
    blocks = (
        df.groupBy("qid", block)
        .agg(counts.alias("counts"))
        .groupBy("qid")
        .agg(by_block)
    )
    null_block = F.array_repeat(F.lit(None).cast("long"), block_size)
    sorted_blocks = F.transform(
        F.sequence(F.lit(0), F.lit((len(calendar) - 1) // block_size)),
        lambda block_index: F.ifnull(
            F.try_element_at("by_block", block_index), null_block
        ),
    )
    return blocks.select(
        "qid", F.slice(F.flatten(sorted_blocks), 1, len(calendar)).alias("series")
    )


def week_on_week(series: DataFrame) -> DataFrame:
    """Return ``new_usage`` and the previous ``old_usage`` per item and ``slot`` after the first."""
    exploded = series.select("*", F.posexplode("series").alias("slot", "new_usage"))
    old_usage = F.get("series", F.col("slot") - 1)
    return (
        exploded.filter(F.col("slot") > 0)
        .withColumn("old_usage", old_usage)
        .drop("series")
    )


def threshold_signals(
    series: Column, add_threshold: Column | int, lift_threshold: Column | int
) -> Column:
    """Map each usage count to a signal: true to protect, false to unprotect, null for no change."""
    return F.transform(
        series,
        lambda usage: F.when(usage >= add_threshold, True).when(
            ~meets_threshold(usage, lift_threshold), False
        ),
    )


def accumulate_states(signals: Column, initial_state: Column | bool = False) -> Column:
    """Return an array of ``initial_state`` followed by the state after each signal."""
    return F.aggregate(
        signals,
        F.array(F.lit(initial_state)).cast("array<boolean>"),
        lambda acc, signal: F.array_append(
            acc, F.ifnull(signal, F.element_at(acc, -1))
        ),
    )


def transition(before: Column, after: Column) -> Column:
    """Return the direction of the state change, or null if the state is unchanged."""
    return F.when(after & ~before, ADD).when(before & ~after, LIFT)


def state_history(series: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Explode each item's ``series`` and ``states`` into one row per snapshot."""
    slot = F.col("slot")
    before = F.get("states", slot)
    after = F.get("states", slot + 1)
    usage = F.posexplode_outer("series").alias("slot", "usage_count")
    return series.select("qid", "states", usage).select(
        calendar.date_at(slot).alias("snapshot_date"),
        "qid",
        "usage_count",
        after.alias("is_protected"),
        transition(before, after).alias("transition"),
    )


def apply_hysteresis(
    snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each item's state and transition per snapshot.

    Items start unprotected, and no validation checks are applied.
    """
    calendar = SnapshotCalendar.of(snapshots)
    signals = threshold_signals(
        F.col("series"), policy.add_threshold, policy.lift_threshold
    )
    series = usage_series(snapshots, calendar).withColumn(
        "states", accumulate_states(signals)
    )
    return state_history(series, calendar)
