"""Streaming jobs that process incoming usage snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate import schemas
from tidegate.operators import history
from tidegate.operators.history import SnapshotCalendar
from tidegate.operators.ordering import top_row_per_key
from tidegate.policy import ADD, LIFT
from tidegate.session import run_concurrently
from tidegate.sources import usage_files
from tidegate.storage import materialize
from tidegate.streaming.job import StreamJob
from tidegate.streaming.tables import AppendTable, UpsertTable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UsageIngest(StreamJob):
    """Ingests gzip TSV files, quarantines bad lines, and maintains running totals per snapshot.

    A snapshot's files may arrive in any order and span multiple batches. Distinct item counts are
    not additive across batches, so each batch recomputes totals for just the snapshots it affects.
    """

    @property
    def good_lines(self) -> AppendTable:
        """Valid lines, partitioned by batch ID and snapshot date."""
        return self._append_table("good_lines", schemas.USAGE_SNAPSHOTS)

    @property
    def quarantine(self) -> AppendTable:
        """Invalid lines with their source file name."""
        schema = "file_name string, snapshot_date date, bad_line string"
        return self._append_table("quarantine", schema)

    def source(self) -> DataFrame:
        return usage_files.read_raw_usage_lines(self._reader(), self.inbox)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = usage_files.parse_lines(usage_files.drop_headers(batch_df))
        good_df = usage_files.good_lines(lines_df)
        bad_df = usage_files.select_bad_lines(lines_df)
        calendar, *_ = run_concurrently(
            self.spark,
            partial(SnapshotCalendar.of, lines_df),
            partial(self.good_lines.write, batch_id, good_df, ["snapshot_date"]),
            partial(self.quarantine.write, batch_id, bad_df),
        )
        self._totals.upsert(
            batch_id, self._count(calendar).withColumn("as_of", F.lit(batch_id))
        )

    def result(self) -> DataFrame:
        return self._totals.read().drop("as_of")

    def _count(self, calendar: SnapshotCalendar) -> DataFrame:
        stored_df = self.good_lines.read().unionByName(self.quarantine.read(), True)
        item_stats_df = (
            stored_df.filter(F.col("snapshot_date").isin(list(calendar.dates)))
            .groupBy("snapshot_date", "qid")
            .agg(
                F.count("qid").alias("good"),
                F.count("bad_line").alias("bad"),
                F.max("usage_count").alias("usage"),
            )
        )
        return item_stats_df.groupBy("snapshot_date").agg(
            F.sum("good").alias("good_lines"),
            F.sum("bad").alias("bad_lines"),
            F.count("qid").alias("listed_items"),
            F.count_if(F.col("usage") >= self.policy.add_threshold).alias(
                "qualifying_items"
            ),
        )

    @property
    def _totals(self) -> UpsertTable:
        schema = (
            "snapshot_date date, as_of int, good_lines long, bad_lines long, listed_items long, "
            "qualifying_items long"
        )
        keep_latest = partial(top_row_per_key, keys=["snapshot_date"], by=["as_of"])
        return self._upsert_table("totals", schema, keep_latest)


@dataclass(frozen=True)
class PolicyStates(StreamJob):
    """Maintains each item's protection state under the add and lift thresholds, and a change feed.

    An item missing from a snapshot has its protection lifted, so each snapshot must arrive
    atomically, as one Parquet file or as a directory moved into the inbox. Because every snapshot
    affects every item, state is stored in a table joined to each batch rather than in per-key
    streaming state. Rows dated on or before the last applied snapshot go to ``late_rows``.
    """

    def __post_init__(self) -> None:
        if self.files_per_batch is not None:
            raise ValueError("files_per_batch could split a list over two batches")

    @property
    def transitions(self) -> AppendTable:
        """Every add and lift, with the snapshot date and usage count that triggered it."""
        schema = "snapshot_date date, qid string, usage_count long, transition string"
        return self._append_table("transitions", schema)

    @property
    def late_rows(self) -> AppendTable:
        """Late-arriving rows, skipped for being no newer than the last applied snapshot."""
        return self._append_table("late_rows", schemas.USAGE_SNAPSHOTS)

    def source(self) -> DataFrame:
        return self._parquet_files(schemas.USAGE_SNAPSHOTS)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_batch_ids = self._states.batches(before=batch_id)
        state_df = self._states.read(prev_batch_ids[-1:])
        as_of = [row["as_of"] for row in state_df.select("as_of").take(1)]
        batch_dates = SnapshotCalendar.of(batch_df).dates
        calendar = SnapshotCalendar(
            tuple(d for d in batch_dates if not as_of or d > as_of[0])
        )
        if len(calendar) < len(batch_dates):
            _log.warning(
                "Setting aside usage rows that are not newer than %s", as_of[0]
            )
            self.late_rows.write(
                batch_id, batch_df.filter(F.col("snapshot_date") <= as_of[0])
            )
        if not calendar:
            return
        items_df = materialize(self._advance(state_df, batch_df, calendar), "states")
        changes_df = history.state_history(items_df, calendar).filter(
            F.col("transition").isNotNull()
        )
        run_concurrently(
            self.spark,
            partial(self.transitions.write, batch_id, changes_df.drop("is_protected")),
            partial(self._states.write, batch_id, self._after(items_df, calendar)),
        )
        # Retain the previous state version in case this batch has to be replayed from it.
        self._states.discard(prev_batch_ids[:-1])

    def result(self) -> DataFrame:
        return self._states.read(self._states.batches()[-1:]).drop("as_of")

    def _advance(
        self, state_df: DataFrame, batch_df: DataFrame, calendar: SnapshotCalendar
    ) -> DataFrame:
        """Outer-join the batch to stored state and compute each item's usage and state series."""
        null_series = F.array_repeat(F.lit(None).cast("long"), len(calendar))
        series = F.ifnull("series", null_series)
        policy = self.policy
        signals = history.threshold_signals(
            series, policy.add_threshold, policy.lift_threshold
        )
        states = history.accumulate_states(
            signals, F.ifnull("is_protected", F.lit(False))
        )
        items_df = history.usage_series(batch_df, calendar).join(
            state_df, "qid", "full"
        )
        return items_df.withColumns({"series": series, "states": states})

    @staticmethod
    def _after(items_df: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
        def get_transition(_: Column, index: Column) -> Column:
            return history.transition(
                F.get("states", index), F.get("states", index + 1)
            )

        def update_count(col_name: str, direction: str) -> Column:
            batch_count = F.size(
                F.filter("changes", lambda change: change == direction)
            )
            return (F.ifnull(col_name, F.lit(0)) + batch_count).alias(col_name)

        def update_last_date(col_name: str, array_col: str) -> Column:
            indices = F.transform(
                array_col, lambda value, index: F.when(value.isNotNull(), index)
            )
            return F.ifnull(calendar.date_at(F.array_max(indices)), col_name).alias(
                col_name
            )

        return items_df.withColumn(
            "changes", F.transform("series", get_transition)
        ).select(
            "qid",
            F.element_at("states", -1).alias("is_protected"),
            update_count("adds", ADD),
            update_count("lifts", LIFT),
            update_last_date("changed_on", "changes"),
            update_last_date("last_seen", "series"),
            F.lit(calendar.dates[-1]).alias("as_of"),
        )

    @property
    def _states(self) -> AppendTable:
        schema = (
            "qid string, is_protected boolean, adds long, lifts long, changed_on date, "
            "last_seen date, as_of date"
        )
        return self._append_table("states", schema)
