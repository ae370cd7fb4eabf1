"""Trigger a run for each usage snapshot as soon as a manifest marks it complete."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidegate import schemas
from tidegate.functions.literals import literal_table
from tidegate.operators.classify import ITEM_SETS
from tidegate.plans.list_runs import REPEATED, SnapshotAnnouncement, SnapshotRuns
from tidegate.sinks.outputs import OutputStore
from tidegate.sinks.state import StateStore
from tidegate.sources.tables import Tables
from tidegate.streaming.job import StreamJob
from tidegate.streaming.tables import AppendTable

_REPORT_COLUMNS = (
    *("listed_items", "qualifying_items", "total_items", "qualifying_percent"),
    *("quarantined_rows", "legacy_items", "blacklist_entries"),
    *(f"n_{name}" for name in ITEM_SETS),
    *("added", "lifted", "add_stats", "lift_stats"),
)


@dataclass(frozen=True)
class ManifestTriggeredRuns(StreamJob):
    """Computes, applies and reports decisions in one run per announced snapshot.

    Manifests arrive in the input directory; snapshots and the initial state come from ``tables``.
    A manifest triggers a run if its snapshot is non-empty and newer than all processed snapshots.
    A single commit record makes a run's state, changes, item sets and report visible. A run
    interrupted before the commit is completed when its micro-batch is replayed. For
    ``fresh_state``, see :class:`~tidegate.plans.list_runs.SnapshotRuns`.
    """

    tables: Tables
    fresh_state: bool = False

    @cached_property
    def runs(self) -> SnapshotRuns:
        """The snapshot runs triggered by this stream."""
        return SnapshotRuns(self.tables, self.folder, self.policy, self.fresh_state)

    @property
    def outputs(self) -> OutputStore:
        """Each snapshot's decisions, commands, decision log, item sets, quarantine and summary."""
        return self.runs.outputs

    @property
    def state(self) -> StateStore:
        """The restrictions and log events after each run, versioned by snapshot date."""
        return self.outputs.state

    @property
    def skipped(self) -> AppendTable:
        """The manifests that triggered no run, with the ``reason`` and number of ``copies``."""
        schema = (
            "snapshot_date date, announced_at timestamp, reason string, copies long"
        )
        return self._append_table("skipped_manifests", schema)

    def source(self) -> DataFrame:
        return self._parquet_files(schemas.SNAPSHOT_MANIFESTS)

    def start(self, **trigger: Any) -> StreamingQuery:
        self.runs.begin()
        return super().start(**trigger)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.skipped.write(
            batch_id, self._skipped_in(batch_df, self.runs.work_off(batch_df, batch_id))
        )

    def result(self) -> DataFrame:
        decisions_df = self.outputs.decisions.read()
        return decisions_df.select(
            "snapshot_date", "qid", "direction", "usage_count", "outcome"
        )

    def reports(self) -> DataFrame:
        """Return each snapshot's report metrics and whether they were ``published``."""
        published = (F.col("added") + F.col("lifted") > 0).alias("published")
        return self.outputs.summaries.read().select(
            "snapshot_date", *_REPORT_COLUMNS, published
        )

    def _skipped_in(
        self, batch_df: DataFrame, announcements: list[SnapshotAnnouncement]
    ) -> DataFrame:
        """Return the batch's manifests, excluding the one copy that triggered each run."""
        announcements_df = literal_table(
            self.spark, announcements, "snapshot_date date, at long, reason string"
        )
        triggered_run = F.col("reason").isNull() & (
            F.unix_micros("announced_at") == F.col("at")
        )
        return (
            batch_df.groupBy("snapshot_date", "announced_at")
            .count()
            .join(announcements_df, "snapshot_date")
            .select(
                "snapshot_date",
                "announced_at",
                F.ifnull("reason", F.lit(REPEATED)).alias("reason"),
                (F.col("count") - triggered_run.cast("int")).alias("copies"),
            )
            .filter(F.col("copies") > 0)
        )
