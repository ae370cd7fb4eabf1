"""Execute one run per announced usage snapshot, each starting from the previous run's state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import datetime_to_stamp, stamp_to_datetime, utc_date
from tidegate.operators.history import SnapshotCalendar
from tidegate.operators.usage import get_snapshot
from tidegate.plans.inputs import RunInputs
from tidegate.plans.run import Run, list_live_runs
from tidegate.policy import DIRECTIONS, DEFAULT_POLICY, Policy
from tidegate.session import run_concurrently
from tidegate.sinks.compact_log import CompactedLog
from tidegate.sinks.ledger import Record
from tidegate.sinks.outputs import OutputStore, get_run_key
from tidegate.sources.tables import Tables

REPEATED = "repeated"
LATE = "late"
EMPTY = "empty"


class SnapshotAnnouncement(NamedTuple):
    """A snapshot's earliest manifest in a batch.

    ``at`` is its time in epoch microseconds. ``reason`` is the skip reason, or None if it is due.
    """

    snapshot_date: date
    at: int
    reason: str | None


@dataclass(frozen=True)
class SnapshotRun(Run):
    """The run for one snapshot, keyed by date. Its lifts and adds commit as one state version."""

    _: KW_ONLY
    snapshot_date: date
    batch_id: int | None

    @property
    def name(self) -> date:
        return self.snapshot_date

    def _task(self) -> Record:
        return {**super()._task(), "batch": self.batch_id}

    def _versions(self) -> dict[str, tuple[str, ...]]:
        return {str(self.name): DIRECTIONS}


class SnapshotRuns:
    """Orchestrates runs for the usage snapshots in ``tables``, writing to ``folder``.

    By default, the restrictions and log are read from ``tables`` once and are then updated only by
    the job itself. With ``fresh_state``, each run reloads the current restrictions and ingests new
    log rows. It therefore sees manual changes made between runs, and sees its own earlier changes
    to the extent that the site has applied them.
    """

    def __init__(
        self,
        tables: Tables,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
        fresh_state: bool = False,
    ) -> None:
        if policy.dry_run:
            raise ValueError(
                "Each run needs the state that the last one left, so none can be dry"
            )
        self.tables = tables
        self.policy = policy
        self.fresh_state = fresh_state
        self.outputs = OutputStore(
            tables.spark, folder, "snapshot_date", keep_item_sets=True
        )
        self.log = CompactedLog(tables.spark, f"{folder}/compact_log")

    def begin(self) -> None:
        """Initialize the state and log if missing. With ``fresh_state``, always update the log."""
        tables, tasks = self.tables, []
        if self.outputs.state.table.latest() is None:
            tasks.append(lambda: self.outputs.state.begin(tables.page_restrictions))
        if self.fresh_state or self.log.table.latest() is None:
            tasks.append(lambda: self.log.catch_up(tables.audit_log, tables.actors))
        run_concurrently(tables.spark, *tasks)

    def announcements(
        self, manifests: DataFrame, batch_id: int | None = None
    ) -> list[SnapshotAnnouncement]:
        """Return the snapshots announced in a batch of ``manifests``, in announcement order.

        A snapshot is due if it is non-empty and newer than all processed snapshots. Runs from the
        same ``batch_id`` do not count as processed, so replaying a batch gives the same result.
        """
        # Only the earliest manifest for a date can trigger a run, so collect one row per date.
        min_announced_at = F.min(F.unix_micros("announced_at"))
        first_seen = dict(
            manifests.groupBy("snapshot_date").agg(min_announced_at).collect()
        )
        snapshots = self.tables.usage_snapshots.filter(
            F.col("snapshot_date").isin(list(first_seen))
        )
        runs = [] if batch_id is None else list_live_runs(self.outputs)
        batch_dates = [
            get_run_key(run) for run in runs if run["task"].get("batch") == batch_id
        ]
        processed_dates = [
            day for day in self.outputs.finished_runs() if day not in batch_dates
        ]
        loaded_dates = SnapshotCalendar.of(snapshots).dates
        results = []
        for day in sorted(first_seen, key=lambda day: (first_seen[day], day)):
            results.append(
                SnapshotAnnouncement(
                    day,
                    first_seen[day],
                    _reason_to_skip(day, processed_dates, loaded_dates),
                )
            )
            if results[-1].reason is None:
                processed_dates.append(day)
        return results

    def run_of(
        self, announcement: SnapshotAnnouncement, batch_id: int | None = None
    ) -> SnapshotRun:
        """Build the run for a due snapshot from the currently stored state."""
        self.begin()
        day = announcement.snapshot_date
        state = self.outputs.state
        inputs = RunInputs.from_tables(
            self.tables, usage=get_snapshot(self.tables.usage_snapshots, day)
        )
        site_stats = inputs.site_stats
        if site_stats is not None:
            site_stats = site_stats.filter(utc_date(F.col("fetched_at")) <= day)
        inputs = replace(inputs, audit_log=self.log.as_log(), site_stats=site_stats)
        if not self.fresh_state:
            inputs = inputs.carried_over(state)

        # The run's events must be the latest in the log, even if its manifest is older.
        announced_ts = datetime_to_stamp(
            datetime.fromtimestamp(announcement.at // 10**6, timezone.utc)
        )
        log_ts = max(
            announced_ts,
            self.log.extent().log_ts,
            *map(state.log_ts, state.versions()[-1:]),
        )
        run_args = inputs, self.outputs, stamp_to_datetime(log_ts), self.policy
        return SnapshotRun(*run_args, snapshot_date=day, batch_id=batch_id)

    def work_off(
        self, manifests: DataFrame, batch_id: int | None = None
    ) -> list[SnapshotAnnouncement]:
        """Process every due snapshot in a batch of ``manifests`` and return all announcements."""
        self.begin()
        announcements = self.announcements(manifests, batch_id)
        for announcement in announcements:
            if (
                announcement.reason is None
                and announcement.snapshot_date not in self.outputs.finished_runs()
            ):
                self.run_of(announcement, batch_id).execute()
        return announcements


def _reason_to_skip(
    day: date, processed_dates: Sequence[date], loaded_dates: Sequence[date]
) -> str | None:
    if day in processed_dates:
        return REPEATED
    if processed_dates and day < processed_dates[-1]:
        return LATE
    return None if day in loaded_dates else EMPTY
