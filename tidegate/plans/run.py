"""Orchestrate a single job run: read the inputs and write the changes, new state and report."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import datetime_to_stamp, stamp_to_datetime
from tidegate.operators.gates import HELD
from tidegate.plans.inputs import RunInputs
from tidegate.plans.reconcile import recheck, reconcile
from tidegate.plans.records import StagedRun, quarantine_defects
from tidegate.plans.validation import validate_inputs
from tidegate.policy import DIRECTIONS, DEFAULT_POLICY, Policy
from tidegate.session import run_concurrently
from tidegate.sinks.ledger import Lease, Record
from tidegate.sinks.outputs import FINISHED, OutputStore, RunKey, get_run_key
from tidegate.sinks.state import LogAuthor

DECIDED = "decided"

_log = logging.getLogger(__name__)


class RunConflict(ValueError):
    """Raised when a run conflicts with the existing contents of its output directory."""


def list_live_runs(outputs: OutputStore) -> list[Record]:
    """Return the ``DECIDED`` ledger record of each live run, i.e. excluding dry runs."""
    return [
        run
        for run in outputs.ledger.records(DECIDED)
        if not run["task"]["policy"]["dry_run"]
    ]


def find_unfinished_run(outputs: OutputStore) -> datetime | None:
    """Return the run time of the live run that has stored decisions but not finished, if any."""
    finished_runs = outputs.finished_runs()
    pending_runs = [
        run for run in list_live_runs(outputs) if get_run_key(run) not in finished_runs
    ]
    return stamp_to_datetime(pending_runs[0]["run_ts"]) if pending_runs else None


def _find_run_time_by_purpose(
    outputs: OutputStore, purpose: str | None
) -> datetime | None:
    """Return the run time of the live run with the idempotency key ``purpose``, if any."""
    matches = [
        run
        for run in list_live_runs(outputs)
        if purpose and run["task"]["purpose"] == purpose
    ]
    return stamp_to_datetime(matches[0]["run_ts"]) if matches else None


def release(
    held_ts: int,
    inputs: RunInputs,
    outputs: OutputStore,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recheck the batch held by run ``held_ts`` against the current ``inputs`` and apply it.

    The release is a separate run that processes only the held candidates, without size limits.
    It is idempotent: a second call only resumes the first if that was interrupted. Returns the
    stored decisions, with each item's usage at the time it was held as ``planned_usage``.
    """
    if held_ts not in outputs.finished_runs() or datetime_to_stamp(run_time) <= held_ts:
        raise RunConflict(
            f"There is no earlier run {held_ts} whose batch could be released"
        )
    run = Run(inputs, outputs, run_time, policy.ungated(), releases=held_ts)
    decisions = run.or_earlier_one().execute()
    planned_usage = _read_held_decisions(held_ts, outputs).selectExpr(
        "qid", "usage_count AS planned_usage"
    )
    return decisions.join(planned_usage, "qid")


def _read_held_decisions(run_ts: int, outputs: OutputStore) -> DataFrame:
    return outputs.decisions.read(run_ts).filter(F.col("outcome") == HELD)


@dataclass(frozen=True)
class Run:
    """A job run, identified by its ``run_time``, with four steps: decide, lift, add and report.

    Each step commits a record to the output ledger and is skipped on retry. Executing an
    interrupted run again resumes it from its stored decisions, even if the inputs have since
    changed, so every change is applied and logged exactly once. The final ledger record makes
    the run's output visible to readers atomically.

    A run holds the output directory's lease while writing. A concurrent run is rejected before
    it writes anything, as is a run whose inputs were carried over from state that is now stale.

    If ``releases`` is set, the run processes that earlier run's held candidates instead of the
    current ones.
    """

    inputs: RunInputs
    outputs: OutputStore
    run_time: datetime
    policy: Policy = DEFAULT_POLICY
    releases: int | None = None

    @property
    def run_ts(self) -> int:
        """The run time as an integer timestamp."""
        return datetime_to_stamp(self.run_time)

    @property
    def name(self) -> RunKey:
        """The key that uniquely identifies this run in the output store."""
        return self.run_ts

    @property
    def purpose(self) -> str | None:
        """The idempotency key for this run's action on an earlier run, if any."""
        return self.releases and f"release {self.releases}"

    def or_earlier_one(self) -> Self:
        """Return a copy that reuses the run time of an earlier run with the same purpose, if any."""
        return replace(
            self,
            run_time=_find_run_time_by_purpose(self.outputs, self.purpose)
            or self.run_time,
        )

    def execute(self) -> DataFrame:
        """Execute all remaining steps and return the stored decisions."""
        self._take(
            self._decide,
            *(partial(self._apply, direction) for direction in DIRECTIONS),
            self._report,
        )
        return self.outputs.decisions.read(self.name)

    def decide(self) -> None:
        """Write the quarantined rows, item sets, decisions, commands, decision log and summary."""
        self._take(self._decide)

    def apply(self, direction: str) -> None:
        """Apply the changes for ``direction`` and commit the new state. Dry runs write no state."""
        self._take(partial(self._apply, direction))

    def report(self) -> None:
        """Make the run visible to readers, and publish its summary if it applied any changes."""
        self._take(self._report)

    def _take(self, *steps: Callable[[Lease], None]) -> None:
        if not self._is_due():
            return
        if self.policy.strict and not self._record(DECIDED):
            validate_inputs(self.inputs)
        with self.outputs.ledger.lease() as lease:
            # Recheck under the lease: another writer may have committed since the first check.
            for step in steps if self._is_due() else ():
                step(lease)

    def _is_due(self) -> bool:
        """Return whether any steps remain. Raise if the run conflicts with the ledger."""
        run_keys = map(get_run_key, self.outputs.ledger.records(DECIDED))
        if not all(isinstance(run_key, type(self.name)) for run_key in run_keys):
            raise RunConflict(
                "Runs by time and runs by usage list cannot share a folder"
            )
        if decided_record := self._record(DECIDED):
            if decided_record["task"] != json.loads(json.dumps(self._task())):
                raise RunConflict(
                    f"Run {self.name} was started with a different policy or batch"
                )
        elif not self.policy.dry_run:
            self._require_turn()
        return not self._record(FINISHED)

    def _require_turn(self) -> None:
        """Require a live run to come after all others, so it cannot reissue their changes."""
        if unfinished_run_time := find_unfinished_run(self.outputs):
            raise RunConflict(
                f"The run of {unfinished_run_time.isoformat()} must be finished first"
            )
        committed_versions = self.outputs.state.versions()
        if any(version > min(self._versions()) for version in committed_versions):
            raise RunConflict(f"Run {self.name} is older than the stored state")
        if self.inputs.carried_from not in (None, len(committed_versions)):
            raise RunConflict(f"The state has changed since run {self.name} read it")
        if _find_run_time_by_purpose(self.outputs, self.purpose):
            raise RunConflict(
                f"Another run has done the work of run {self.name} meanwhile"
            )

    def _decide(self, lease: Lease) -> None:
        if self._record(DECIDED):
            return
        inputs = self.inputs
        staged_run = StagedRun(self.outputs, self.name, self.run_time, lease.token)
        author, _ = run_concurrently(
            self.outputs.spark,
            partial(
                LogAuthor.find, inputs.audit_log, inputs.actors, self.policy.account
            ),
            partial(self._fill, staged_run),
        )
        metadata = {
            "run_ts": self.run_ts,
            "task": self._task(),
            "author": astuple(author),
        }
        lease.append(
            DECIDED, run=str(self.name), contents=staged_run.contents(), **metadata
        )

    def _apply(self, direction: str, lease: Lease) -> None:
        state = self.outputs.state
        versions = self._versions()
        decided_record = self._decided()
        version = next(
            name for name, directions in versions.items() if direction in directions
        )
        pending_versions = [name for name in versions if name not in state.versions()]
        if self.policy.dry_run or version not in pending_versions:
            return
        if version != pending_versions[0]:
            raise RunConflict("A run's lifts must be stored before its adds")
        uses_stored_state = (
            self.inputs.carried_from is not None and state.table.latest() is not None
        )
        site_restrictions = (
            None
            if uses_stored_state or version != min(versions)
            else self.inputs.restrictions
        )
        commands = self.outputs.changes.of(decided_record["contents"])
        commands = commands.filter(F.col("direction").isin(*versions[version]))
        author = LogAuthor(*decided_record["author"])
        state.commit(
            lease,
            version,
            site_restrictions,
            commands,
            author,
            decided_record["run_ts"],
        )

    def _report(self, lease: Lease) -> None:
        contents = self._decided()["contents"]
        committed_versions = self.outputs.state.versions()
        dry_run, published = self.policy.dry_run, False
        if not dry_run and max(self._versions()) not in committed_versions:
            raise RunConflict("A run's changes must be stored before its report")
        if metrics := self.outputs.summaries.of(contents).first():
            _log.info("Run finished: %s", metrics.asDict())
            published = not dry_run and metrics["added"] + metrics["lifted"] > 0
        metadata = {
            "version": len(committed_versions),
            "dry_run": dry_run,
            "published": published,
        }
        lease.append(FINISHED, run=str(self.name), **contents, **metadata)

    def _task(self) -> Record:
        """Return the run's policy and purpose, which must be unchanged when the run is resumed."""
        return {"policy": asdict(self.policy), "purpose": self.purpose}

    def _versions(self) -> dict[str, tuple[str, ...]]:
        """Map each state version this run writes to its directions, in commit order."""
        return {
            f"{self.name}-{step}-{direction}": (direction,)
            for step, direction in enumerate(DIRECTIONS, 1)
        }

    def _fill(self, staged_run: StagedRun) -> None:
        """Write the reconciliation results to ``staged_run`` and quarantine invalid input rows."""
        inputs = self.inputs
        outputs = self.outputs
        policy = self.policy

        def write_results() -> None:
            if self.releases is None:
                staged_run.store_findings(reconcile(inputs, policy))
            else:
                staged_run.store_findings(
                    recheck(
                        _read_held_decisions(self.releases, outputs), inputs, policy
                    )
                )

        write_quarantine = partial(
            quarantine_defects, inputs, policy, outputs, self.name
        )
        run_concurrently(outputs.spark, write_results, write_quarantine)

    def _decided(self) -> Record:
        if decided_record := self._record(DECIDED):
            return decided_record
        raise RunConflict(f"Run {self.name} has not decided yet")

    def _record(self, kind: str) -> Record | None:
        records = self.outputs.ledger.records(kind)
        return next(
            (record for record in records if record["run"] == str(self.name)), None
        )
