"""Revert the changes made by an incorrect run."""

from __future__ import annotations

import logging
from dataclasses import KW_ONLY, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import to_utc, datetime_to_stamp
from tidegate.operators.checks import SUCCESSFUL
from tidegate.operators.ordering import with_row_numbers
from tidegate.operators.reversals import check_reversals, get_latest_bot_changes
from tidegate.plans.inputs import RunInputs
from tidegate.plans.reconcile import build_check_inputs_for_items
from tidegate.plans.records import StagedRun
from tidegate.plans.run import Run, RunConflict
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.session import run_concurrently
from tidegate.sinks.ledger import Record
from tidegate.sinks.outputs import OutputStore
from tidegate.storage import materialize

_log = logging.getLogger(__name__)


def revert(
    started: datetime,
    inputs: RunInputs,
    outputs: OutputStore,
    run_time: datetime,
    policy: Policy = DEFAULT_POLICY,
    *,
    ended: datetime | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Revert the bot account's changes on the site from ``started`` until ``ended``, if given.

    Changes are read from the site's log (``log``, defaulting to ``inputs.audit_log``), so commands
    that were never applied need no revert. Protections modified since then are skipped, and the
    rest go through the usual run checks. Usage, size limits and the cap are ignored.

    The revert is a separate run with commands, a decision log and a new state, but no item sets or
    report. It is idempotent: a second call only resumes the first if that was interrupted. Returns
    the stored reversals.
    """
    if to_utc(run_time) <= to_utc(started):
        raise RunConflict("A run can be taken back only after it has started")
    reason = f"Taking back the run of {to_utc(started):%Y-%m-%d %H:%M} UTC"
    policy = replace(
        policy, min_subscribers=None, add_reason=reason, lift_reason=reason
    )
    log = inputs.audit_log if log is None else log
    run = Revert(
        inputs, outputs, run_time, policy, started=started, ended=ended, log=log
    )
    run = run.or_earlier_one()
    run.execute()
    return outputs.reversals.read(run.name)


@dataclass(frozen=True)
class Revert(Run):
    """A run that reverts the bot's changes in ``log`` between ``started`` and ``ended``."""

    _: KW_ONLY
    started: datetime
    ended: datetime | None
    log: DataFrame

    @property
    def purpose(self) -> str:
        return f"revert {datetime_to_stamp(self.started)}"

    def _task(self) -> Record:
        return {
            **super()._task(),
            "until": self.ended and datetime_to_stamp(self.ended),
        }

    def _fill(self, staged_run: StagedRun) -> None:
        inputs = self.inputs
        outputs = self.outputs
        policy = self.policy
        bot_changes = get_latest_bot_changes(
            self.log, inputs.actors, self.started, self.ended, policy
        )
        changes = materialize(bot_changes, "own-changes")
        ranked_changes, check_inputs = run_concurrently(
            outputs.spark,
            lambda: with_row_numbers(changes, ["direction"], ["log_id"]).drop(
                "group_size"
            ),
            lambda: build_check_inputs_for_items(changes, inputs, policy),
        )
        reversals = staged_run.store(
            outputs.reversals, check_reversals(ranked_changes, check_inputs, policy)
        )
        cause = F.concat_ws(
            "; ",
            F.concat(F.lit("undoes log event "), "log_id"),
            F.concat(F.lit("followed by log event "), "superseded_by"),
        )
        unreverted_counts, *_ = run_concurrently(
            outputs.spark,
            reversals.filter(F.col("outcome") != SUCCESSFUL)
            .groupBy("outcome")
            .count()
            .collect,
            lambda: staged_run.store(outputs.decisions, reversals),
            lambda: staged_run.store_orders(reversals, policy, cause),
        )
        for outcome, count in sorted(unreverted_counts):
            _log.warning("%d changes are not undone: %s", count, outcome)
