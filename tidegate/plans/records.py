"""Outputs that every run writes before applying changes, regardless of how it was triggered."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.operators.changes import build_change_commands
from tidegate.operators.classify import ALREADY_SET, COOLDOWN
from tidegate.operators.summary import decision_log
from tidegate.plans.inputs import RunInputs
from tidegate.plans.reconcile import Reconciliation
from tidegate.policy import Policy
from tidegate.session import run_concurrently
from tidegate.sinks.item_sets import write_item_sets
from tidegate.sinks.ledger import Record
from tidegate.sinks.outputs import OutputStore, RunKey, RunTable
from tidegate.sinks.quarantine import write_quarantine


def quarantine_defects(
    inputs: RunInputs, policy: Policy, outputs: OutputStore, run: RunKey
) -> None:
    """Write invalid input rows to the quarantine partitions for ``run``."""
    writes = [
        partial(
            write_quarantine,
            invalid_df,
            f"{outputs.quarantine(defect_type)}/{outputs.key}={run}",
        )
        for defect_type, invalid_df in inputs.defects(policy).items()
    ]
    run_concurrently(outputs.spark, *writes)


@dataclass
class StagedRun:
    """The output tables of one run attempt, staged in a directory named after its lease token."""

    outputs: OutputStore
    run: RunKey
    run_time: datetime
    token: int
    _tables: list[str] = field(default_factory=list, init=False)
    _notes: Record = field(default_factory=dict, init=False)

    @property
    def path(self) -> str:
        """The staging directory, relative to the output root."""
        return f"runs/{self.run}/{self.token}"

    def contents(self) -> Record:
        """Return the metadata a ledger record needs to reference all staged outputs."""
        return {"draft": self.path, "tables": sorted(self._tables), **self._notes}

    def store(self, table: RunTable, df: DataFrame) -> DataFrame:
        """Stage ``df`` as this run's rows of ``table`` and return the stored rows."""
        self._tables.append(table.name)
        return table.store(self.path, self.run, df)

    def store_findings(self, reconciliation: Reconciliation) -> None:
        """Stage the run's decisions, commands, log, item sets, cooldown list and summary."""
        outputs = self.outputs

        def store_decisions() -> None:
            decisions = self.store(outputs.decisions, reconciliation.decisions)
            materialized = replace(reconciliation, decisions=decisions)
            run_concurrently(
                outputs.spark,
                lambda: self.store(
                    outputs.summaries, materialized.figures(self.run_time)
                ),
                lambda: self.store_orders(decisions, reconciliation.policy),
            )

        run_concurrently(
            outputs.spark,
            store_decisions,
            lambda: self._store_item_sets(reconciliation),
            lambda: self.store(outputs.cooldown_pages, reconciliation.cooldown_pages()),
            lambda: self.store(
                outputs.left_alone, _filter_report_only(reconciliation.classified)
            ),
        )

    def store_orders(
        self, decisions: DataFrame, policy: Policy, cause: Column | None = None
    ) -> None:
        """Stage the change commands and decision log derived from the stored ``decisions``."""
        outputs = self.outputs
        run_ts = datetime_to_stamp(self.run_time)
        run_concurrently(
            outputs.spark,
            lambda: self.store(
                outputs.changes, build_change_commands(decisions, run_ts, policy)
            ),
            lambda: self.store(outputs.decision_log, decision_log(decisions, cause)),
        )

    def _store_item_sets(self, reconciliation: Reconciliation) -> None:
        path = f"{self.path}/item_sets" if self.outputs.keep_item_sets else "item_sets"
        version = write_item_sets(
            reconciliation.classified,
            self.outputs.ledger.path(path),
            reconciliation.sizes,
        )
        self._notes["item_sets"] = [path, version]


def _filter_report_only(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("action").isin(COOLDOWN, ALREADY_SET))
