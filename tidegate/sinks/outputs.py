"""The job's output folder, with read access to its finished runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate import storage
from tidegate.operators.summary import with_cooldown_list
from tidegate.sinks.item_sets import create_empty_item_sets, read_item_sets
from tidegate.sinks.ledger import Ledger, MissingDataError, Record
from tidegate.sinks.partitions import PartitionedTable
from tidegate.sinks.state import StateStore

RunKey = int | date

# The kind of ledger record that atomically makes all of a run's tables visible.
FINISHED = "finished"

_KEY_TYPES = {"run_ts": "long", "snapshot_date": "date"}
_DECISION_COLUMNS = (
    "direction string, qid string, usage_count long, username string, page_id long, "
    "outcome string, found_restrictions string, position long"
)
_CHANGE_COLUMNS = (
    "qid string, run_ts long, direction string, page_id long, kind string, level string, "
    "expiry string, expected_state string, reason string"
)
_LOG_COLUMNS = "line_no long, direction string, qid string, outcome string, severity string, message string"
_SUMMARY_COLUMNS = (
    "run_time string, usage_source string, blacklist_source string, add_threshold long, "
    "lift_threshold long, add_limit long, lift_limit long, hard_limit long, min_subscribers long, "
    "listed_items long, qualifying_items long, qualifying_percent double, total_items long, "
    "quarantined_rows long, legacy_items long, blacklist_entries long, n_protected long, "
    "n_managed long, n_other long, n_already_set long, n_to_add long, n_to_lift long, "
    "n_in_cooldown long, added long, lifted long, add_stats string, lift_stats string, "
    "dry_run boolean, run_ts long"
)
_TABLES = {
    "decisions": _DECISION_COLUMNS,
    "changes": _CHANGE_COLUMNS,
    "decision_log": _LOG_COLUMNS,
    "summaries": _SUMMARY_COLUMNS,
    "cooldown_pages": "page_no long, items long, cooldown_list string",
    "left_alone": "qid string, action string, usage_count long, username string",
    "reversals": f"{_DECISION_COLUMNS}, log_id long, superseded_by long",
}


def get_run_key(record: Record) -> RunKey:
    """Parse the run key from a ledger record."""
    return (
        int(record["run"])
        if record["run"].isdigit()
        else date.fromisoformat(record["run"])
    )


@dataclass(frozen=True)
class OutputStore:
    """All run outputs in ``folder``. Its tables expose only finished runs.

    Attributes:
        spark: The Spark session.
        folder: The root folder of the tables and their ledger.
        key: The column that identifies a run: ``run_ts``, or its usage list's ``snapshot_date``.
        keep_item_sets: Whether to retain item sets per run instead of overwriting the last run's.
    """

    spark: SparkSession
    folder: str
    key: str = "run_ts"
    keep_item_sets: bool = False

    @classmethod
    def found_in(cls, spark: SparkSession, folder: str) -> OutputStore:
        """Open the outputs in ``folder``, inferring the run key column from the ledger."""
        finished = Ledger(spark, folder).records(FINISHED)
        keyed_by_date = finished and isinstance(get_run_key(finished[0]), date)
        return cls(spark, folder, "snapshot_date" if keyed_by_date else "run_ts")

    @cached_property
    def ledger(self) -> Ledger:
        """The transaction log of all committed steps."""
        return Ledger(self.spark, self.folder)

    @property
    def state(self) -> StateStore:
        """The restrictions and log events after all stored changes, as input to the next step."""
        return StateStore(self.ledger)

    @property
    def decisions(self) -> RunTable:
        """Every run's candidates and their outcomes."""
        return RunTable(self, "decisions")

    @property
    def left_alone(self) -> RunTable:
        """The items each run reported but did not change: those in cooldown or already set."""
        return RunTable(self, "left_alone")

    @property
    def changes(self) -> RunTable:
        """Every run's commands, for the client that executes them."""
        return RunTable(self, "changes")

    @property
    def decision_log(self) -> RunTable:
        """Every run's decisions as human-readable messages."""
        return RunTable(self, "decision_log")

    @property
    def summaries(self) -> RunTable:
        """The run history: one row of metrics per run, including dry runs."""
        return RunTable(self, "summaries")

    @property
    def cooldown_pages(self) -> RunTable:
        """Every run's full cooldown list, paginated and stored separately from its summary."""
        return RunTable(self, "cooldown_pages")

    @property
    def reversals(self) -> RunTable:
        """The decisions of every revert, with the log events they refer to."""
        return RunTable(self, "reversals")

    @property
    def item_sets(self) -> str:
        """The shared item set folder, overwritten by each run unless ``keep_item_sets`` is set."""
        return f"{self.folder}/item_sets"

    def quarantine(self, reason: str) -> str:
        """Return the quarantine folder for input rows rejected for ``reason``."""
        return f"{self.folder}/quarantine/{reason}"

    def finished_runs(self) -> list[RunKey]:
        """Return the keys of the finished runs, in completion order."""
        return [get_run_key(record) for record in self.ledger.records(FINISHED)]

    def view(self, run_key: RunKey | None = None) -> OutputSnapshot:
        """Return the snapshot as of a finished run, by default the latest non-dry run."""
        records = self.ledger.records(FINISHED)
        for count, record in reversed(list(enumerate(records, 1))):
            if record["run"] == str(run_key) or (
                run_key is None and not record["dry_run"]
            ):
                return OutputSnapshot(self, tuple(records[:count]))
        if run_key is not None:
            raise MissingDataError(f"{self.folder} has no finished run {run_key}")
        return OutputSnapshot(self, ())

    def summary(self, run_key: RunKey) -> DataFrame:
        """Return a finished run's metrics and its ``cooldown_list`` as a single row."""
        return with_cooldown_list(
            self.summaries.read(run_key), self.cooldown_pages.read(run_key)
        )

    def published(self) -> DataFrame:
        """Return the metrics of the latest non-dry run that made changes, if any.

        That run's cooldown pages also remain available.
        """
        return self.view().report()


@dataclass(frozen=True)
class RunTable:
    """The table ``name`` across all runs. Each run attempt writes to a staging (*draft*) folder."""

    outputs: OutputStore
    name: str

    @property
    def schema(self) -> StructType:
        """The table's schema, including the run key column."""
        key_ddl = f"{self.outputs.key} {_KEY_TYPES[self.outputs.key]}"
        columns_ddl = _TABLES[self.name]
        return StructType.fromDDL(
            columns_ddl if key_ddl in columns_ddl else f"{columns_ddl}, {key_ddl}"
        )

    def read(self, run_key: RunKey | None = None) -> DataFrame:
        """Read the rows of one finished run, or of all finished runs by default."""
        if run_key is None:
            return self.of(*self.outputs.ledger.records(FINISHED))
        return self.of(self.outputs.view(run_key).records[-1])

    def of(self, *records: Record) -> DataFrame:
        """Read the rows in the staging folders referenced by the given ledger records."""
        staging_folders = [
            record["draft"] for record in records if self.name in record["tables"]
        ]
        return self.outputs.spark.read.schema(self.schema).parquet(
            *map(self._path, staging_folders)
        )

    def store(self, staging_folder: str, run_key: RunKey, df: DataFrame) -> DataFrame:
        """Write ``df`` with its run key to ``staging_folder`` and return the stored rows."""
        key_column = self.outputs.key
        keyed_df = df.withColumn(
            key_column, F.lit(str(run_key)).cast(_KEY_TYPES[key_column])
        )
        return storage.store(
            keyed_df.select(*self.schema.names), self._path(staging_folder)
        )

    def export(self, folder: str) -> PartitionedTable:
        """Return a plain Parquet table in ``folder`` with this schema, partitioned by run key.

        Intended for consumers that do not use this library.
        """
        return PartitionedTable(
            self.outputs.spark, folder, self.outputs.key, self.schema
        )

    def _path(self, staging_folder: str) -> str:
        return self.outputs.ledger.path(f"{staging_folder}/{self.name}")


@dataclass(frozen=True)
class OutputSnapshot:
    """The outputs as of the last finished run in ``records``, isolated from later runs."""

    outputs: OutputStore
    records: tuple[Record, ...]

    @property
    def run(self) -> RunKey | None:
        """The key of the snapshot's run; ``None`` if no run has finished."""
        return get_run_key(self.records[-1]) if self.records else None

    @property
    def version(self) -> int:
        """The state version number after the run; 0 is the initial snapshot."""
        return self.records[-1]["version"] if self.records else 0

    def restrictions(self, as_of: int | None = None) -> DataFrame:
        """Return the full restriction table after the run, or ``as_of`` an earlier version."""
        if as_of is not None and as_of > self.version:
            raise MissingDataError(
                f"The finished runs reach only to version {self.version}"
            )
        return self.outputs.state.restrictions(self.version if as_of is None else as_of)

    def restriction_history(self) -> DataFrame:
        """Return the version ranges in which each restriction was valid, up to this version."""
        return self.outputs.state.table.history(self.version)

    def log_events(self) -> DataFrame:
        """Return the raw log rows added by all runs up to and including this one."""
        return self.outputs.state.log_events(self.version)

    def decisions(self) -> DataFrame:
        """Return the run's candidates and their outcomes."""
        return self.outputs.decisions.of(*self.records[-1:])

    def changes(self) -> DataFrame:
        """Return the run's commands."""
        return self.outputs.changes.of(*self.records[-1:])

    def decision_log(self) -> DataFrame:
        """Return the run's decisions as human-readable messages."""
        return self.outputs.decision_log.of(*self.records[-1:])

    def item_sets(self) -> DataFrame:
        """Return the run's seven item sets. Raises once another run starts overwriting them."""
        if not self.records or "item_sets" not in self.records[-1]:
            return create_empty_item_sets(self.outputs.spark)
        path, edition = self.records[-1]["item_sets"]
        return read_item_sets(
            self.outputs.spark, self.outputs.ledger.path(path), edition
        )

    def report(self) -> DataFrame:
        """Return the published metrics, from the latest run in this snapshot that made changes."""
        published = [record for record in self.records if record["published"]]
        return self.outputs.summaries.of(*published[-1:])
