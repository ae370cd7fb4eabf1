"""The site's state after the job's own changes, persisted for the next run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate import schemas, storage
from tidegate.operators.changes import (
    apply_commands,
    commands_to_changes,
    commands_to_events,
)
from tidegate.operators.events import account_ids
from tidegate.session import run_concurrently
from tidegate.sinks.ledger import Lease, Ledger, Record
from tidegate.sinks.versions import VersionedTable

_STATE = "state"


@dataclass(frozen=True)
class LogAuthor:
    """The account that new log events are attributed to, and the highest log id in use."""

    account: str
    actor_id: int
    last_log_id: int

    @classmethod
    def find(cls, audit_log: DataFrame, actors: DataFrame, account: str) -> LogAuthor:
        """Look up the actor id and highest log id. An unknown account gets an unused actor id."""
        actor_id_subquery = (
            account_ids(actors, account).select(F.min("actor_id")).scalar()
        )
        last_log_id, actor_id = (
            audit_log.select(F.max("log_id")).select("*", actor_id_subquery).first()
        )
        if actor_id is None:
            used_ids = actors.select("actor_id").union(audit_log.select("log_actor"))
            actor_id = (used_ids.select(F.max("actor_id")).first()[0] or 0) + 1
        return cls(account, actor_id, last_log_id or 0)


@dataclass(frozen=True)
class StateStore:
    """Versions of the restriction table, each with the log events that produced it.

    Version 0 is a full snapshot. Each commit then stores only a delta, with the next version number
    and a name that sorts after all earlier ones. The audit log is not copied either: the full log
    is the original plus the events stored here.
    """

    ledger: Ledger

    @property
    def table(self) -> VersionedTable:
        """The restriction table by version number, with history and compaction support."""
        key_columns = ("pr_page", "pr_type")
        return VersionedTable(
            self.ledger, "state/restrictions", schemas.PAGE_RESTRICTIONS, key_columns
        )

    def versions(self) -> list[str]:
        """Return the names of the committed versions, starting at version 1."""
        return [record["version"] for record in self.ledger.records(_STATE)]

    def begin(self, restrictions: DataFrame) -> None:
        """Write ``restrictions`` as version 0, unless the table is already initialized."""
        if self.table.latest() is None:
            with self.ledger.lease() as lease:
                if self.table.latest() is None:
                    lease.append(
                        "start", parts=[self.table.write_whole(lease, 0, restrictions)]
                    )

    def commit(
        self,
        lease: Lease,
        version: str,
        restrictions: DataFrame | None,
        commands: DataFrame,
        author: LogAuthor,
        log_ts: int,
    ) -> None:
        """Commit a new version with the stored ``commands`` applied, along with their log events.

        Commands apply to the latest version or, if given, to the site's current ``restrictions``.
        In that case the delta also captures how those have drifted from the latest version.
        """
        table, last_id = self.table, author.last_log_id
        if prior_versions := self.versions():
            if version <= prior_versions[-1]:
                raise ValueError(
                    f"Cannot store version {version} after {prior_versions[-1]}"
                )
            last_id = max(last_id, self.author(prior_versions[-1]).last_log_id)
        version_number = len(prior_versions) + 1
        events_path = f"state/log_events/{version}-{lease.token}"

        def write_log_events() -> int:
            events = commands_to_events(commands, last_id + 1, log_ts, author.actor_id)
            stored = storage.store(events, self.ledger.path(events_path))
            return stored.select(F.ifnull(F.max("log_id"), F.lit(last_id))).first()[0]

        changes = commands_to_changes(commands)
        writes = []
        if table.latest() is None:
            writes.append(partial(table.write_whole, lease, 0, restrictions))
        elif restrictions is not None:
            changes = table.difference(
                table.read(), apply_commands(restrictions, commands)
            )
        writes.append(partial(table.write_changes, lease, version_number, changes))

        new_last_id, *parts = run_concurrently(
            self.ledger.spark, write_log_events, *writes
        )
        author_fields = [author.account, author.actor_id, new_last_id]
        metadata = {"version": version, "author": author_fields, "log_ts": log_ts}
        lease.append(_STATE, **metadata, events=events_path, parts=parts)

    def author(self, version: str) -> LogAuthor:
        """Return the author of the events in ``version``, with the highest log id after them."""
        return LogAuthor(*self._record(version)["author"])

    def log_ts(self, version: str) -> int:
        """Return the timestamp of the events in ``version``."""
        return self._record(version)["log_ts"]

    def restrictions(self, version: str | int) -> DataFrame:
        """Return the full restriction table as of the given version name or number."""
        version_number = (
            self.versions().index(version) + 1 if isinstance(version, str) else version
        )
        return self.table.read(version_number)

    def log_events(self, max_version: int | None = None) -> DataFrame:
        """Return the raw log rows added by versions up to ``max_version``, by default all."""
        records = self.ledger.records(_STATE)[:max_version]
        paths = [self.ledger.path(record["events"]) for record in records]
        return self.ledger.spark.read.schema(schemas.AUDIT_LOG).parquet(*paths)

    def _record(self, version: str) -> Record:
        return self.ledger.records(_STATE)[self.versions().index(version)]
