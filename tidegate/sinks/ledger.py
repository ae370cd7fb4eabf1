"""The ledger: an output folder's transaction log, which tracks commits and the writer lease.

Tables are written to new folders and stay invisible until a ledger record references them. Records
have consecutive sequence numbers, each of which can be claimed only once. A failed write is
therefore never visible to readers, and one record can commit any number of tables atomically.

A writer first acquires a lease, whose sequence number is its fencing token. It appends only
directly after its own last record. Once another writer takes over, that number is taken and the
previous writer can no longer commit. Clocks only determine when a takeover is allowed.
"""

from __future__ import annotations

import logging
import os
import socket
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from tidegate import storage

Record = dict[str, Any]

# How long a lease lasts without renewal (e.g. its writer was killed) before another can take over.
LEASE_DURATION = timedelta(minutes=15)
_RENEWALS_PER_LEASE = 3

_log = logging.getLogger(__name__)


class WriterConflictError(RuntimeError):
    """Raised when another writer holds the folder's lease or has taken it over."""


class MissingDataError(LookupError):
    """Raised when the requested data is missing from a folder or is incomplete."""


@dataclass(frozen=True)
class Ledger:
    """The transaction log in ``<folder>/_ledger``. Paths in records are relative to ``folder``."""

    spark: SparkSession
    folder: str
    _known: list[Record] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _lock: Any = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    def records(self, kind: str | None = None) -> list[Record]:
        """Return the records, oldest first, optionally filtered by ``kind``. Reads are cached."""
        with self._lock:
            while storage.exists(self.spark, path := self._place(len(self._known))):
                self._known.append(storage.read_claim(self.spark, path))
            return [record for record in self._known if kind in (None, record["kind"])]

    @contextmanager
    def lease(self, duration: timedelta = LEASE_DURATION) -> Iterator[Lease]:
        """Hold the exclusive write lease for a ``with`` block, renewing it in the background."""
        records = self.records()
        if records and records[-1]["held_until"] > time.time():
            raise WriterConflictError(
                f"{records[-1]['writer']} is writing to {self.folder}"
            )
        lease = Lease(self, token=len(records), term=duration, next_number=len(records))
        lease.append("lease")
        stop_event = threading.Event()
        renewal_thread = threading.Thread(
            target=lease.renew_until, args=[stop_event], daemon=True
        )
        renewal_thread.start()
        try:
            yield lease
        finally:
            stop_event.set()
            renewal_thread.join()
            if not self.claim(lease.next_number, "release"):
                _log.warning("Another writer has taken over %s", self.folder)

    def break_lease(self) -> bool:
        """Fence off the current writer, e.g. one that was killed. Return whether there was one."""
        while (records := self.records()) and records[-1]["held_until"]:
            if self.claim(len(records), "release"):
                return True
        return False

    def claim(
        self, number: int, kind: str, held_until: float = 0, **content: Any
    ) -> bool:
        """Write record ``number`` if it does not exist yet. Return whether it was written."""
        writer = f"Process {os.getpid()} on {socket.gethostname()}"
        record = {**content, "kind": kind, "writer": writer, "held_until": held_until}
        return storage.claim(self.spark, self._place(number), record)

    def path(self, relative_path: str) -> str:
        """Resolve a table path from a record against ``folder``."""
        return f"{self.folder}/{relative_path}"

    def _place(self, number: int) -> str:
        return f"{self.folder}/_ledger/{number:09d}"


@dataclass
class Lease:
    """An exclusive write lease. Each folder its holder writes has the ``token`` in its name."""

    ledger: Ledger
    token: int
    term: timedelta
    next_number: int
    _lock: Any = field(default_factory=threading.Lock, init=False, repr=False)

    def append(self, kind: str, **content: Any) -> None:
        """Commit a record, or raise :class:`WriterConflictError` if another writer took over."""
        with self._lock:
            held_until = time.time() + self.term.total_seconds()
            if not self.ledger.claim(self.next_number, kind, held_until, **content):
                raise WriterConflictError(
                    f"Another writer has taken over {self.ledger.folder}"
                )
            self.next_number += 1

    def renew_until(self, stop_event: threading.Event) -> None:
        """Renew the lease until stopped. A takeover surfaces on the writer's next append."""
        with suppress(WriterConflictError):
            while self.term and not stop_event.wait(
                self.term.total_seconds() / _RENEWALS_PER_LEASE
            ):
                self.append("renewal")
