"""A keyed merge-on-read table with time travel, stored as a full snapshot plus deltas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate import storage
from tidegate.operators.ordering import top_row_per_key
from tidegate.operators.sizing import hint_recurring_join
from tidegate.sinks.ledger import Lease, Ledger, MissingDataError, Record

_WHOLE, _CHANGES = "whole", "changes"

# Default compaction threshold: the size of the pending deltas relative to the latest snapshot.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class VersionedTable:
    """The versioned table ``name`` in a ledger's folder, with one row per non-null ``key``.

    Version 0 is a full snapshot. Each later version is a delta of upserted rows and tombstones
    (flagged ``removed``) for deleted rows. The write methods return a *part*, which is committed
    when a ledger record lists it under ``parts``. Stored parts are immutable.
    """

    ledger: Ledger
    name: str
    schema: StructType
    key: tuple[str, ...]

    def latest(self) -> int | None:
        """Return the latest version number, or ``None`` if there is none."""
        return max((part["version"] for part in self._parts()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the full table as of ``version``, by default the latest.

        The base snapshot is only anti-joined with the keys changed since. It is not shuffled as
        long as those keys are few enough to broadcast in every run.
        """
        snapshot_part, delta_parts = self._needed_for(version)
        snapshot = self._whole(snapshot_part)
        if not delta_parts:
            return snapshot
        changes = self._changes(delta_parts)
        changed_keys = hint_recurring_join(changes.select(*self.key))
        unchanged = snapshot.join(changed_keys, list(self.key), "left_anti")
        latest_changes = (
            changes
            if len(delta_parts) == 1
            else top_row_per_key(changes, self.key, ["version"])
        )
        upserts = latest_changes.filter(~F.col("removed")).select(*self.schema.names)
        return unchanged.select(*self.schema.names).unionByName(upserts)

    def history(self, max_version: int | None = None) -> DataFrame:
        """Return the SCD Type 2 history up to ``max_version``: one row per key and validity range.

        A range runs from ``from_version`` (inclusive) to ``to_version`` (exclusive, null for
        current rows). Only keys that ever changed are shuffled, with at most one row per version.
        """
        key_columns = list(self.key)
        value_columns = self._values()
        initial = self._whole(self._needed_for(0)[0]).withColumn("version", F.lit(0))
        changes = self._changes(
            [part for part in self._parts(max_version) if part["form"] == _CHANGES]
        )
        changed_keys = changes.select(*key_columns)
        affected = initial.join(changed_keys, key_columns, "left_semi").withColumn(
            "removed", F.lit(False)
        )

        version_window = Window.partitionBy(*key_columns).orderBy("version")
        row_values = F.when(~F.col("removed"), F.struct(*value_columns))
        validity_ranges = (
            affected.unionByName(changes)
            .withColumn(
                "is_turn",
                ~row_values.eqNullSafe(F.lag(row_values).over(version_window)),
            )
            .filter("is_turn")
            .withColumn("to_version", F.lead("version").over(version_window))
            .filter(~F.col("removed"))
        )
        history = validity_ranges.unionByName(
            initial.join(changed_keys, key_columns, "left_anti"), True
        )
        return history.select(
            *key_columns,
            F.col("version").alias("from_version"),
            "to_version",
            *value_columns,
        )

    def difference(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Compute the upserts and tombstones that turn ``before`` into ``after``."""
        old, new = (
            df.select(*self.key, F.struct(*self._values()).alias(side))
            for side, df in (("old", before), ("new", after))
        )
        changed = old.join(new, list(self.key), "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        return changed.select(
            *self.key, "new.*", F.col("new").isNull().alias("removed")
        )

    def write_whole(self, lease: Lease, version: int, df: DataFrame) -> Record:
        """Write ``df`` as a full snapshot of ``version``."""
        return self._write(lease, version, _WHOLE, df.select(*self.schema.names))

    def write_changes(self, lease: Lease, version: int, changes: DataFrame) -> Record:
        """Write ``changes`` as the delta for ``version``. Expects at most one row per key."""
        delta = changes.select(
            *self.schema.names, "removed", F.lit(version).alias("version")
        )
        return self._write(lease, version, _CHANGES, delta)

    def compact(self, share: float = COMPACTION_RATIO) -> bool:
        """Write a new snapshot if the pending deltas exceed ``share`` of the last snapshot's size.

        Later reads start from the new snapshot. Every version stays readable and unchanged.
        Returns whether the table was compacted.
        """
        if self.latest() is None:
            return False
        snapshot_part, delta_parts = self._needed_for(None)
        if self._bytes(delta_parts) <= share * self._bytes([snapshot_part]):
            return False
        with self.ledger.lease() as lease:
            part = self.write_whole(lease, self.latest(), self.read())
            lease.append("compaction", parts=[part])
        return True

    def _write(
        self, lease: Lease, version: int, part_type: str, df: DataFrame
    ) -> Record:
        path = f"{self.name}/{version}-{part_type}-{lease.token}"
        storage.store(df, self.ledger.path(path))
        return {"table": self.name, "version": version, "form": part_type, "path": path}

    def _parts(self, max_version: int | None = None) -> list[Record]:
        all_parts = (
            part for record in self.ledger.records() for part in record.get("parts", ())
        )
        table_parts = (part for part in all_parts if part["table"] == self.name)
        return [
            part
            for part in table_parts
            if max_version is None or part["version"] <= max_version
        ]

    def _needed_for(self, version: int | None) -> tuple[Record, list[Record]]:
        """Return the latest snapshot part up to ``version`` and the delta parts to apply to it."""
        parts = self._parts(version)
        if not parts or version not in (None, parts[-1]["version"]):
            raise MissingDataError(
                f"{self.ledger.path(self.name)} has no version {version or 0}"
            )
        snapshot_part = [part for part in parts if part["form"] == _WHOLE][-1]
        return snapshot_part, [
            part for part in parts if part["version"] > snapshot_part["version"]
        ]

    def _whole(self, part: Record) -> DataFrame:
        return self.ledger.spark.read.schema(self.schema).parquet(
            self.ledger.path(part["path"])
        )

    def _changes(self, parts: list[Record]) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add("removed", "boolean")
            .add("version", "integer")
        )
        paths = [self.ledger.path(part["path"]) for part in parts]
        return self.ledger.spark.read.schema(schema).parquet(*paths)

    def _bytes(self, parts: list[Record]) -> int:
        spark = self.ledger.spark
        return sum(
            storage.get_size_in_bytes(spark, self.ledger.path(part["path"]))
            for part in parts
        )

    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]
