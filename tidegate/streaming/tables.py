"""Parquet streaming sinks with exactly-once appends and upserts per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate import storage

# Merges rows that share a key. Merging incrementally must give the same result as a single merge.
MergeFunction = Callable[[DataFrame], DataFrame]

# Compact a table once this many deltas are pending, or they reach this fraction of its base size.
_MAX_PENDING_BATCHES = 32
_MAX_PENDING_RATIO = 0.25


@dataclass(frozen=True)
class AppendTable:
    """A table with one directory per batch. Only committed batches are visible to readers.

    ``made_here`` tracks the directories created by the current run. Only these can be deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    made_here: set[str] = field(default_factory=set, compare=False)

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite this batch with ``df`` and return the rows read back from storage."""
        if not storage.exists(self.spark, self._folder(batch_id)):
            self.made_here.add(self._folder(batch_id))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder(batch_id), partitionBy=list(partition_by) or None)
        return self.read([batch_id])

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        committed_dirs = storage.list_marked_folders(self.spark, self.path, "_SUCCESS")
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in committed_dirs)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = map(
            self._folder, self.batches() if batch_ids is None else batch_ids
        )
        reader = self.spark.read.schema(self.schema)
        if paths := list(batch_dirs):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).drop("batch")

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            storage.get_size_in_bytes(self.spark, self._folder(i)) for i in batch_ids
        )

    def discard(self, batch_ids: Iterable[int]) -> None:
        """Delete the given batches, skipping directories not created by the current run."""
        for batch_dir in self.made_here.intersection(map(self._folder, batch_ids)):
            file_system, hadoop_path = storage.locate(self.spark, batch_dir)
            file_system.delete(hadoop_path, True)
            self.made_here.remove(batch_dir)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table partitioned by event-time period, then by batch ID.

    Reads list and scan only the requested partitions, regardless of how long the stream has run.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, df: DataFrame, period: Column) -> None:
        """Write ``df`` partitioned by ``period``. A replayed batch overwrites its own rows."""
        output_df = df.withColumns({"period": period, "batch": F.lit(batch_id)})
        writer = output_df.hint("rebalance", "period").write.partitionBy(
            "period", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def read(self, periods: Iterable[int], before: int) -> DataFrame:
        """Read the rows in ``periods`` whose batch ID is less than ``before``."""
        partition_dirs = (f"{self.path}/period={period}" for period in periods)
        reader = self.spark.read.schema(f"{self.schema}, period long, batch long")
        if paths := [
            path for path in partition_dirs if storage.exists(self.spark, path)
        ]:
            reader = reader.option("basePath", self.path)
        return (
            reader.parquet(*paths)
            .filter(F.col("batch") < before)
            .drop("period", "batch")
        )


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table, stored as a base version plus per-batch deltas.

    Parquet has no in-place updates, and rewriting a large table for every small batch would cause
    heavy write amplification. A batch therefore normally writes only a delta, which is merged at
    read time. The table is compacted only when the deltas reach a count or size threshold.

    Compaction retains the previous base version and its deltas for in-flight readers. Anything
    older is deleted, provided it was written by the current run.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction
    made_here: set[str] = field(default_factory=set, compare=False)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Merge ``df`` into the table."""
        if batch_id in (*self._versions.batches(), *self._changes.batches()):
            return
        base_ids, delta_ids = self._parts()
        max_bytes = self._versions.size(base_ids) * _MAX_PENDING_RATIO
        if (
            len(delta_ids) < _MAX_PENDING_BATCHES
            and self._changes.size(delta_ids) < max_bytes
        ):
            self._changes.write(batch_id, self.merge(df))
        else:
            combined_df = df.unionByName(self._unmerged(base_ids, delta_ids))
            self._versions.write(batch_id, self.merge(combined_df))
            for table in (self._versions, self._changes):
                table.discard(table.batches(before=max(base_ids, default=0)))

    def read(self) -> DataFrame:
        """Return the table's current rows, merging in any pending deltas."""
        base_ids, delta_ids = self._parts()
        if not delta_ids:
            return self._versions.read(base_ids)
        return self.merge(self._unmerged(base_ids, delta_ids))

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest base version (at most one) and of later deltas."""
        base_ids = self._versions.batches()[-1:]
        return base_ids, [
            i for i in self._changes.batches() if i > max(base_ids, default=-1)
        ]

    def _unmerged(self, base_ids: list[int], delta_ids: list[int]) -> DataFrame:
        return self._versions.read(base_ids).unionByName(self._changes.read(delta_ids))

    @property
    def _versions(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/versions", self.schema, self.made_here
        )

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/changes", self.schema, self.made_here
        )
