"""Base class for Structured Streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tidegate.functions.strict_json import allow_duplicate_keys
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.storage import temp_table_scope
from tidegate.streaming.tables import AppendTable, MergeFunction, UpsertTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """Processes each file under ``inbox`` exactly once and writes its tables to ``folder``.

    Spark records each micro-batch's files in the checkpoint and replays the batch after a failure.
    Every write is keyed by batch ID, so no row is lost or duplicated. No job sets a watermark,
    because the site writes log rows weeks late and all of them must be included.

    A running job cleans up superseded state versions, but only those written by the current run.

    Attributes:
        spark: The Spark session.
        inbox: The input directory to monitor. Files must be fully written before being moved in.
        folder: The output directory for the checkpoint and tables.
        policy: The thresholds, limits and account name to apply.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all new files.
    """

    spark: SparkSession
    inbox: str
    folder: str
    _: KW_ONLY
    policy: Policy = DEFAULT_POLICY
    files_per_batch: int | None = None
    _made_here: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store_batch`."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. ``processingTime="1 hour"``."""
        allow_duplicate_keys(self.spark)
        self._made_here.clear()
        return (
            self.source()
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temp_table_scope(self.spark):
            self.store_batch(batch_df, batch_id)

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def _parquet_files(self, schema: StructType) -> DataFrame:
        return (
            self._reader().schema(schema).parquet(self.inbox, recursiveFileLookup=True)
        )

    def _append_table(self, name: str, schema: StructType | str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema, self._made_here)

    def _upsert_table(
        self, name: str, schema: str, merge_fn: MergeFunction
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, merge_fn, self._made_here
        )
