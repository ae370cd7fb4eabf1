"""An incrementally maintained table of only the log events that can affect a run's decisions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate import schemas, storage
from tidegate.functions.log_fields import decode_stamp
from tidegate.operators.events import (
    EVENT_ORDER,
    ITEM_NAMESPACE,
    PROTECTION_LOG,
    protection_events,
    with_username,
)
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.ordering import top_row_per_key
from tidegate.operators.protection import PROTECT_OR_MODIFY, select_ownership_events
from tidegate.session import run_concurrently
from tidegate.sinks.ledger import Lease, Ledger, Record, WriterConflictError
from tidegate.sinks.versions import VersionedTable

_DELIVERY = "delivery"
_EVENT_SCHEMA = "log_id long, qid string, page_id long, log_action string, log_ts long, actor_id long"
_FLAGGED_EVENT_SCHEMA = (
    f"{_EVENT_SCHEMA}, username string, newest_on_page boolean, newest_protect boolean"
)

# Ingested ids are tracked as bitmaps, one long per block of 2^6 ids.
_BLOCK_BITS = 6


class HighWaterMarks(NamedTuple):
    """The maximum log id, timestamp and actor id across all ingested rows; 0 if there are none."""

    log_id: int = 0
    log_ts: int = 0
    actor_id: int = 0


@dataclass(frozen=True)
class CompactedLog:
    """The ownership events among all log rows ingested into ``folder``.

    Ingesting a batch never rescans earlier batches. It recomputes only the items in the batch and
    writes only the events whose flags change. Late-arriving events are ordered by event time.

    Events with an unknown actor are stored separately and reach a run once the actor is known.
    An account that existed when its events were ingested is assumed never to be deleted.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def table(self) -> VersionedTable:
        """The events table, with one version per batch, starting at version 0."""
        ledger = Ledger(self.spark, self.folder)
        return VersionedTable(
            ledger, "events", StructType.fromDDL(_FLAGGED_EVENT_SCHEMA), ("log_id",)
        )

    def events(self) -> DataFrame:
        """Return the ownership events with their flags and the username as of ingestion."""
        return self.table.read()

    def extent(self) -> HighWaterMarks:
        """Return the high-water marks across all ingested batches."""
        return HighWaterMarks(
            *map(max, zip(*(record["extent"] for record in self._filled())))
        )

    def mark(self) -> int | None:
        """Return the highest ingested ``log_id``, or ``None`` if no rows were ingested."""
        return self.extent().log_id if self._filled() else None

    def catch_up(self, audit_log: DataFrame, actors: DataFrame) -> bool:
        """Scan and ingest only the rows above the high-water mark. Assumes ids only increase."""
        if (max_log_id := self.mark()) is not None:
            audit_log = audit_log.filter(F.col("log_id") > max_log_id)
        return self.take_in(audit_log, actors)

    def take_in(self, batch: DataFrame, actors: DataFrame) -> bool:
        """Ingest the raw log rows with an unseen ``log_id``, including ids that fill earlier gaps.

        Returns whether a batch was committed.
        """
        batch_count = len(self._deliveries())
        if batch_count:
            batch = storage.materialize(
                self._unseen(batch.drop("log_comment")), "new-log"
            )
            if batch.isEmpty():
                return False
        with self.table.ledger.lease() as lease:
            if len(self._deliveries()) != batch_count:
                raise WriterConflictError(
                    f"Another delivery has reached {self.folder} meanwhile"
                )
            folder = f"deliveries/{batch_count}-{lease.token}"
            high_water_marks, part = run_concurrently(
                self.spark,
                lambda: self._note_ids(batch, folder),
                lambda: self._merge_events(batch, actors, folder, lease, batch_count),
            )
            lease.append(
                _DELIVERY, folder=folder, extent=high_water_marks, parts=[part]
            )
        return True

    def as_log(self) -> DataFrame:
        """Return raw log rows that a run can use in place of the full log.

        A sentinel row, with a log type that runs ignore, represents the omitted rows. It carries
        the high-water marks, which the ids and timestamps of a run's own events must exceed.
        """
        unattributed = self._stored("unattributed", _EVENT_SCHEMA, self._filled())
        events = self.events().select(*unattributed.columns).unionByName(unattributed)
        raw = events.select(
            "log_id",
            F.lit(PROTECTION_LOG),
            "log_action",
            _encode_timestamp(F.col("log_ts")),
            "actor_id",
            F.lit(ITEM_NAMESPACE),
            F.col("qid").cast("binary"),
            "page_id",
            F.lit(None).cast("string"),
        )
        log_id, log_ts, actor_id = (
            F.lit(value).cast("long") for value in self.extent()
        )
        sentinel = self.spark.range(0, 1, numPartitions=1).select(
            log_id.alias("log_id"),
            F.lit("other").alias("log_type"),
            _encode_timestamp(log_ts).alias("log_timestamp"),
            actor_id.alias("log_actor"),
        )
        sentinel = sentinel.filter(log_ts > 0)
        return raw.toDF(*schemas.AUDIT_LOG.names).unionByName(
            sentinel, allowMissingColumns=True
        )

    def _unseen(self, batch: DataFrame) -> DataFrame:
        """Drop already ingested rows, reading only the bitmaps from the batch's lowest id up."""
        min_log_id = batch.select(F.min("log_id")).first()[0] or 0
        overlapping = [
            rec
            for rec in self._filled()
            if HighWaterMarks(*rec["extent"]).log_id >= min_log_id
        ]
        blocks = self._stored("ids", "block long, ids long", overlapping)
        recent_blocks = blocks.filter(F.col("block") >= min_log_id >> _BLOCK_BITS)
        seen_ids = recent_blocks.groupBy("block").agg(F.bit_or("ids").alias("ids"))
        joined = batch.withColumn("block", _block_index()).join(
            seen_ids, "block", "left"
        )
        is_new = F.ifnull("ids", F.lit(0)).bitwiseAND(_bit_mask()) == 0
        return joined.filter(is_new).select(*batch.columns)

    def _note_ids(self, batch: DataFrame, folder: str) -> list[int] | None:
        """Write id bitmaps for rows of every log type and return the batch's high-water marks."""
        blocks = batch.groupBy(_block_index().alias("block")).agg(
            F.bit_or(_bit_mask()).alias("ids"),
            F.max("log_id").alias("log_id"),
            F.max(decode_stamp(F.col("log_timestamp"))).alias("log_ts"),
            F.max("log_actor").alias("actor_id"),
        )
        path = self.table.ledger.path(f"{folder}/ids")
        stored = storage.store(blocks.sortWithinPartitions("block"), path)
        high_water_marks = stored.select(*map(F.max, HighWaterMarks._fields)).first()
        return None if high_water_marks[0] is None else list(high_water_marks)

    def _merge_events(
        self,
        batch: DataFrame,
        actors: DataFrame,
        folder: str,
        lease: Lease,
        version: int,
    ) -> Record:
        # Only the latest event per item, page, actor and action can affect a decision.
        dedup_keys = ["qid", "page_id", "actor_id", "log_action"]
        latest_events = top_row_per_key(
            protection_events(batch, PROTECT_OR_MODIFY), dedup_keys, EVENT_ORDER
        )
        latest_events = storage.materialize(latest_events, "touches")
        skew = SkewProfile(latest_events, "actor_id")
        actor_ids = actors.select("actor_id")
        unattributed = lookup(
            latest_events, actor_ids, "actor_id", "left_anti", skew, recurring=True
        )
        attributed = with_username(latest_events, actors, skew=skew, recurring=True)

        def write_events() -> Record:
            if not version:
                return self.table.write_whole(
                    lease, 0, select_ownership_events(attributed)
                )
            items = storage.materialize(
                latest_events.select("qid").distinct(), "touched-items"
            )
            before = storage.materialize(
                lookup(self.events(), items, "qid", "left_semi"), "before"
            )
            after = select_ownership_events(
                attributed.unionByName(before.select(*attributed.columns))
            )
            return self.table.write_changes(
                lease, version, self.table.difference(before, after)
            )

        unattributed_path = self.table.ledger.path(f"{folder}/unattributed")
        return run_concurrently(
            self.spark,
            write_events,
            lambda: storage.store(unattributed, unattributed_path),
        )[0]

    def _deliveries(self) -> list[Record]:
        return self.table.ledger.records(_DELIVERY)

    def _filled(self) -> list[Record]:
        """Return the ledger records of the non-empty batches."""
        return [record for record in self._deliveries() if record["extent"]]

    def _stored(self, name: str, schema: str, batch_records: list[Record]) -> DataFrame:
        folders = (self.table.ledger.path(record["folder"]) for record in batch_records)
        return self.spark.read.schema(schema).parquet(
            *(f"{folder}/{name}" for folder in folders)
        )


def _block_index() -> Column:
    return F.shiftright("log_id", _BLOCK_BITS)


def _bit_mask() -> Column:
    return F.expr(f"shiftleft(1L, int(log_id & {2**_BLOCK_BITS - 1}))")


def _encode_timestamp(timestamp: Column) -> Column:
    return F.lpad(timestamp.cast("string"), 14, "0").cast("binary")
