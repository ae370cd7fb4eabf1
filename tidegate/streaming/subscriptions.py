"""The job on the stream of saved subscriber responses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate import schemas
from tidegate.operators.subscribers import current_sites, get_latest_responses
from tidegate.session import run_concurrently
from tidegate.sources.payloads import find_invalid_responses
from tidegate.streaming.job import StreamJob
from tidegate.streaming.tables import AppendTable, UpsertTable


@dataclass(frozen=True)
class Subscriptions(StreamJob):
    """Maintains each item's subscribed sites from its latest valid response.

    An item's sites are stored in a single row, so one upsert covers site inserts, updates and
    deletes. A row with an empty list is kept as a tombstone; otherwise an older, late-arriving
    response would restore the deleted sites.
    """

    @property
    def quarantine(self) -> AppendTable:
        """Invalid responses that contain no subscriber list for their item."""
        return self._append_table("quarantine", schemas.SUBSCRIBER_RESPONSES)

    def source(self) -> DataFrame:
        return self._parquet_files(schemas.SUBSCRIBER_RESPONSES)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = current_sites(batch_df).filter(F.col("sites").isNotNull())
        run_concurrently(
            self.spark,
            partial(self._table.upsert, batch_id, valid_df),
            partial(self.quarantine.write, batch_id, find_invalid_responses(batch_df)),
        )

    def result(self) -> DataFrame:
        return self._table.read().select(
            "qid", F.explode("sites").alias("site"), "response_id"
        )

    @property
    def _table(self) -> UpsertTable:
        schema = (
            "qid string, fetched_at timestamp, response_id long, sites array<string>"
        )
        return self._upsert_table(
            "subscriptions", schema, partial(get_latest_responses, answer="sites")
        )
