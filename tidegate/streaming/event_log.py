"""Streaming jobs over raw audit log rows, which arrive as Parquet files in any order.

Jobs that need the actors table reload it from ``tables`` in each micro-batch to see new accounts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate import schemas
from tidegate.functions.log_fields import DAY_SECONDS, stamp_to_epoch_seconds, utc_date
from tidegate.operators.events import (
    ACTION_COUNTS,
    EVENT_ORDER,
    PROTECT,
    UNPROTECT,
    action_counts,
    protection_events,
    with_bot_flag,
    with_username,
)
from tidegate.operators.joins import lookup
from tidegate.session import run_concurrently
from tidegate.sources.tables import Tables
from tidegate.storage import materialize
from tidegate.streaming.job import StreamJob
from tidegate.streaming.tables import AppendTable, TimePartitionedTable, UpsertTable

_ACTION_COLUMNS = ", ".join(f"{name} long" for name in ACTION_COUNTS)

# Time span covered by each partition of the event history.
_PARTITION_PERIOD_SECONDS = 91 * DAY_SECONDS


@dataclass(frozen=True)
class LatestProtections(StreamJob):
    """Tracks each item's latest protection event and event count, ignoring unknown actors."""

    tables: Tables

    def source(self) -> DataFrame:
        return protection_events(self._parquet_files(schemas.AUDIT_LOG))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = with_username(batch_df, self.tables.actors).select(
            "qid",
            F.struct(*EVENT_ORDER, "log_action", "username").alias("newest"),
            F.when(F.col("log_action") == PROTECT, F.struct(*EVENT_ORDER)).alias(
                "last_protect"
            ),
            F.lit(1).cast("long").alias("event_count"),
        )
        self._table.upsert(batch_id, events_df)

    def result(self) -> DataFrame:
        return self._table.read().select(
            "qid",
            *(
                f"newest.{name}"
                for name in ("log_id", "log_action", "log_ts", "username")
            ),
            F.col("last_protect.log_id").alias("last_protect_id"),
            "event_count",
        )

    @property
    def _table(self) -> UpsertTable:
        schema = (
            "qid string, newest struct<log_ts long, log_id long, log_action string, "
            "username string>, last_protect struct<log_ts long, log_id long>, event_count long"
        )
        return self._upsert_table("latest_protections", schema, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("qid").agg(
            F.max("newest").alias("newest"),
            F.max("last_protect").alias("last_protect"),
            F.sum("event_count").alias("event_count"),
        )


@dataclass(frozen=True)
class ProtectionRates(StreamJob):
    """Counts events in 7-day sliding windows and flags those where the bot exceeded a policy limit.

    Each batch's counts are added to the stored window totals, which also handles late events.
    """

    tables: Tables

    def source(self) -> DataFrame:
        return protection_events(self._parquet_files(schemas.AUDIT_LOG))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_bot = F.col("by_bot")
        action = F.col("log_action")
        event_time = F.timestamp_seconds(stamp_to_epoch_seconds(F.col("log_ts")))
        events_df = with_bot_flag(batch_df, self.tables.actors, self.policy.account)
        # Pre-aggregate by day so that daily counts, not raw events, fan out into seven windows.
        daily_counts_df = (
            events_df.withColumn("at", event_time)
            .groupBy(F.window("at", "1 day")["start"].alias("day"))
            .agg(
                *action_counts(),
                F.count_if(is_bot & (action == PROTECT)).alias("bot_protects"),
                F.count_if(is_bot & (action == UNPROTECT)).alias("bot_unprotects"),
            )
        )
        week_start = utc_date(F.window("day", "7 days", "1 day")["start"])
        self._table.upsert(
            batch_id, daily_counts_df.withColumn("week_start", week_start).drop("day")
        )

    def result(self) -> DataFrame:
        exceeds_add_limit = F.col("bot_protects") > F.lit(self.policy.add_limit)
        exceeds_lift_limit = F.col("bot_unprotects") > F.lit(self.policy.lift_limit)
        over_limit = F.ifnull(exceeds_add_limit | exceeds_lift_limit, F.lit(False))
        return self._table.read().withColumn("over_limit", over_limit)

    @property
    def _table(self) -> UpsertTable:
        schema = f"week_start date, {_ACTION_COLUMNS}, bot_protects long, bot_unprotects long"
        return self._upsert_table("weeks", schema, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        count_columns = (*ACTION_COUNTS, "bot_protects", "bot_unprotects")
        return df.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )


@dataclass(frozen=True)
class AccountSessions(StreamJob):
    """Sessionizes each account's events, splitting on inactivity gaps longer than ``gap_seconds``.

    Events are pre-aggregated into one partial session per account and ``gap_seconds`` time bucket,
    which cannot contain such a gap. The number of partial sessions is therefore bounded by the time
    span, regardless of event volume. Partial and stored sessions are merged with the same logic, so
    a late event can bridge two sessions.
    """

    gap_seconds: int = 1800

    def source(self) -> DataFrame:
        return protection_events(self._parquet_files(schemas.AUDIT_LOG))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_bucket = F.floor(
            stamp_to_epoch_seconds(F.col("log_ts")) / self.gap_seconds
        ).alias("period")
        partial_sessions_df = batch_df.groupBy("actor_id", time_bucket).agg(
            F.min("log_ts").alias("start_ts"),
            F.max("log_ts").alias("end_ts"),
            *action_counts(),
        )
        self._table.upsert(batch_id, partial_sessions_df.drop("period"))

    def result(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        schema = f"actor_id long, start_ts long, end_ts long, {_ACTION_COLUMNS}"
        return self._upsert_table("sessions", schema, self._merge)

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        actor_window = Window.partitionBy("actor_id").orderBy("start_ts")
        prev_max_end_ts = F.max("end_ts").over(
            actor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = stamp_to_epoch_seconds(F.col("start_ts")) - stamp_to_epoch_seconds(
            F.col("busy_until")
        )
        return (
            sessions_df.withColumn("busy_until", prev_max_end_ts)
            .withColumn(
                "session", F.count_if(gap > self.gap_seconds).over(actor_window)
            )
            .groupBy("actor_id", "session")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                *(F.sum(name).alias(name) for name in ACTION_COUNTS),
            )
            .drop("session")
        )


@dataclass(frozen=True)
class OverrideAlerts(StreamJob):
    """Emits an alert when a human reverts a bot change at most ``within_seconds`` later.

    Each batch is joined with itself and with the history partitions within range of its events.
    Each alert is therefore appended once, by the batch containing the later-arriving of its events.
    """

    tables: Tables
    within_seconds: int = 7 * DAY_SECONDS

    def source(self) -> DataFrame:
        return protection_events(
            self._parquet_files(schemas.AUDIT_LOG), [PROTECT, UNPROTECT]
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        epoch_seconds = stamp_to_epoch_seconds(F.col("log_ts")).alias("seconds")
        events_df = batch_df.select(
            "qid", "log_id", "log_action", "actor_id", epoch_seconds
        )
        events_df = with_bot_flag(events_df, self.tables.actors, self.policy.account)
        new_df = materialize(events_df, "events")
        history_df = self._earlier_events_near(new_df, batch_id)
        alerts_df = self._undone(new_df, new_df.unionByName(history_df)).unionByName(
            self._undone(history_df, new_df)
        )
        period = F.floor(F.col("seconds") / _PARTITION_PERIOD_SECONDS)
        run_concurrently(
            self.spark,
            partial(self._alerts.write, batch_id, alerts_df),
            partial(self._seen.write, batch_id, new_df, period),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _earlier_events_near(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        start, end = (F.col("seconds") + sign * self.within_seconds for sign in (-1, 1))
        period_range = F.sequence(
            *(F.floor(bound / _PARTITION_PERIOD_SECONDS) for bound in (start, end))
        )
        min_seconds, max_seconds, periods = (
            new_df.withColumn("period", F.explode(period_range))
            .agg(F.min(start), F.max(end), F.collect_set("period"))
            .first()
        )
        history_df = self._seen.read(periods, before=batch_id)
        return history_df.filter(F.col("seconds").between(min_seconds, max_seconds))

    def _undone(self, changes_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Join bot events in ``changes_df`` to human events in ``candidates_df`` that revert them.

        The join key includes a time bucket, so even for a hot item only events close in time are
        compared.
        """
        time_bucket = F.floor(F.col("seconds") / self.within_seconds)

        def build_event_struct(name: str) -> Column:
            return F.struct("seconds", "log_id").alias(name)

        bot_events_df = changes_df.filter("by_bot").select(
            "qid",
            F.col("log_action").alias("bot_action"),
            build_event_struct("change"),
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
        )
        opposite_action = F.when(F.col("log_action") == PROTECT, UNPROTECT).otherwise(
            PROTECT
        )
        human_events_df = candidates_df.filter(~F.col("by_bot")).select(
            "qid",
            opposite_action.alias("bot_action"),
            build_event_struct("reaction"),
            time_bucket.alias("period"),
            F.col("actor_id").alias("person_id"),
        )
        seconds_after = F.col("reaction.seconds") - F.col("change.seconds")
        return (
            lookup(human_events_df, bot_events_df, ["qid", "bot_action", "period"])
            .filter(
                (F.col("reaction") > F.col("change"))
                & (seconds_after <= self.within_seconds)
            )
            .select(
                F.col("change.log_id").alias("bot_log_id"),
                F.col("reaction.log_id").alias("person_log_id"),
                "qid",
                "bot_action",
                "person_id",
                seconds_after.alias("seconds_after"),
            )
        )

    @property
    def _seen(self) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.spark,
            f"{self.folder}/events",
            "qid string, log_id long, log_action string, actor_id long, seconds long, "
            "by_bot boolean",
        )

    @property
    def _alerts(self) -> AppendTable:
        return self._append_table(
            "alerts",
            "bot_log_id long, person_log_id long, qid string, bot_action string, person_id long, "
            "seconds_after long",
        )
