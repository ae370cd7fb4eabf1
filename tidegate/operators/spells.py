"""Reconstruct item protection intervals from the audit log alone.

A protect or modify event starts an interval (a *spell*) unless one is already open, and the next
unprotect event ends it. Expirations are not logged, so they never end an interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.events import EVENT_ORDER, UNPROTECT, protection_events
from tidegate.operators.ordering import Timelines


def get_interval_boundaries(audit_log: DataFrame) -> DataFrame:
    """Return events that start or end an interval: ``qid``, ``log_ts`` and an ``opens`` flag."""
    events_df = protection_events(audit_log).drop("page_id", "actor_id")
    boundaries_df = (
        _build_timelines(events_df).rows().filter(_is_protected() != _was_protected())
    )
    return boundaries_df.select("qid", "log_ts", _is_protected().alias("opens"))


def build_protection_intervals(audit_log: DataFrame) -> DataFrame:
    """Return one row per interval, numbered per item, with its bounds and ``adjustments`` count."""
    is_start = _is_protected() & ~_was_protected()
    is_end = ~_is_protected()
    timelines = _build_timelines(
        protection_events(audit_log).drop("page_id"), chained=True
    )
    return (
        timelines.with_running_count("spell_no", is_start)
        .rows()
        .filter(_is_protected() | _was_protected())
        .groupBy("qid", "spell_no")
        .agg(
            F.max(F.when(is_start, F.col("log_ts"))).alias("start_ts"),
            F.max(F.when(is_end, F.col("log_ts"))).alias("end_ts"),
            F.max(F.when(is_start, F.col("actor_id"))).alias("opened_by"),
            F.max(F.when(is_end, F.col("actor_id"))).alias("closed_by"),
            F.count_if(_is_protected() & _was_protected()).alias("adjustments"),
        )
    )


def _build_timelines(events: DataFrame, *, chained: bool = False) -> Timelines:
    return Timelines.of(events, "qid", EVENT_ORDER, chained=chained).with_previous(
        "log_action"
    )


def _is_protected() -> Column:
    return F.col("log_action") != UNPROTECT


def _was_protected() -> Column:
    return F.ifnull(F.col("previous.log_action") != UNPROTECT, F.lit(False))
