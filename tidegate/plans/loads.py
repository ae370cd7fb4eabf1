"""Load raw inputs into typed, partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.log_fields import decode_stamp, decode_text, stamp_to_month
from tidegate.operators.events import decode_log
from tidegate.operators.legacy import incomplete_entries, latest_entries
from tidegate.operators.usage import incomplete_rows, usage_by_date
from tidegate.session import run_concurrently
from tidegate.sinks.partitions import PartitionedTable
from tidegate.sinks.quarantine import write_quarantine, write_quarantine_partitions
from tidegate.sources.legacy_list import bad_legacy_lines, read_legacy_list
from tidegate.sources.usage_files import select_bad_lines, good_lines, read_usage_files

_HISTORY_COLUMNS = "snapshot_date date, qid string, usage_count long, origin string"


def load_log(
    audit_log: DataFrame,
    actors: DataFrame,
    output_dir: str,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Write the decoded log to ``<output_dir>/events`` and return the full table.

    The table is partitioned by month, and each loaded month overwrites its partition. ``months``
    (as yyyyMM) limits the load, which defaults to all months in the input. Rows whose title is not
    valid UTF-8 are kept with a null title and copied with their raw bytes to
    ``<output_dir>/quarantine/undecodable_title``.
    """
    if months is not None:
        # Range predicates on the raw bytes can be pushed down, so the scan skips other months.
        raw_ts = F.col("log_timestamp")
        predicates = [
            (raw_ts >= b"%06d" % month) & (raw_ts < b"%06d" % (month + 1))
            for month in months
        ]
        audit_log = audit_log.filter(reduce(or_, predicates, F.lit(False)))
    decoded = decode_log(audit_log, actors)
    events = PartitionedTable(
        decoded.sparkSession, f"{output_dir}/events", "log_month", decoded.schema
    )
    log_with_month = audit_log.withColumn(
        "log_month", stamp_to_month(decode_stamp(F.col("log_timestamp")))
    )
    undecodable = log_with_month.filter(decode_text(F.col("log_title")).isNull())
    quarantine_dir = f"{output_dir}/quarantine/undecodable_title"
    run_concurrently(
        events.spark,
        partial(events.replace_all_in, decoded),
        partial(
            write_quarantine_partitions,
            "log_month",
            undecodable,
            log_with_month,
            quarantine_dir,
        ),
    )
    return events.read()


def load_usage_files(
    spark: SparkSession, input_dir: str, quarantine_dir: str
) -> DataFrame:
    """Parse the usage files and return all lines, copying invalid ones to ``quarantine_dir``."""
    lines = read_usage_files(spark, input_dir)
    write_quarantine(select_bad_lines(lines), f"{quarantine_dir}/usage_bad_lines")
    return lines


def load_legacy_list(spark: SparkSession, path: str, quarantine_dir: str) -> DataFrame:
    """Return the latest TSV entry per item, copying invalid lines to ``quarantine_dir``."""
    entries = read_legacy_list(spark, path)
    write_quarantine(incomplete_entries(entries), f"{quarantine_dir}/legacy_incomplete")
    write_quarantine(
        bad_legacy_lines(spark, path), f"{quarantine_dir}/legacy_bad_lines"
    )
    return latest_entries(entries)


def usage_history(spark: SparkSession, usage_dir: str) -> PartitionedTable:
    """Return the cleaned usage history table: one row per date and item, with its ``origin``."""
    return PartitionedTable(
        spark, f"{usage_dir}/history", "snapshot_date", _HISTORY_COLUMNS
    )


def import_usage_snapshots(snapshots: DataFrame, usage_dir: str) -> None:
    """Backfill missing dates in the usage history from raw snapshots, quarantining incomplete rows.

    Existing partitions are skipped, so an import never overwrites a later delivery.
    """
    history = usage_history(snapshots.sparkSession, usage_dir)
    existing_dates = [date.fromisoformat(day) for day in history.stored_values()]
    snapshots = snapshots.filter(~F.col("snapshot_date").isin(existing_dates))
    quarantine_dir = f"{usage_dir}/quarantine/usage_incomplete"
    run_concurrently(
        snapshots.sparkSession,
        partial(history.replace_all_in, _clean_snapshots(snapshots, "stored")),
        partial(
            write_quarantine_partitions,
            "snapshot_date",
            incomplete_rows(snapshots),
            snapshots,
            quarantine_dir,
        ),
    )


def merge_delivery(lines: DataFrame, usage_dir: str) -> None:
    """Merge parsed usage files into the history in ``usage_dir``, quarantining invalid lines.

    Any date with a valid line has its whole partition overwritten, because an item's absence from
    a snapshot is significant. Other dates are unchanged, and the merge is idempotent.
    """
    history = usage_history(lines.sparkSession, usage_dir)
    snapshots = _clean_snapshots(good_lines(lines), "delivery")
    quarantine_dir = f"{usage_dir}/quarantine/usage_bad_lines"
    run_concurrently(
        lines.sparkSession,
        partial(history.replace_all_in, snapshots, few_values=True),
        partial(
            write_quarantine_partitions,
            "snapshot_date",
            select_bad_lines(lines),
            lines,
            quarantine_dir,
        ),
    )


def _clean_snapshots(df: DataFrame, origin: str) -> DataFrame:
    return usage_by_date(df).withColumn("origin", F.lit(origin))
