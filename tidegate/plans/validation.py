"""Data quality checks that validate a run's inputs before any changes are applied."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate import storage
from tidegate.functions.literals import literal_table
from tidegate.operators.events import ITEM_NAMESPACE
from tidegate.operators.joins import lookup
from tidegate.operators.legacy import incomplete_entries
from tidegate.operators.sizing import fits_broadcast, materialize_for_stats
from tidegate.operators.usage import find_duplicate_items
from tidegate.plans.inputs import RunInputs
from tidegate.session import run_concurrently
from tidegate.sources.payloads import find_invalid_blacklists, find_invalid_responses
from tidegate.sources.tables import Tables


class InvalidInput(ValueError):
    """Raised when an input fails validation in strict mode."""


@dataclass(frozen=True)
class DataQualityCheck:
    """A named check on ``table``, with the failing rows in ``offenders``.

    If ``offenders`` has a ``copies`` column, each row represents that many identical rows.
    """

    name: str
    table: DataFrame
    offenders: DataFrame


def validate(tables: Tables, quarantine_dir: str, *, strict: bool = False) -> DataFrame:
    """Run all checks and return one row per check with its ``checked`` and ``failed`` row counts.

    Failing rows are written unchanged to ``<quarantine_dir>/check_name=<name>``. If ``strict`` is
    set, any failed usage check then raises :class:`InvalidInput`.
    """

    def run_check(check: DataQualityCheck) -> tuple[str, int, int]:
        quarantined = storage.store(
            check.offenders, f"{quarantine_dir}/check_name={check.name}"
        )
        return check.name, check.table.count(), _count(quarantined)

    snapshot_checks = usage_checks(tables.usage_snapshots)
    checks = [*snapshot_checks, *_non_usage_checks(tables)]
    results = run_concurrently(
        tables.spark, *(partial(run_check, check) for check in checks)
    )
    if strict:
        _raise_on_failures(
            {name: failed for name, _, failed in results[: len(snapshot_checks)]}
        )
    counts = literal_table(
        tables.spark, results, "check_name string, checked long, failed long"
    )
    return counts.withColumn("passed", F.col("failed") == 0)


def validate_inputs(inputs: RunInputs) -> None:
    """Raise :class:`InvalidInput` if the blacklist cannot be parsed or the usage list is invalid.

    With an incomplete blacklist, a run would protect items that must stay unprotected.
    """
    if (
        invalid_docs := find_invalid_blacklists(inputs.blacklist_docs)
        .select("doc_id")
        .take(1)
    ):
        raise InvalidInput(
            f"The blacklist document {invalid_docs[0]['doc_id']} is unreadable"
        )
    validate_usage(inputs.usage, inputs.bad_usage_lines)


def validate_usage(usage: DataFrame, bad_lines: DataFrame | None = None) -> None:
    """Raise :class:`InvalidInput` on null or duplicate keys, null counts or malformed lines."""
    failure_counts = {
        check.name: _count(check.offenders) for check in usage_checks(usage)
    }
    if bad_lines is not None:
        failure_counts["usage_bad_lines"] = bad_lines.count()
    _raise_on_failures(failure_counts)


def usage_checks(usage: DataFrame) -> list[DataQualityCheck]:
    """Build the data quality checks for usage lists."""
    return [
        DataQualityCheck("usage_null_qid", usage, usage.filter(F.isnull("qid"))),
        DataQualityCheck(
            "usage_null_count", usage, usage.filter(F.isnull("usage_count"))
        ),
        DataQualityCheck("usage_repeated_key", usage, _find_duplicate_rows(usage)),
    ]


def _non_usage_checks(tables: Tables) -> list[DataQualityCheck]:
    legacy = tables.legacy_protections
    log = tables.audit_log
    pages = tables.item_pages
    restrictions = tables.page_restrictions
    documents = tables.blacklist_docs
    responses = tables.subscriber_responses
    legacy_refs = _count_row_copies(legacy.filter(F.col("log_id").isNotNull()))
    # Prefilter the log to the referenced IDs to avoid shuffling it when the legacy list is small.
    matched_ids = log.select("log_id").join(
        legacy.select("log_id").distinct(), "log_id", "left_semi"
    )
    item_events = log.filter(F.col("log_namespace") == ITEM_NAMESPACE)
    orphan_restrictions = _find_orphan_rows(restrictions, "pr_page", pages, "page_id")
    return [
        DataQualityCheck("legacy_incomplete", legacy, incomplete_entries(legacy)),
        DataQualityCheck(
            "legacy_unknown_event",
            legacy,
            _find_orphan_rows(legacy_refs, "log_id", matched_ids, "log_id"),
        ),
        DataQualityCheck(
            "log_unknown_actor",
            log,
            _find_orphan_rows(log, "log_actor", tables.actors, "actor_id"),
        ),
        DataQualityCheck(
            "log_without_page",
            log,
            _find_orphan_rows(item_events, "log_page", pages, "page_id"),
        ),
        DataQualityCheck("restriction_unknown_page", restrictions, orphan_restrictions),
        DataQualityCheck(
            "blacklist_unreadable", documents, find_invalid_blacklists(documents)
        ),
        DataQualityCheck(
            "response_unusable", responses, find_invalid_responses(responses)
        ),
    ]


def _find_orphan_rows(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose ``foreign_key`` is null or has no matching ``parent_key`` in ``parent``."""
    keys = parent.select(F.col(parent_key).alias(foreign_key))
    return lookup(df, keys, foreign_key, "left_anti").select(*df.columns)


def _find_duplicate_rows(usage: DataFrame) -> DataFrame:
    """Return the duplicates per snapshot and item, excluding one row with the highest count."""
    key_cols = ["snapshot_date", "qid"]
    duplicate_keys = materialize_for_stats(
        find_duplicate_items(usage).select(*key_cols, "highest_count")
    )
    if fits_broadcast(duplicate_keys):
        usage = usage.join(duplicate_keys, key_cols, "left_semi")
    retained_copies = (
        F.col("usage_count").eqNullSafe(F.col("highest_count")).cast("int")
    )
    extra_copies = (F.col("copies") - retained_copies).alias("copies")
    duplicates = lookup(_count_row_copies(usage), duplicate_keys, key_cols).select(
        *key_cols, "usage_count", extra_copies
    )
    return duplicates.filter(F.col("copies") > 0)


def _count_row_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``, as salting cannot spread identical rows."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _count(failed_rows: DataFrame) -> int:
    row_count = F.sum("copies") if "copies" in failed_rows.columns else F.count("*")
    return failed_rows.select(row_count).first()[0] or 0


def _raise_on_failures(failure_counts: dict[str, int]) -> None:
    details = ", ".join(
        f"{name}: {count} rows" for name, count in failure_counts.items() if count
    )
    if details:
        raise InvalidInput(f"The usage list has defects ({details})")
