"""Job entry points. Each takes a session and the tables directory and returns its stored output.

By default, jobs write to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.literals import literal_table
from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.functions.restriction_state import format_restrictions
from tidegate.operators import summary
from tidegate.operators.changes import build_change_commands
from tidegate.operators.classify import candidates
from tidegate.operators.events import (
    get_latest_event_time,
    protection_events,
    with_username,
)
from tidegate.operators.history import SnapshotCalendar
from tidegate.operators.joins import lookup
from tidegate.operators.protection import page_states
from tidegate.operators.queries import load_classified_items
from tidegate.operators.usage import get_latest_snapshot, get_snapshot
from tidegate.plans import loads, validation
from tidegate.plans.inputs import RunInputs
from tidegate.plans.list_runs import SnapshotRuns
from tidegate.plans.reconcile import (
    check_all_candidates,
    classify_inputs,
    recheck,
    reconcile,
)
from tidegate.plans.revert import revert
from tidegate.plans.run import Run, release
from tidegate.policy import (
    DEFAULT_RUN_TIME,
    DIRECTIONS,
    LIFT,
    DEFAULT_POLICY,
    UNGATED,
    Policy,
)
from tidegate.reports.follow_up import verify_commands
from tidegate.session import run_concurrently
from tidegate.sinks.compact_log import CompactedLog
from tidegate.sinks.item_sets import read_item_sets, write_item_sets
from tidegate.sinks.outputs import OutputStore, RunTable, OutputSnapshot
from tidegate.sinks.state import LogAuthor
from tidegate.sources.tables import Tables
from tidegate.sources.usage_files import parse_numbered_lines
from tidegate.storage import materialize, new_scratch_path

DECISION_VIEW = ("direction", "qid", "position", "usage_count", "outcome")

_RUN_TS = datetime_to_stamp(DEFAULT_RUN_TIME)
_A_WEEK_LATER = DEFAULT_RUN_TIME + timedelta(weeks=1)
_REHEARSAL = replace(UNGATED, dry_run=True)
_DRILL_COLUMNS = (
    "snapshot_date date, moment string, visible_date date, restriction_rows long, commands long, "
    "set_rows long, report_date date, added long, lifted long"
)


def weekly_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the weekly job. The default policy holds oversized batches."""
    outputs = (
        _new_outputs(spark) if output_dir is None else OutputStore(spark, output_dir)
    )
    run = Run(_load_inputs(spark, tables_dir), outputs, run_time, policy)
    return run.execute().select(*DECISION_VIEW)


def reconcile_ungated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full job without size limits, as after manual approval of a held batch."""
    return weekly_run(spark, tables_dir, policy=UNGATED)


def reconcile_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perform a dry run without size limits, reporting decisions without applying them."""
    return weekly_run(spark, tables_dir, policy=_REHEARSAL)


def reconcile_trial_batch(
    spark: SparkSession, tables_dir: str, cap: int = 10
) -> DataFrame:
    """Run a trial that attempts only the top ``cap`` candidates by usage in each direction."""
    return weekly_run(spark, tables_dir, policy=replace(UNGATED, hard_limit=cap))


def reconcile_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupt a run after its lifts, restart it twice, and return the events it logged."""
    inputs = _load_inputs(spark, tables_dir)
    outputs = _new_outputs(spark)
    interrupted_run = Run(inputs, outputs, DEFAULT_RUN_TIME, UNGATED)
    interrupted_run.decide()
    interrupted_run.apply(LIFT)
    for _ in range(2):
        Run(inputs, outputs, DEFAULT_RUN_TIME, UNGATED).execute()
    new_events = protection_events(outputs.state.log_events())
    enriched_events = with_username(
        new_events, inputs.carried_over(outputs.state).actors
    )
    return enriched_events.select(
        "qid", "page_id", "log_action", "username", "log_ts", "log_id"
    )


def publish_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return summaries of a dry run, a real run and a follow-up, flagging the published ones."""
    inputs = _load_inputs(spark, tables_dir)
    outputs = _new_outputs(spark)
    # The real run's events must be the latest in the log, or the follow-up would not attribute
    # the added protections to the job.
    start_time = max(
        DEFAULT_RUN_TIME, get_latest_event_time(inputs.audit_log) or DEFAULT_RUN_TIME
    )
    run_timestamps, published = [], set()
    for hours, policy in enumerate([_REHEARSAL, UNGATED, UNGATED]):
        run_time = start_time + timedelta(hours=hours)
        run = Run(inputs.carried_over(outputs.state), outputs, run_time, policy)
        run.execute()
        run_timestamps.append(run.run_ts)
        published.update(
            row["run_ts"] for row in outputs.published().select("run_ts").take(1)
        )
    return outputs.summaries.read().select(
        F.array_position(F.lit(run_timestamps), F.col("run_ts"))
        .cast("int")
        .alias("run_no"),
        "dry_run",
        "n_protected",
        "n_to_add",
        "n_to_lift",
        "added",
        "lifted",
        F.col("run_ts").isin(published).alias("published"),
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weekly run's summary record: settings, set sizes, cooldown list and outcomes."""
    reconciliation = reconcile(_load_inputs(spark, tables_dir))
    outputs = _new_outputs(spark)
    summary_parts = run_concurrently(
        spark,
        lambda: _write_and_read_back(
            outputs.summaries, reconciliation.figures(DEFAULT_RUN_TIME)
        ),
        lambda: _write_and_read_back(
            outputs.cooldown_pages, reconciliation.cooldown_pages()
        ),
    )
    record = summary.with_cooldown_list(*summary_parts)
    return record.drop("quarantined_rows", "legacy_items", "dry_run", "run_ts")


def write_audit_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the run's seven item sets as TSV and read them back."""
    folder = _new_outputs(spark).item_sets
    write_item_sets(
        materialize(load_classified_items(Tables(spark, tables_dir)), "classified"),
        folder,
    )
    return read_item_sets(spark, folder)


def emit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the change table: one protect or unprotect command per accepted candidate."""
    return _store_commands(_load_inputs(spark, tables_dir), _new_outputs(spark))


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all accepted changes and return the restriction table for the next run."""
    inputs = _load_inputs(spark, tables_dir)
    outputs = _new_outputs(spark)
    commands, author, _ = run_concurrently(
        spark,
        partial(_store_commands, inputs, outputs),
        partial(
            LogAuthor.find, inputs.audit_log, inputs.actors, DEFAULT_POLICY.account
        ),
        partial(outputs.state.begin, inputs.restrictions),
    )
    with outputs.ledger.lease() as lease:
        outputs.state.commit(lease, str(_RUN_TS), None, commands, author, _RUN_TS)
    return outputs.state.restrictions(1)


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count candidates for each of the 17 declared outcomes."""
    return summary.count_outcomes(check_all_candidates(_load_inputs(spark, tables_dir)))


def decision_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the decision log for a run without size limits: one numbered line per candidate."""
    decisions = materialize(
        reconcile(_load_inputs(spark, tables_dir), UNGATED).decisions, "decisions"
    )
    stored_log = _write_and_read_back(
        _new_outputs(spark).decision_log, summary.decision_log(decisions)
    )
    return stored_log.drop("run_ts")


def recheck_held_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recheck candidates from the second-latest snapshot against the latest usage."""
    inputs = _load_inputs(spark, tables_dir)
    snapshots = Tables(spark, tables_dir).usage_snapshots
    previous_date = SnapshotCalendar.of(snapshots).from_end(1)
    previous_inputs = replace(inputs, usage=get_snapshot(snapshots, previous_date))
    batch = candidates(classify_inputs(previous_inputs)).filter(
        F.lit(previous_date is not None)
    )
    rechecked = recheck(batch, inputs).decisions
    return rechecked.select(
        "direction", "qid", "planned_usage", "usage_count", "outcome"
    )


def release_held_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold all candidates, then apply those that still pass against the site state a week later."""
    outputs = _new_outputs(spark)
    hold_all_policy = replace(DEFAULT_POLICY, add_limit=0, lift_limit=0)
    Run(
        _load_inputs(spark, tables_dir), outputs, DEFAULT_RUN_TIME, hold_all_policy
    ).execute()
    released = release(
        _RUN_TS, _load_later_inputs(spark, tables_dir), outputs, _A_WEEK_LATER
    )
    usage_cols = "planned_usage", "usage_count"
    return released.select(
        "direction", "qid", *usage_cols, "outcome", "found_restrictions"
    )


def recurring_fresh_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execute two weekly runs without size limits. The second reads the log incrementally."""
    tables = Tables(spark, tables_dir)
    outputs = _new_outputs(spark)
    log = CompactedLog(spark, f"{outputs.folder}/compact_log")
    initial_inputs = _load_inputs(spark, tables_dir)
    overrides = {
        "restrictions": tables.later_restrictions,
        "usage": _load_later_usage(spark, tables_dir),
    }
    for run_time, inputs, log_batch in [
        (DEFAULT_RUN_TIME, initial_inputs, tables.audit_log),
        (_A_WEEK_LATER, replace(initial_inputs, **overrides), tables.later_log),
    ]:
        log.take_in(log_batch, inputs.actors)
        Run(
            replace(inputs, audit_log=log.as_log()), outputs, run_time, UNGATED
        ).execute()
    decisions = outputs.decisions.read().withColumnRenamed("direction", "action")
    items = decisions.unionByName(outputs.left_alone.read(), allowMissingColumns=True)
    return items.select("run_ts", "qid", "action", "usage_count", "username", "outcome")


def compact_protection_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the log and its next batch, returning the events that can affect a run."""
    tables = Tables(spark, tables_dir)
    log = CompactedLog(spark, new_scratch_path(spark, "compact-log"))
    for log_batch in (tables.audit_log, tables.later_log):
        log.take_in(log_batch, tables.actors)
    return log.events().drop("actor_id")


def restriction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process all announced snapshots and return the state versions containing each restriction."""
    runs = _create_snapshot_runs(spark, tables_dir, new_scratch_path(spark, "runs"))
    runs.work_off(runs.tables.snapshot_manifests)
    return runs.outputs.view().restriction_history()


def publish_run_atomically(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record what new readers see when each run stops before its last step, and after a restart."""
    create_runs = partial(
        _create_snapshot_runs, spark, tables_dir, new_scratch_path(spark, "runs")
    )
    runs, observations = create_runs(), []

    def record_visible_state(day: date, phase: str) -> None:
        view = create_runs().outputs.view()
        observations.append((day, phase, view.run, *_summarize_visible_state(view)))

    for announcement in runs.announcements(runs.tables.snapshot_manifests):
        if announcement.reason is None:
            interrupted_run = create_runs().run_of(announcement)
            interrupted_run.decide()
            for direction in DIRECTIONS:
                interrupted_run.apply(direction)
            record_visible_state(announcement.snapshot_date, "interrupted")
            create_runs().run_of(announcement).execute()
            record_visible_state(announcement.snapshot_date, "finished")
    return literal_table(spark, observations, _DRILL_COLUMNS)


def revert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revert the run a week later and return the resulting restrictions for each affected item."""
    tables = Tables(spark, tables_dir)
    outputs = _new_outputs(spark)
    initial_inputs = RunInputs.from_tables(
        tables, usage=get_snapshot(tables.usage_snapshots, None)
    )
    inputs = initial_inputs.refreshed(
        tables.later_log, tables.later_restrictions, initial_inputs.usage
    )
    reversals = revert(
        DEFAULT_RUN_TIME, inputs, outputs, _A_WEEK_LATER, log=tables.later_log
    )
    joined = lookup(
        reversals, page_states(outputs.view().restrictions()), "page_id", "left"
    )
    restrictions_after = F.ifnull(format_restrictions(F.col("state")), F.lit("")).alias(
        "restrictions_after"
    )
    return joined.select("qid", "log_id", "direction", "outcome", restrictions_after)


def confirm_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each command is in effect a week later, was reverted or was never applied."""
    tables = Tables(spark, tables_dir)
    commands = emit_changes(spark, tables_dir)
    site_tables = tables.later_restrictions, tables.later_log, tables.actors
    return verify_commands(commands, DEFAULT_RUN_TIME, *site_tables)


def validate_inputs(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Count data quality issues in the inputs by type and quarantine the invalid rows."""
    quarantine_dir = new_scratch_path(spark, "quarantine")
    return validation.validate(Tables(spark, tables_dir), quarantine_dir, strict=strict)


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the full event log and write it partitioned by month."""
    tables = Tables(spark, tables_dir)
    return loads.load_log(
        tables.audit_log, tables.actors, new_scratch_path(spark, "log")
    )


def merge_usage_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly delivered snapshots into the usage history and return the updated table."""
    tables = Tables(spark, tables_dir)
    folder = new_scratch_path(spark, "usage")
    loads.import_usage_snapshots(tables.usage_snapshots, folder)
    loads.merge_delivery(parse_numbered_lines(tables.usage_lines), folder)
    return loads.usage_history(spark, folder).read()


def _load_inputs(spark: SparkSession, tables_dir: str) -> RunInputs:
    return RunInputs.from_tables(Tables(spark, tables_dir))


def _load_later_inputs(spark: SparkSession, tables_dir: str) -> RunInputs:
    tables = Tables(spark, tables_dir)
    usage = _load_later_usage(spark, tables_dir)
    return _load_inputs(spark, tables_dir).refreshed(
        tables.later_log, tables.later_restrictions, usage
    )


def _load_later_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return get_latest_snapshot(merge_usage_delivery(spark, tables_dir)).drop("origin")


def _new_outputs(spark: SparkSession) -> OutputStore:
    return OutputStore(spark, new_scratch_path(spark, "run"))


def _store_commands(inputs: RunInputs, outputs: OutputStore) -> DataFrame:
    return _write_and_read_back(
        outputs.changes, build_change_commands(check_all_candidates(inputs), _RUN_TS)
    )


def _write_and_read_back(table: RunTable, rows: DataFrame) -> DataFrame:
    """Write a single output table, with one directory per run, and read it back."""
    return table.export(f"{table.outputs.folder}/{table.name}").replace(_RUN_TS, rows)


def _create_snapshot_runs(
    spark: SparkSession, tables_dir: str, folder: str
) -> SnapshotRuns:
    return SnapshotRuns(Tables(spark, tables_dir), folder, UNGATED)


def _summarize_visible_state(view: OutputSnapshot) -> Row:
    def count_rows(rows: DataFrame) -> Column:
        return rows.select(F.count("*")).scalar()

    row_counts = map(
        count_rows, (view.restrictions(), view.changes(), view.item_sets())
    )
    report = view.report().agg(*map(F.max, ("snapshot_date", "added", "lifted")))
    return report.select(*row_counts, "*").first()
