"""Keep the edit protection of heavily used items in line with their usage."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidegate import schemas
from tidegate.catalog import discover_queries
from tidegate.functions.log_fields import stamp_to_datetime
from tidegate.plans import loads
from tidegate.plans.inputs import InputFiles, RunInputs
from tidegate.plans.revert import revert
from tidegate.plans.run import Run, RunConflict, release, find_unfinished_run
from tidegate.plans.validation import InvalidInput, validate
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.session import get_or_create_session
from tidegate.sinks.compact_log import CompactedLog
from tidegate.sinks.ledger import Ledger, MissingDataError, WriterConflictError
from tidegate.sinks.outputs import OutputStore, OutputSnapshot
from tidegate.sinks.versions import COMPACTION_RATIO
from tidegate.sources.database import Database
from tidegate.sources.tables import Tables
from tidegate.sources.usage_files import read_usage_files
from tidegate.streaming import event_log
from tidegate.streaming.announced_runs import ManifestTriggeredRuns
from tidegate.streaming.subscriptions import Subscriptions
from tidegate.streaming.usage_lists import PolicyStates, UsageIngest

_log = logging.getLogger(__name__)

_THRESHOLDS = {
    "add_threshold": "usage from which an item is protected",
    "lift_threshold": "usage below which a protection is lifted",
}
_SAFEGUARDS = {
    "add_limit": "hold all adds if there are more",
    "lift_limit": "hold all lifts if there are more",
    "hard_limit": "attempts per direction",
    "min_subscribers": "sites that must use an item",
}

_STREAMING_JOBS = {
    "announced-runs": ManifestTriggeredRuns,
    "latest-protections": event_log.LatestProtections,
    "protection-rates": event_log.ProtectionRates,
    "override-alerts": event_log.OverrideAlerts,
    "account-sessions": event_log.AccountSessions,
    "usage-ingest": UsageIngest,
    "policy-states": PolicyStates,
    "subscriptions": Subscriptions,
}

_VIEW_TABLES = {
    "report": OutputSnapshot.report,
    "changes": OutputSnapshot.changes,
    "decisions": OutputSnapshot.decisions,
    "decision-log": OutputSnapshot.decision_log,
    "item-sets": OutputSnapshot.item_sets,
    "restrictions": OutputSnapshot.restrictions,
    "log-events": OutputSnapshot.log_events,
}


class _UsageError(Exception):
    """Raised for an invalid combination of command-line arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the inputs or the run were rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidegate").setLevel(logging.INFO)
    try:
        options.command(options)
    except _UsageError as error:
        parser.error(str(error))
    except (InvalidInput, RunConflict, WriterConflictError, MissingDataError) as error:
        _log.error("%s", error)
        return 1
    return 0


def _run(options: Namespace) -> None:
    """Compute, apply and report protection changes, or resume an interrupted run."""
    policy = _build_policy(options)
    inputs, outputs = _build_inputs_and_outputs(options)
    run_time = options.run_time or (
        None if policy.dry_run else find_unfinished_run(outputs)
    )
    Run(inputs, outputs, run_time or datetime.now(timezone.utc), policy).execute()


def _release(options: Namespace) -> None:
    """Revalidate a run's held batch against the current inputs and apply only that batch."""
    policy = _build_policy(options)
    run_time = options.run_time or datetime.now(timezone.utc)
    release(options.run_ts, *_build_inputs_and_outputs(options), run_time, policy)


def _revert(options: Namespace) -> None:
    """Revert a run's changes on the site, skipping anything modified since."""
    policy = _build_policy(options)
    run_time = options.run_time or datetime.now(timezone.utc)
    spark = _get_or_create_session()
    end_time = options.until and stamp_to_datetime(options.until)
    inputs = RunInputs.from_tables(Tables(spark, options.tables))
    outputs = OutputStore(spark, options.output)
    inputs = inputs.carried_over(outputs.state) if options.carry_state else inputs
    revert(
        stamp_to_datetime(options.run_ts),
        inputs,
        outputs,
        run_time,
        policy,
        ended=end_time,
    )


def _build_inputs_and_outputs(options: Namespace) -> tuple[RunInputs, OutputStore]:
    files = _get_delivered_files(options)
    spark = _get_or_create_session()
    tables = Tables(spark, options.tables)
    outputs = OutputStore(spark, options.output, keep_item_sets=options.keep_item_sets)
    database = options.database and Database(
        spark, **json.loads(options.database.read_text())
    )
    compacted_log = options.compact_log and CompactedLog(spark, options.compact_log)
    if database and compacted_log:
        database = replace(database, after_log_id=compacted_log.mark())
    if files:
        inputs = RunInputs.from_files(tables, files, database)
    else:
        inputs = RunInputs.from_tables(tables, database)
    if compacted_log:
        compacted_log.catch_up(inputs.audit_log, inputs.actors)
        inputs = replace(inputs, audit_log=compacted_log.as_log())
    return (
        inputs.carried_over(outputs.state) if options.carry_state else inputs
    ), outputs


def _show(options: Namespace) -> None:
    """Show or export a table from a completed run."""
    snapshot = OutputStore.found_in(_get_or_create_session(), options.runs).view(
        options.run
    )
    _write_or_show(_VIEW_TABLES[options.table](snapshot), options.output)


def _versions(options: Namespace) -> None:
    """Show or export the full history or a single version of the stored restrictions."""
    snapshot = OutputStore.found_in(_get_or_create_session(), options.runs).view()
    df = (
        snapshot.restriction_history()
        if options.as_of is None
        else snapshot.restrictions(options.as_of)
    )
    _write_or_show(df, options.output)


def _ingest_log(options: Namespace) -> None:
    """Ingest an audit log batch into the compacted log of events that can affect decisions."""
    spark = _get_or_create_session()
    batch_df = spark.read.schema(schemas.AUDIT_LOG).parquet(options.delivery)
    actors = Tables(spark, options.tables).actors
    if not CompactedLog(spark, options.output).take_in(batch_df, actors):
        _log.info("The delivery has no new row")


def _compact(options: Namespace) -> None:
    """Write a full snapshot of the restrictions or compacted log if enough changes are pending."""
    spark = _get_or_create_session()
    output_dir = options.output
    for table in (
        OutputStore(spark, output_dir).state.table,
        CompactedLog(spark, output_dir).table,
    ):
        if table.compact(options.share):
            _log.info("Stored version %d of %s whole", table.latest(), table.name)


def _unlock(options: Namespace) -> None:
    """Fence off a directory's writer so that another can start before its lease expires."""
    was_held = Ledger(_get_or_create_session(), options.output).break_lease()
    _log.info("The lease is broken" if was_held else "Nobody holds the folder")


def _validate(options: Namespace) -> None:
    """Count data quality violations in the tables and quarantine the invalid rows."""
    tables = Tables(_get_or_create_session(), options.tables)
    validate(tables, options.output, strict=options.strict).show(truncate=False)


def _load_log(options: Namespace) -> None:
    """Decode the event log and write it partitioned by month."""
    tables = Tables(_get_or_create_session(), options.tables)
    loads.load_log(tables.audit_log, tables.actors, options.output, options.months)


def _merge_usage(options: Namespace) -> None:
    """Merge incoming usage files into the stored history."""
    spark = _get_or_create_session()
    if options.tables:
        loads.import_usage_snapshots(
            Tables(spark, options.tables).usage_snapshots, options.output
        )
    loads.merge_delivery(read_usage_files(spark, options.usage), options.output)


def _stream(options: Namespace) -> None:
    """Process new files in a directory, once or continuously."""
    job_type = _STREAMING_JOBS[options.job]
    needs_tables = any(field.name == "tables" for field in fields(job_type))
    if needs_tables and not options.tables:
        raise _UsageError(f"{options.job} needs --tables")
    settings = {
        "policy": _build_policy(options),
        "files_per_batch": options.files_per_batch,
    }
    if options.fresh_state:
        if job_type is not ManifestTriggeredRuns:
            raise _UsageError("--fresh-state is for announced-runs")
        settings["fresh_state"] = True
    spark = _get_or_create_session()
    inputs = [Tables(spark, options.tables)] if needs_tables else []
    job = job_type(spark, options.inbox, options.output, *inputs, **settings)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _query(options: Namespace) -> None:
    """Show the first rows of a built-in query, or write its full result."""
    query = discover_queries()[options.name]
    query_kwargs = {"copies_dir": options.copies} if options.copies else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise _UsageError(f"{options.name} has no use for --copies")
    _write_or_show(
        query(_get_or_create_session(), options.tables, **query_kwargs), options.output
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:28} {query.__doc__}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_or_create_session()


def _build_policy(options: Namespace) -> Policy:
    names = (*_THRESHOLDS, *_SAFEGUARDS, "dry_run", "strict", "account")
    settings = {name: getattr(options, name) for name in names}
    try:
        policy = replace(
            DEFAULT_POLICY, **settings, also_trusted=tuple(options.also_trust)
        )
    except ValueError as error:
        raise _UsageError(error) from error
    return policy.ungated() if options.ungated else policy


def _get_delivered_files(options: Namespace) -> InputFiles | None:
    required = (options.usage, options.legacy, options.blacklist)
    optional = (options.subscribers, options.site_stats, options.bare_blacklist)
    if not any((*required, *optional)):
        return None
    if not all(required):
        raise _UsageError("a run from files needs --usage, --legacy and --blacklist")
    return InputFiles(*required, *optional)


def _parse_int_or_off(text: str) -> int | None:
    return None if text == "off" else int(text)


def _parse_run_identifier(text: str) -> int | date:
    return int(text) if text.isdigit() else date.fromisoformat(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidegate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], **dir_options: bool
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option_name, is_required in dir_options.items():
            subparser.add_argument(
                f"--{option_name}", metavar="FOLDER", required=is_required
            )
        return subparser

    run_parser = add_command("run", _run, tables=True, output=True)
    _add_run_arguments(run_parser)
    _add_decision_arguments(run_parser)
    _add_policy_arguments(run_parser)

    release_parser = add_command("release", _release, tables=True, output=True)
    release_parser.add_argument(
        "run_ts", type=int, help="the run that held the batch, as yyyyMMddHHmmss"
    )
    _add_run_arguments(release_parser)
    _add_decision_arguments(release_parser)
    _add_policy_arguments(release_parser)

    revert_parser = add_command("revert", _revert, tables=True, output=True)
    revert_parser.add_argument(
        "run_ts", type=int, help="the start of the run to undo, as yyyyMMddHHmmss"
    )
    revert_parser.add_argument(
        "--until", type=int, metavar="STAMP", help="spare the job's later changes"
    )
    _add_run_arguments(revert_parser)
    _add_policy_arguments(revert_parser)

    show_parser = add_command("show", _show, runs=True, output=False)
    show_parser.add_argument("table", choices=_VIEW_TABLES)
    show_parser.add_argument(
        "--run",
        type=_parse_run_identifier,
        help="its stamp or date (default: the newest real)",
    )

    versions_parser = add_command("versions", _versions, runs=True, output=False)
    versions_parser.add_argument(
        "--as-of", type=int, metavar="N", help="0 is the table at the start"
    )

    add_command("take-in-log", _ingest_log, delivery=True, tables=True, output=True)

    compact_parser = add_command("compact", _compact, output=True)
    compact_parser.add_argument(
        "--share",
        type=float,
        default=COMPACTION_RATIO,
        help="of the table that may be pending",
    )

    add_command("unlock", _unlock, output=True)

    validate_parser = add_command("validate", _validate, tables=True, output=True)
    validate_parser.add_argument(
        "--strict", action="store_true", help="fail on defects in the usage lists"
    )

    load_log_parser = add_command("load-log", _load_log, tables=True, output=True)
    load_log_parser.add_argument(
        "--months", type=int, nargs="+", metavar="YYYYMM", help="default: all"
    )

    add_command("merge-usage", _merge_usage, usage=True, output=True, tables=False)

    stream_parser = add_command(
        "stream", _stream, inbox=True, output=True, tables=False
    )
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep watching, such as "10 minutes"'
    )
    stream_parser.add_argument("--files-per-batch", type=int, metavar="N")
    stream_parser.add_argument(
        "--fresh-state",
        action="store_true",
        help="read log and restrictions anew for each run",
    )
    _add_policy_arguments(stream_parser)

    query_parser = add_command("query", _query, tables=True, output=False, copies=False)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")

    add_command("list", _list_queries)
    return parser


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run, in UTC unless it has a zone (default: a stopped run's, or now)",
    )
    parser.add_argument(
        "--carry-state",
        action="store_true",
        help="start from the state that earlier runs left in the output folder",
    )


def _add_decision_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--compact-log",
        metavar="FOLDER",
        help="keep the log's deciding events here, and read only the log rows that are new",
    )
    parser.add_argument(
        "--keep-item-sets",
        action="store_true",
        help="do not overwrite those of the last run",
    )
    parser.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON with url, options and table_names of a database with log, restrictions, actors",
    )
    file_group = parser.add_argument_group("inputs from files instead of tables")
    file_group.add_argument(
        "--usage", metavar="FOLDER", help="gzip TSV, in a folder per date"
    )
    file_group.add_argument("--legacy", metavar="PATH", help="headerless TSV")
    for name in ("blacklist", "subscribers", "site-stats"):
        file_group.add_argument(
            f"--{name}", metavar="PATH", help="saved answers as JSON Lines"
        )
    file_group.add_argument(
        "--bare-blacklist", action="store_true", help="one JSON array per file"
    )


def _add_policy_arguments(parser: ArgumentParser) -> None:
    policy_group = parser.add_argument_group("policy")
    for name, help_text in {**_THRESHOLDS, **_SAFEGUARDS}.items():
        default = getattr(DEFAULT_POLICY, name)
        policy_group.add_argument(
            f"--{name.replace('_', '-')}",
            type=int if name in _THRESHOLDS else _parse_int_or_off,
            default=default,
            metavar="N" if name in _THRESHOLDS else "N|off",
            help=f"{help_text} (default: {'off' if default is None else default})",
        )
    policy_group.add_argument(
        "--ungated", action="store_true", help="switch both size limits off"
    )
    policy_group.add_argument(
        "--dry-run", action="store_true", help="change and publish nothing"
    )
    policy_group.add_argument(
        "--strict", action="store_true", help="refuse damaged usage or blacklists"
    )
    policy_group.add_argument(
        "--account", default=DEFAULT_POLICY.account, help="the job's own account"
    )
    policy_group.add_argument("--also-trust", nargs="+", default=[], metavar="ACCOUNT")
