"""Tests for the streaming jobs: late data, batch replays and restarts."""

import gzip
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.plain_run import ReferenceSite
from tests.support.site import (
    EPOCH,
    SEMI_PROTECTION,
    Site,
    make_log_row,
    subscriber_payload,
    write_rows,
)
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tests.support.sql import sql_rows
from tidegate import schemas
from tidegate.functions.log_fields import datetime_to_stamp
from tidegate.operators.classify import ITEM_SETS
from tidegate.policy import UNGATED, Policy
from tidegate.sources.tables import Tables
from tidegate.sql_statements import build_statement
from tidegate.streaming import event_log
from tidegate.streaming.announced_runs import ManifestTriggeredRuns
from tidegate.streaming.subscriptions import Subscriptions
from tidegate.streaming.tables import TimePartitionedTable, UpsertTable
from tidegate.streaming.usage_lists import PolicyStates, UsageIngest

BOT, ANN, UNKNOWN = 1, 2, 3
WEEK_SECONDS = 7 * 86_400
DAYS = [date(2026, 1, 7) + timedelta(weeks=week) for week in range(5)]


@pytest.fixture
def places(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return spark, str(tmp_path / "inbox"), str(tmp_path / "out")


@pytest.fixture
def accounts(spark, tmp_path):
    site = Site(actors=[(BOT, b"policy_bot"), (ANN, b"ann")])
    return Tables(spark, site.write(tmp_path / "tables"))


def make_event(log_id, action, seconds, actor_id, qid="Q1"):
    return make_log_row(
        log_id, action, EPOCH + timedelta(seconds=seconds), actor_id, qid
    )


def make_stamp(seconds):
    return datetime_to_stamp(EPOCH + timedelta(seconds=seconds))


def crash_and_resume(job):
    """Fail the job after it writes a batch but before Spark commits it, then restart the job."""

    def store_and_fail(self, batch_df, batch_id):
        original_store_batch(self, batch_df, batch_id)
        raise OSError("lost")

    original_store_batch = type(job).store_batch
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(job), "store_batch", store_and_fail)
        with pytest.raises(StreamingQueryException, match="lost"):
            job.catch_up()
    job.catch_up()


def feed_deliveries(job, schema, *deliveries):
    """Run the job once per input file, crash and resume the last run, and return the result."""
    for file_number, rows in enumerate(deliveries, 1):
        write_rows(f"{job.inbox}/{file_number}.parquet", rows, schema)
        if file_number < len(deliveries):
            job.catch_up()
    crash_and_resume(job)
    return job.result()


def test_late_event_is_counted_but_does_not_overwrite_newer_event(places, accounts):
    result = feed_deliveries(
        event_log.LatestProtections(*places, accounts),
        schemas.AUDIT_LOG,
        [make_event(5, "unprotect", 50, ANN), make_event(6, "modify", 0, ANN, "Q2")],
        [make_event(9, "protect", 10, BOT), make_event(4, "protect", 50, BOT)],
        [make_event(8, "modify", 20, ANN), make_event(7, "protect", 99, UNKNOWN)],
    )
    assert set(collect_rows(result)) == {
        ("Q1", 5, "unprotect", make_stamp(50), "ann", 4, 4),
        ("Q2", 6, "modify", make_stamp(0), "ann", None, 1),
    }


def test_resolves_account_added_after_job_start(places, accounts):
    job = event_log.LatestProtections(*places, accounts)
    job.catch_up()
    Site(actors=[(9, b"newcomer")]).write(accounts.folder)
    write_rows(
        f"{job.inbox}/log.parquet", [make_event(1, "protect", 0, 9)], schemas.AUDIT_LOG
    )
    job.catch_up()
    assert collect_as_dict(job.result(), "qid", "username") == {"Q1": "newcomer"}


@pytest.mark.usefixtures("far_from_utc")
def test_late_event_updates_all_seven_sliding_windows(places, accounts):
    result = feed_deliveries(
        event_log.ProtectionRates(
            *places, accounts, policy=Policy(add_limit=1, lift_limit=None)
        ),
        schemas.AUDIT_LOG,
        [
            make_event(1, "protect", WEEK_SECONDS - 1, BOT),
            make_event(2, "protect", WEEK_SECONDS - 1, UNKNOWN),
        ],
        [make_event(3, "protect", 0, BOT)],
    )
    metrics_by_sign = {-1: (1, 1, False), 0: (3, 2, True), 1: (2, 1, False)}
    expected = {
        EPOCH.date() + timedelta(d): metrics_by_sign[(d > 0) - (d < 0)]
        for d in range(-6, 7)
    }
    counts = F.struct("protects", "bot_protects", "over_limit")
    assert collect_as_dict(result, "week_start", counts) == expected


def test_late_event_merges_two_sessions(places):
    result = feed_deliveries(
        event_log.AccountSessions(*places),
        schemas.AUDIT_LOG,
        [make_event(1, "protect", 0, ANN), make_event(2, "modify", 3600, ANN)],
        [make_event(3, "protect", 5401, ANN)],
        [
            make_event(4, "unprotect", 1800, ANN),
            make_event(5, "protect", 1800, UNKNOWN),
        ],
    )
    assert set(collect_rows(result)) == {
        (ANN, make_stamp(0), make_stamp(3600), 1, 1, 1),
        (ANN, make_stamp(5401), make_stamp(5401), 1, 0, 0),
        (UNKNOWN, make_stamp(1800), make_stamp(1800), 1, 0, 0),
    }


def test_override_is_reported_once_regardless_of_arrival_order(places, accounts):
    early = [
        make_event(11, "unprotect", WEEK_SECONDS + 100, ANN),
        make_event(12, "unprotect", WEEK_SECONDS + 101, ANN),
    ]
    early += [
        make_event(9, "unprotect", 100, ANN),
        make_event(20, "unprotect", 0, BOT, "Q2"),
    ]
    late = [
        make_event(10, "protect", 100, BOT),
        make_event(13, "unprotect", 100, UNKNOWN),
    ]
    late += [
        make_event(14, "protect", 200, ANN),
        make_event(21, "protect", 5, ANN, "Q2"),
    ]
    result = feed_deliveries(
        event_log.OverrideAlerts(*places, accounts), schemas.AUDIT_LOG, early, [], late
    )
    assert collect_rows(result) == Counter(
        [
            (10, 11, "Q1", "protect", ANN, WEEK_SECONDS),
            (10, 13, "Q1", "protect", UNKNOWN, 0),
            (20, 21, "Q2", "unprotect", ANN, 5),
        ]
    )


def test_detects_overrides_across_partition_boundaries(places, accounts):
    weeks = range(30)
    changes = [make_event(n, "protect", n * WEEK_SECONDS, BOT, f"Q{n}") for n in weeks]
    overrides = [
        make_event(100 + n, "unprotect", (n + 1) * WEEK_SECONDS, ANN, f"Q{n}")
        for n in weeks
    ]
    first_batch = changes[::2] + overrides[1::2]
    second_batch = changes[1::2] + overrides[::2]
    result = feed_deliveries(
        event_log.OverrideAlerts(*places, accounts),
        schemas.AUDIT_LOG,
        first_batch,
        second_batch,
    )
    assert collect_rows(result) == Counter(
        (n, 100 + n, f"Q{n}", "protect", ANN, WEEK_SECONDS) for n in weeks
    )


def test_read_scans_only_requested_partitions(spark, tmp_path):
    table = TimePartitionedTable(spark, str(tmp_path / "events"), "id long")
    for batch_id, start_id in [(0, 0), (1, 15), (1, 15), (2, 0)]:
        table.write(
            batch_id, spark.range(start_id, start_id + 12), F.floor(F.col("id") / 10)
        )
    result = table.read([1, 7], before=2)
    assert collect_rows(result) == Counter((n,) for n in (10, 11, 15, 16, 17, 18, 19))
    assert all("/period=1/" in path for path in result.inputFiles())


def test_unsubscribed_sites_are_removed_and_not_restored_by_stale_response(places):
    def make_response(response_id, qid, day, sites):
        return response_id, qid, EPOCH + timedelta(day), subscriber_payload(qid, sites)

    job = Subscriptions(*places)
    invalid_response = (6, "Q1", EPOCH + timedelta(9), None)
    result = feed_deliveries(
        job,
        schemas.SUBSCRIBER_RESPONSES,
        [make_response(1, "Q1", 1, ["a", "b"]), make_response(2, "Q2", 1, ["a"])],
        [
            make_response(3, "Q1", 2, ["b", "c", "c", None]),
            make_response(4, "Q2", 3, []),
        ],
        [
            make_response(5, "Q2", 2, ["d"]),
            make_response(1, "Q1", 1, ["a", "b"]),
            invalid_response,
        ],
    )
    assert collect_rows(result) == Counter([("Q1", "b", 3), ("Q1", "c", 3)])
    assert collect_rows(job.quarantine.read(), "response_id") == {(6,): 1}


def test_states_track_snapshots_and_late_snapshot_is_quarantined(places):
    job = PolicyStates(*places)
    result = feed_deliveries(
        job,
        schemas.USAGE_SNAPSHOTS,
        [
            (DAYS[0], "Q1", 500),
            (DAYS[0], "Q2", 600),
            (DAYS[2], "Q1", 300),
            (DAYS[2], "Q3", 499),
        ],
        [(DAYS[1], "Q3", 900)],
        [(DAYS[3], "Q1", 400), (DAYS[3], "Q2", 500), (DAYS[4], "Q2", 300)],
    )
    assert set(collect_rows(result)) == {
        ("Q1", False, 1, 1, DAYS[4], DAYS[3]),
        ("Q2", True, 2, 1, DAYS[3], DAYS[4]),
        ("Q3", False, 0, 0, None, DAYS[2]),
    }
    transitions = [
        (0, "Q1", "add"),
        (0, "Q2", "add"),
        (2, "Q2", "lift"),
        (3, "Q2", "add"),
    ]
    expected = Counter(
        (DAYS[week], *rest) for week, *rest in [*transitions, (4, "Q1", "lift")]
    )
    assert (
        collect_rows(job.transitions.read(), "snapshot_date", "qid", "transition")
        == expected
    )
    assert collect_rows(job.late_rows.read()) == {(DAYS[1], "Q3", 900): 1}
    with pytest.raises(ValueError, match="split a list"):
        replace(job, files_per_batch=1)


def test_usage_files_are_ingested_once_and_items_deduplicated_across_files(
    places, tmp_path
):
    def write_usage_file(day, name, *lines):
        partition_dir = tmp_path / "inbox" / f"snapshot_date={day}"
        partition_dir.mkdir(exist_ok=True)
        (partition_dir / name).write_bytes(
            gzip.compress("\n".join(["id\tpages", *lines]).encode())
        )

    job = UsageIngest(*places, files_per_batch=1)
    job.catch_up()
    assert job.result().isEmpty()
    # The malformed lines are synthetic test data.
    write_usage_file(DAYS[0], "a.gz", "Q1\t100", "Q2\t500", "Q3\t")
    write_usage_file(DAYS[1], "b.gz", "junk")
    job.catch_up()
    write_usage_file(DAYS[0], "c.gz", "Q1\t700", "", "Q1\t700")
    crash_and_resume(job)
    assert set(collect_rows(job.result())) == {
        (DAYS[0], 4, 1, 2, 2),
        (DAYS[1], 0, 1, 0, 0),
    }
    assert job.good_lines.read().count() == 4
    bad_lines = collect_as_dict(job.quarantine.read(), "file_name", "bad_line")
    assert bad_lines == {"a.gz": "Q3\t", "b.gz": "junk"}


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = UpsertTable(spark, str(tmp_path), "key long, total long", sum_by_key)
    for batch_id, size in [(0, 50_000), (1, 2), (1, 2), (2, 1), (3, 40_000), (4, 1)]:
        table.upsert(batch_id, spark.range(size).selectExpr("id AS key", "1L AS total"))
    assert sorted(path.name for path in (tmp_path / "versions").iterdir()) == [
        "batch=0",
        "batch=4",
    ]
    assert collect_rows(table.read(), "total") == {
        (5,): 1,
        (3,): 1,
        (2,): 39_998,
        (1,): 10_000,
    }


def test_deletes_superseded_versions_except_those_from_earlier_runs(places, tmp_path):
    def process_events(*log_ids):
        for n in log_ids:
            write_rows(
                f"{job.inbox}/{n}.parquet",
                [make_event(n, "protect", n, ANN)],
                schemas.AUDIT_LOG,
            )
        job.catch_up()
        batch_dirs = (tmp_path / "out" / "sessions").glob("*/batch=*")
        return sorted(int(path.name.removeprefix("batch=")) for path in batch_dirs)

    # A table this small is rewritten by every second batch.
    job = event_log.AccountSessions(*places, files_per_batch=1)
    assert process_events(0) == [0]
    assert process_events(1, 2, 3, 4, 5, 6) == [0, 4, 5, 6]
    assert collect_rows(job.result()) == {
        (ANN, make_stamp(0), make_stamp(6), 7, 0, 0): 1
    }


def test_running_job_retains_two_state_versions_and_can_replay_last_batch(
    spark, places, tmp_path
):
    job = PolicyStates(*places)
    for batch_id, usage in [(0, 500), (1, 100), (2, 600), (2, 600)]:
        batch_df = create_df(
            spark, [(DAYS[batch_id], "Q1", usage)], schemas.USAGE_SNAPSHOTS
        )
        job.store_batch(batch_df, batch_id)
    assert {path.name for path in (tmp_path / "out" / "states").iterdir()} == {
        "batch=1",
        "batch=2",
    }
    assert collect_rows(job.result()) == {("Q1", True, 2, 1, DAYS[2], DAYS[2]): 1}


def test_manifest_triggered_runs_match_sequential_reference_runs(
    spark, places, messy, messy_dir
):
    manifests = messy.snapshot_manifests
    job = ManifestTriggeredRuns(*places, Tables(spark, messy_dir), policy=UNGATED)
    result = feed_deliveries(
        job, schemas.SNAPSHOT_MANIFESTS, manifests[:1] * 2, manifests[1:][::-1]
    )

    reference, expected = ReferenceSite(messy), []
    for day, _ in (manifests[0], manifests[3], manifests[5]):
        decisions = reference.decide(day)
        expected += [(day, qid, *decision) for qid, decision in decisions.items()]
        reference.apply(decisions)
    assert collect_rows(result) == Counter(expected)
    restrictions = job.state.restrictions(job.state.versions()[-1])
    assert collect_rows(restrictions) == Counter(reference.site.page_restrictions)
    change_count = sum(row[-1] == "successful" for row in expected)
    assert (
        len(collect_as_dict(job.state.log_events(), "log_id", "log_page"))
        == change_count
    )
    assert job.outputs.changes.read().count() == change_count
    assert collect_rows(job.skipped.read(), "snapshot_date", "reason", "copies") == {
        (manifests[0][0], "repeated", 1): 2,
        (manifests[2][0], "empty", 1): 1,
        (manifests[4][0], "late", 1): 1,
    }

    logged_keys = collect_rows(job.outputs.decision_log.read(), "snapshot_date", "qid")
    assert logged_keys == Counter(row[:2] for row in expected)
    shares = {
        row[0]: row[1:4]
        for row in sql_rows(build_statement("qualifying_share"), messy_dir)
    }
    reports = job.reports().orderBy("snapshot_date").collect()
    assert [str(report[0]) for report in reports] == job.state.versions()
    for report in reports:
        day = report["snapshot_date"]
        outcomes = Counter(
            (row[2], row[4] == "successful") for row in expected if row[0] == day
        )
        assert (report.added, report.lifted) == (
            outcomes["add", True],
            outcomes["lift", True],
        )
        assert report[1:4] == shares[day]
        incomplete_count = sum(
            row[0] == day and None in row for row in messy.usage_snapshots
        )
        quarantine_path = (
            f"{job.outputs.quarantine('usage_incomplete')}/snapshot_date={day}"
        )
        assert (
            report.quarantined_rows
            == incomplete_count
            == spark.read.parquet(quarantine_path).count()
        )
        sizes = collect_rows(job.outputs.view(day).item_sets(), "set_name")
        assert all(report[f"n_{name}"] == sizes[name,] for name in ITEM_SETS)
    latest_published = [report for report in reports if report.published][-1]
    assert job.outputs.published().first().add_stats == latest_published.add_stats


@pytest.mark.parametrize(("fresh_state", "lifts"), [(False, 1), (True, 0)])
def test_manual_override_is_detected_only_with_fresh_state(
    spark, places, tmp_path, fresh_state, lifts
):
    tables = Tables(spark, str(tmp_path / "tables"))
    job = ManifestTriggeredRuns(*places, tables, fresh_state)
    for day, events in zip(
        DAYS, ["1:protect:policy_bot", "1:protect:policy_bot 2:modify:ann"]
    ):
        site = Site(usage_snapshots=[(DAYS[0], "Q1", 400), (DAYS[1], "Q1", 100)])
        site.item(1, None, [SEMI_PROTECTION], events).write(tables.folder)
        write_rows(
            f"{job.inbox}/{day}.parquet", [(day, EPOCH)], schemas.SNAPSHOT_MANIFESTS
        )
        job.catch_up()
    assert collect_as_dict(job.reports(), "snapshot_date", "lifted") == {
        DAYS[0]: 0,
        DAYS[1]: lifts,
    }
    assert job.outputs.published().count() == lifts


def test_strict_manifest_triggered_runs_fail_on_malformed_blacklist(
    spark, places, tmp_path
):
    # The truncated JSON document is synthetic test data.
    site = Site(
        blacklist_docs=[(8, '["Q77", "Q4')], usage_snapshots=[(DAYS[0], "Q77", 900)]
    )
    tables = Tables(spark, site.item(77, None).write(tmp_path / "tables"))
    job = ManifestTriggeredRuns(*places, tables, policy=Policy(strict=True))
    write_rows(f"{job.inbox}/m.parquet", [(DAYS[0], EPOCH)], schemas.SNAPSHOT_MANIFESTS)
    with pytest.raises(
        StreamingQueryException, match="InvalidInput: The blacklist document 8"
    ):
        job.catch_up()
    assert job.state.versions() == []
    assert not (tmp_path / "out" / "runs").exists()


def test_manifest_triggered_runs_respect_size_limits(spark, places, tmp_path):
    site = Site().item(1, None).item(2, None)
    site.usage_snapshots = [
        (DAYS[0], "Q1", 500),
        (DAYS[0], "Q2", 500),
        (DAYS[1], "Q1", 500),
    ]
    tables = Tables(spark, site.write(tmp_path / "tables"))
    job = ManifestTriggeredRuns(*places, tables, policy=Policy(add_limit=1))
    write_rows(
        f"{job.inbox}/m.parquet",
        [(day, EPOCH) for day in DAYS],
        schemas.SNAPSHOT_MANIFESTS,
    )
    job.catch_up()
    outcomes = collect_rows(job.result(), "snapshot_date", "outcome")
    assert outcomes == {(DAYS[0], "held"): 2, (DAYS[1], "successful"): 1}
