"""Test the compacted log and runs that read it instead of the full audit log."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from random import Random

import pytest

from tests.support.runs import crash_before_append
from tests.support.site import (
    EPOCH,
    SEMI_PROTECTION,
    Site,
    get_file_mtimes,
    make_log_row,
    write_rows,
)
from tests.support.spark import create_df, collect_rows
from tidegate import schemas
from tidegate.cli import main
from tidegate.operators.events import get_latest_event_time
from tidegate.operators.legacy import verify_entries
from tidegate.operators.protection import protected_items
from tidegate.session import override_conf
from tidegate.sinks.compact_log import CompactedLog
from tidegate.sinks.outputs import OutputStore
from tidegate.sinks.state import LogAuthor
from tidegate.sources.tables import Tables

ANN, HIDDEN, UNKNOWN = 1, 2, 3
FLAGS = ("log_id", "newest_on_page", "newest_protect")


@pytest.fixture
def log(spark, tmp_path):
    return CompactedLog(spark, str(tmp_path / "log"))


@pytest.fixture
def take_in(spark, log):
    actors_df = create_df(spark, [(ANN, b"ann"), (HIDDEN, None)], schemas.ACTORS)
    return lambda *rows: log.take_in(
        create_df(spark, rows, schemas.AUDIT_LOG), actors_df
    )


def make_event(log_id, action, minute, qid="Q1", page=1, actor=ANN):
    return make_log_row(
        log_id, action, EPOCH + timedelta(minutes=minute), actor, qid, page
    )


def test_each_batch_updates_latest_flags_and_writes_only_changed_rows(
    spark, log, take_in
):
    take_in(
        make_event(10, "protect", 5),
        make_event(11, "modify", 5, actor=HIDDEN),
        make_event(12, "protect", 1, page=0),
        make_event(13, "modify", 9, page=None),
        make_event(14, "protect", 9, actor=UNKNOWN),
        make_event(20, "protect", 5, "Q2", 2),
        make_event(30, "protect", 5, "Q3", 3),
    )
    unchanged_rows = {(12, True, False), (30, True, True)}
    initial_rows = {
        (10, False, True),
        (11, True, False),
        (20, True, True),
        *unchanged_rows,
    }
    assert set(collect_rows(log.events(), *FLAGS)) == initial_rows

    take_in(
        make_event(40, "protect", 6, page=None),
        make_event(41, "modify", 6, "Q2", 2),
        make_event(42, "protect", 4, "Q3", 3),
        make_event(43, "unprotect", 8, "Q3", 3),
    )
    changed_rows = {(40, False, True), (20, False, True), (41, True, False)}
    assert set(collect_rows(log.events(), *FLAGS)) == {
        (11, True, False),
        *changed_rows,
        *unchanged_rows,
    }
    delta_df = spark.read.parquet(f"{log.folder}/events/1-*")
    assert dict(delta_df.select("log_id", "removed").collect()) == {
        10: True,
        20: 0,
        40: 0,
        41: 0,
    }
    assert set(collect_rows(log.table.read(0), *FLAGS)) == initial_rows


def test_ingestion_deduplicates_by_log_id_and_backfills_gaps(log, take_in):
    take_in()
    assert log.as_log().isEmpty()
    take_in(
        make_event(-1, "unprotect", 1),
        make_event(63, "unprotect", 1),
        make_event(2**40, "protect", 1),
    )
    overlapping_batch = [
        make_event(log_id, "protect", 9, f"Q{log_id}")
        for log_id in (-1, 0, 63, 64, 2**40)
    ]
    with crash_before_append("delivery"):
        take_in(*overlapping_batch)
    assert collect_rows(log.events(), "log_id") == {(2**40,): 1}
    assert take_in(*overlapping_batch)
    assert set(collect_rows(log.events(), "log_id", "qid")) == {
        (0, "Q0"),
        (64, "Q64"),
        (2**40, "Q1"),
    }
    mtimes_before = get_file_mtimes(log.folder)
    assert not take_in(*overlapping_batch)
    assert get_file_mtimes(log.folder) == mtimes_before


@pytest.mark.usefixtures("as_on_a_cluster")
def test_overlapping_out_of_order_batches_match_full_log_results(
    spark, log, messy, messy_dir
):
    tables = Tables(spark, messy_dir)
    rows = Random(1).sample(messy.audit_log, 1500)
    partial_actors_df = tables.actors.filter("actor_id <> 6")
    for batch in (rows[:600], rows[400:1100], rows[1000:] + rows[:50]):
        log.take_in(create_df(spark, batch, schemas.AUDIT_LOG), partial_actors_df)
    assert log.table.compact()

    def compute_results(audit_log_df):
        actors_df = tables.actors
        legacy_df = tables.legacy_protections
        return (
            collect_rows(
                protected_items(
                    audit_log_df, tables.later_restrictions, actors_df, legacy_df
                )
            ),
            collect_rows(verify_entries(legacy_df, audit_log_df, actors_df)),
            LogAuthor.find(audit_log_df, actors_df, "new_account"),
            get_latest_event_time(audit_log_df),
        )

    assert compute_results(log.as_log()) == compute_results(tables.audit_log)
    assert log.as_log().count() < len(rows) / 3


def test_weekly_run_scans_only_log_rows_above_high_water_mark(
    spark, tmp_path, stored_plans
):
    site = Site().item(1, 100, [SEMI_PROTECTION], "1:protect:policy_bot 3:modify:ann")
    site.item(2, 100, [SEMI_PROTECTION], "2:protect:policy_bot")
    earlier_rows = [row for row in site.audit_log if row[0] < 3]
    write_rows(tmp_path / "earlier.parquet", earlier_rows, schemas.AUDIT_LOG)
    table_args = [
        "--tables",
        replace(site, audit_log=site.audit_log[:2]).write(tmp_path / "tables"),
    ]
    log_dir = str(tmp_path / "log")
    output_dir = str(tmp_path / "out")
    batch_args = ["--delivery", str(tmp_path / "earlier.parquet")]
    assert main(["take-in-log", *batch_args, *table_args, "--output", log_dir]) == 0
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            main(["run", *table_args, "--output", output_dir, "--compact-log", log_dir])
            == 0
        )
    assert collect_rows(
        OutputStore(spark, output_dir).changes.read(), "qid"
    ) == Counter([("Q2",)])
    scans = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "/audit_log" in line
    ]
    assert scans
    assert all("GreaterThan(log_id,2)" in scan for scan in scans)
