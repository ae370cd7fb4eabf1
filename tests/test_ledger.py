"""Tests for leases, fencing and reader isolation during failed or concurrent runs."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pytest

from tests.support.runs import crash_before_append, before_append, create_run
from tests.support.site import (
    EPOCH,
    LIST_DATE,
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    get_file_mtimes,
    write_rows,
)
from tests.support.spark import collect_rows
from tidegate import schemas, storage
from tidegate.cli import main
from tidegate.plans import queries
from tidegate.plans.run import RunConflict
from tidegate.policy import DEFAULT_RUN_TIME, Policy
from tidegate.sinks.ledger import Ledger, MissingDataError, WriterConflictError
from tidegate.sinks.outputs import OutputStore
from tidegate.sources.tables import Tables
from tidegate.streaming.announced_runs import ManifestTriggeredRuns

NEXT_RUN_TIME = DEFAULT_RUN_TIME + timedelta(weeks=1)


def read_committed_state(outputs):
    view = OutputStore.found_in(outputs.spark, outputs.folder).view()
    return {
        "run": view.run,
        "restricted": sorted(page_id for page_id, *_ in view.restrictions().collect()),
        "commands": sorted(collect_rows(view.changes(), "direction", "qid").elements()),
        "sets": sorted(collect_rows(view.item_sets(), "set_name", "qid").elements()),
        "report": list(collect_rows(view.report(), "added", "lifted").elements()),
    }


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    num_writers = 8
    barrier = Barrier(num_writers)

    def claim(path, writer_id):
        barrier.wait()
        return storage.claim(spark, path, {"number": writer_id})

    with ThreadPoolExecutor(num_writers) as pool:
        for path in (str(tmp_path / str(attempt)) for attempt in range(25)):
            acquired = list(pool.map(claim, [path] * num_writers, range(num_writers)))
            assert acquired.count(True) == 1
            assert storage.read_claim(spark, path) == {"number": acquired.index(True)}
    assert len(list(tmp_path.rglob("claim.json"))) == 25


def test_lease_is_exclusive_until_released(spark, tmp_path):
    first_ledger, second_ledger = (Ledger(spark, str(tmp_path)) for _ in range(2))
    with first_ledger.lease() as lease, pytest.raises(
        WriterConflictError, match="is writing"
    ), second_ledger.lease():
        pass
    with second_ledger.lease() as next_lease:
        assert next_lease.token > lease.token
    assert not first_ledger.break_lease()


def test_active_writer_renews_lease_during_long_step(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    deadline = time.monotonic() + 60
    with ledger.lease(timedelta(seconds=0.1)) as lease:
        while len(ledger.records("renewal")) < 3 and time.monotonic() < deadline:
            time.sleep(0.01)
        lease.append("step")
    initial_expiry, *renewed_expiries = (
        record["held_until"] for record in ledger.records()[:4]
    )
    assert (
        initial_expiry < renewed_expiries[0] < renewed_expiries[1] < renewed_expiries[2]
    )
    assert ledger.records()[-1]["kind"] == "release"


def test_expired_lease_can_append_until_taken_over(spark, tmp_path):
    first_ledger, second_ledger = (Ledger(spark, str(tmp_path)) for _ in range(2))
    with first_ledger.lease(timedelta(0)) as expired_lease:
        expired_lease.append("step", by="slow")
        with second_ledger.lease() as new_lease:
            with pytest.raises(WriterConflictError, match="taken over"):
                expired_lease.append("step", by="slow")
            new_lease.append("step", by="successor")
    assert [record["by"] for record in first_ledger.records("step")] == [
        "slow",
        "successor",
    ]


def test_conflicting_run_is_rejected_before_writing(spark, tmp_path):
    run = create_run(spark, Site().item(1, 600), tmp_path)
    run = replace(run, inputs=run.inputs.carried_over(run.outputs.state))
    conflicting_run = replace(run, outputs=replace(run.outputs), run_time=NEXT_RUN_TIME)

    def assert_rejected(error_type, message):
        mtimes_before = get_file_mtimes(tmp_path / "out")
        with pytest.raises(error_type, match=message):
            conflicting_run.execute()
        assert get_file_mtimes(tmp_path / "out") == mtimes_before

    with before_append(
        "decided", lambda: assert_rejected(WriterConflictError, "is writing")
    ):
        run.execute()
    assert_rejected(RunConflict, "state has changed")
    assert run.outputs.finished_runs() == [run.run_ts]


def test_fenced_run_writes_are_not_committed(spark, tmp_path):
    fenced_run = create_run(
        spark, Site().item(1, 600).item(2, 700), tmp_path, keep_item_sets=True
    )
    corrected_inputs = replace(
        fenced_run.inputs, usage=fenced_run.inputs.usage.filter("qid = 'Q2'")
    )

    def unlock_and_rerun():
        assert main(["unlock", "--output", fenced_run.outputs.folder]) == 0
        replace(
            fenced_run, inputs=corrected_inputs, outputs=replace(fenced_run.outputs)
        ).execute()

    with before_append("decided", unlock_and_rerun), pytest.raises(
        WriterConflictError, match="taken over"
    ):
        fenced_run.execute()
    assert read_committed_state(fenced_run.outputs) == {
        "run": fenced_run.run_ts,
        "restricted": [2],
        "commands": [("add", "Q2")],
        "sets": [("to_add", "Q2")],
        "report": [(1, 0)],
    }


def test_readers_see_last_committed_run_after_crash_at_any_step(spark, tmp_path):
    first_run = create_run(spark, Site().item(1, 600), tmp_path, keep_item_sets=True)
    first_run.execute()
    outputs = first_run.outputs
    next_inputs = first_run.inputs.carried_over(first_run.outputs.state)
    state_before = read_committed_state(outputs)
    first_report_df = outputs.published()
    no_usage_inputs = replace(next_inputs, usage=next_inputs.usage.filter("false"))
    second_run = replace(first_run, inputs=no_usage_inputs, run_time=NEXT_RUN_TIME)
    with pytest.raises(RunConflict, match="not decided"):
        second_run.report()
    for kind in ("decided", "state", "finished"):
        with crash_before_append(kind):
            second_run.execute()
        assert read_committed_state(outputs) == state_before
        if kind == "state":
            with pytest.raises(RunConflict, match="before its report"):
                second_run.report()
    with pytest.raises(MissingDataError, match="no finished run"):
        outputs.changes.read(second_run.run_ts)
    with pytest.raises(MissingDataError, match="only to version 2"):
        outputs.view().restrictions(3)
    assert collect_rows(outputs.view().restriction_history(), "to_version") == {
        (None,): 1
    }
    assert collect_rows(outputs.view().log_events(), "log_action") == {("protect",): 1}

    second_run.execute()
    replace(
        first_run, run_time=NEXT_RUN_TIME + timedelta(1), policy=Policy(dry_run=True)
    ).execute()
    copied_outputs = replace(
        outputs, folder=str(shutil.copytree(outputs.folder, tmp_path / "copy"))
    )
    assert read_committed_state(copied_outputs) == {
        "run": second_run.run_ts,
        "restricted": [],
        "commands": [("lift", "Q1")],
        "sets": [("managed", "Q1"), ("protected", "Q1"), ("to_lift", "Q1")],
        "report": [(0, 1)],
    }
    assert collect_rows(first_report_df, "added", "lifted") == {(1, 0): 1}
    assert collect_rows(outputs.view(first_run.run_ts).restrictions()) == {
        (1, *SEMI_PROTECTION): 1
    }


def test_stream_publishes_no_report_until_final_commit(spark, tmp_path, capsys):
    tables = Tables(spark, Site().item(1, 600).write(tmp_path / "tables"))
    job = ManifestTriggeredRuns(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out"), tables
    )
    write_rows(
        Path(job.inbox, "m.parquet"), [(LIST_DATE, EPOCH)], schemas.SNAPSHOT_MANIFESTS
    )
    with crash_before_append("finished"):
        job.catch_up()
    assert not any(read_committed_state(job.outputs).values())
    assert job.reports().isEmpty()

    replace(job).catch_up()
    assert read_committed_state(job.outputs) == {
        "run": LIST_DATE,
        "restricted": [1],
        "commands": [("add", "Q1")],
        "sets": [("to_add", "Q1")],
        "report": [(1, 0)],
    }
    assert job.skipped.read().isEmpty()
    assert main(["show", "changes", "--runs", job.folder, "--run", str(LIST_DATE)]) == 0
    assert "autoconfirmed" in capsys.readouterr().out
    assert main(["show", "changes", "--runs", job.folder, "--run", "2026-01-01"]) == 1
    assert main(["run", "--tables", tables.folder, "--output", job.folder]) == 1


def test_atomic_publish_keeps_previous_report_when_run_has_no_changes(spark, tmp_path):
    first_date = LIST_DATE
    second_date = LIST_DATE + timedelta(weeks=1)
    site = (
        Site(usage_snapshots=[(second_date, "Q1", 400)])
        .item(1, 600)
        .item(2, None, [MOVE_PROTECTION])
    )
    site.snapshot_manifests = [(first_date, EPOCH), (second_date, EPOCH)]
    assert queries.publish_run_atomically(spark, site.write(tmp_path)).collect() == [
        (first_date, "interrupted", None, 1, 0, 0, None, None, None),
        (first_date, "finished", first_date, 2, 1, 1, first_date, 1, 0),
        (second_date, "interrupted", first_date, 2, 1, 1, first_date, 1, 0),
        (second_date, "finished", second_date, 2, 0, 3, first_date, 1, 0),
    ]
