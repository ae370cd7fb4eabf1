"""Tests for releasing a held batch and running again against the next week's site data."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.plain_run import ReferenceSite
from tests.support.site import MOVE_PROTECTION, SEMI_PROTECTION, Site, get_file_mtimes
from tests.support.spark import collect_as_dict, collect_rows
from tests.support.sql import sql_rows
from tidegate.cli import main
from tidegate.plans import queries
from tidegate.plans.inputs import RunInputs
from tidegate.plans.run import Run, RunConflict, release
from tidegate.policy import DEFAULT_RUN_TIME, Policy
from tidegate.sinks.outputs import OutputStore
from tidegate.sources.tables import Tables
from tidegate.sql_statements import build_statement

HELD_TS, LATER_TS = 20260703220000, 20260710220000


def test_release_applies_only_held_batch_and_is_idempotent(spark, tmp_path):
    site_before = Site().item(1, 600).item(2, 600).item(3, 600).item(4, 100)
    site_after = (
        Site().item(1, 700).item(2, 600, [MOVE_PROTECTION]).item(3, 499).item(4, 900)
    )
    for item_id, restrictions, new_events in [
        (5, [SEMI_PROTECTION], ""),
        (6, [SEMI_PROTECTION], "61:modify:ann"),
        (7, [], ""),
    ]:
        site_before.item(
            item_id, 100, [SEMI_PROTECTION], f"{item_id}0:protect:policy_bot"
        )
        site_after.item(
            item_id, 400, restrictions, f"{item_id}0:protect:policy_bot {new_events}"
        )
    tables = [
        Tables(spark, site.write(tmp_path / str(i)))
        for i, site in enumerate([site_before, site_after])
    ]
    original_inputs, current_inputs = map(RunInputs.from_tables, tables)
    outputs = OutputStore(spark, str(tmp_path / "out"))
    Run(
        original_inputs, outputs, DEFAULT_RUN_TIME, Policy(add_limit=0, lift_limit=0)
    ).execute()

    path_args = ["--tables", tables[1].folder, "--output", outputs.folder]
    assert (
        main(["release", str(HELD_TS), *path_args, "--run-time", "2026-07-10T22:00"])
        == 0
    )
    changes = collect_rows(outputs.changes.read(), "run_ts", "direction", "qid")
    assert changes == {(LATER_TS, "add", "Q1"): 1, (LATER_TS, "lift", "Q5"): 1}
    restrictions = outputs.state.restrictions(outputs.state.versions()[-1])
    assert set(collect_rows(restrictions)) == {
        (1, *SEMI_PROTECTION),
        (2, *MOVE_PROTECTION),
        (6, *SEMI_PROTECTION),
    }

    mtimes_before = get_file_mtimes(outputs.folder)
    retry_time = DEFAULT_RUN_TIME + timedelta(weeks=3)
    released_df = release(HELD_TS, original_inputs, outputs, retry_time)
    assert get_file_mtimes(outputs.folder) == mtimes_before
    columns = ("qid", "planned_usage", "usage_count", "outcome", "found_restrictions")
    assert sorted(collect_rows(released_df, *columns).elements()) == [
        ("Q1", 600, 700, "successful", None),
        ("Q2", 600, 600, "itemhassomeprotection", "move/sysop/infinity"),
        ("Q3", 600, 499, "belowlimit", None),
        ("Q5", 100, 400, "successful", None),
        ("Q6", 100, 400, "notwhitelisted", None),
        ("Q7", 100, 400, "itemisnotsemiprotected", ""),
    ]
    with pytest.raises(RunConflict, match="no earlier run"):
        release(HELD_TS + 1, current_inputs, outputs, retry_time)


@pytest.fixture(scope="module")
def weeks(messy, messy_dir):
    """Return (ReferenceSite, latest snapshot date) for the messy site before and after new deliveries."""
    log_rows = list({row[0]: row for row in messy.later_log + messy.audit_log}.values())
    usage_rows = [
        row[:3] for row in sql_rows(build_statement("merge_usage_delivery"), messy_dir)
    ]
    updated_site = replace(
        messy,
        audit_log=log_rows,
        page_restrictions=messy.later_restrictions,
        usage_snapshots=usage_rows,
    )
    return [
        (ReferenceSite(site), max(row[0] for row in site.usage_snapshots))
        for site in (messy, updated_site)
    ]


def test_second_run_uses_new_deliveries_without_rereading_original_log(
    spark, messy, messy_dir, weeks, tmp_path, monkeypatch
):
    def execute_and_corrupt_log(run, original_execute=Run.execute):
        decisions = original_execute(run)
        # Simulate a corrupt file so that any later read of the log fails.
        (tmp_path / "audit_log.parquet").write_text("no longer Parquet")
        return decisions

    monkeypatch.setattr(Run, "execute", execute_and_corrupt_log)
    expected = [
        (run_ts, qid, action, usage, reference.owners().get(qid), outcome)
        for run_ts, (reference, day) in zip([HELD_TS, LATER_TS], weeks)
        for qid, (action, usage, outcome) in reference.decide(day).items()
    ]
    result_df = queries.recurring_fresh_state(spark, messy.write(tmp_path))
    assert collect_rows(result_df.filter("outcome IS NOT NULL")) == Counter(expected)
    classified_rows = sql_rows(build_statement("classify_items"), messy_dir)
    expected_actions = {
        qid: action for qid, *_, action in classified_rows if action != "none"
    }
    assert (
        collect_as_dict(result_df.filter(f"run_ts = {HELD_TS}"), "qid", "action")
        == expected_actions
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_release_matches_new_run_for_items_that_remain_candidates(
    spark, messy_dir, weeks
):
    held, current = (reference.decide(day) for reference, day in weeks)
    released = {
        row["qid"]: row
        for row in queries.release_held_batch(spark, messy_dir).collect()
    }
    planned = {
        qid: (row["direction"], row["planned_usage"]) for qid, row in released.items()
    }
    assert planned == {qid: decision[:2] for qid, decision in held.items()}
    still_eligible = {
        qid: current[qid][1:]
        for qid in held
        if qid in current and current[qid][0] == held[qid][0]
    }
    assert {qid: released[qid][3:5] for qid in still_eligible} == still_eligible != {}
