"""End-to-end tests for a run's persisted outputs and crash recovery."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support.plain_run import ReferenceSite
from tests.support.runs import crash_before_append, create_run
from tests.support.site import (
    LIST_DATE,
    SEMI_PROTECTION,
    Site,
    get_file_mtimes,
    policy_cases,
)
from tests.support.spark import collect_as_dict, collect_rows
from tidegate.operators.changes import apply_commands
from tidegate.plans import queries
from tidegate.plans.inputs import RunInputs
from tidegate.plans.reconcile import classify_inputs
from tidegate.plans.run import Run, RunConflict
from tidegate.plans.validation import InvalidInput
from tidegate.policy import ADD, DEFAULT_RUN_TIME, LIFT, Policy
from tidegate.sources.tables import Tables

ADDED, LIFTED = {1, 4}, {13, 14, 17, 20}
NEXT_RUN_TIME = DEFAULT_RUN_TIME + timedelta(weeks=1)


def collect_log_events(run):
    return collect_rows(run.outputs.state.log_events(), "log_action", "log_page")


def expected_events(added, lifted):
    return Counter(
        [("protect", page) for page in added] + [("unprotect", page) for page in lifted]
    )


def read_tsv_lines(run, name):
    part_files = sorted(Path(run.outputs.item_sets, name).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    site = policy_cases()
    site.usage_snapshots += [
        (LIST_DATE, None, 7),
        (LIST_DATE, "Q99", None),
        (LIST_DATE, "Q1", 3),
    ]
    # Synthetic truncated JSON document.
    site.blacklist_docs.append((99, '["Q1", "Q'))
    run = create_run(spark, site, tmp_path_factory.mktemp("run"))
    run.execute()
    return run


def test_change_table_has_one_command_per_successful_decision(finished):
    changes_df = finished.outputs.changes.read()
    assert set(
        collect_rows(
            changes_df, "page_id", "level", "expiry", "expected_state", "run_ts"
        )
    ) == {
        *(
            (page, "autoconfirmed", "infinity", "unprotected", 20260703220000)
            for page in ADDED
        ),
        *((page, "all", None, "semiprotected", 20260703220000) for page in LIFTED),
    }


def test_state_diff_matches_applied_changes(finished):
    before = collect_rows(finished.inputs.restrictions)
    after = collect_rows(
        finished.inputs.carried_over(finished.outputs.state).restrictions
    )
    assert set(after - before) == {(page, *SEMI_PROTECTION) for page in ADDED}
    assert set(before - after) == {(page, *SEMI_PROTECTION) for page in LIFTED}
    assert collect_log_events(finished) == expected_events(ADDED, LIFTED)


def test_apply_commands_is_idempotent(finished):
    after_df = finished.inputs.carried_over(finished.outputs.state).restrictions
    assert collect_rows(
        apply_commands(after_df, finished.outputs.changes.read())
    ) == collect_rows(after_df)


def test_replace_overwrites_only_the_given_run(finished, tmp_path):
    commands_df = finished.outputs.changes.read()
    table = finished.outputs.changes.export(str(tmp_path))
    for run_ts, df in [
        (1, commands_df),
        (2, commands_df),
        (3, commands_df),
        (2, commands_df.filter("false")),
    ]:
        table.replace(run_ts, df)
    assert collect_rows(table.read(), "run_ts") == {(1,): 6, (3,): 6}


def test_invalid_records_are_quarantined(spark, finished):
    def read_quarantine(problem, *columns):
        return set(
            collect_rows(
                spark.read.parquet(finished.outputs.quarantine(problem)), *columns
            )
        )

    assert read_quarantine("usage_incomplete", "qid", "usage_count") == {
        (None, 7),
        ("Q99", None),
    }
    assert read_quarantine(
        "usage_repeated", "qid", "times_listed", "highest_count"
    ) == {("Q1", 2, 500)}
    assert read_quarantine("blacklist_unreadable", "doc_id") == {(99,)}


def test_item_sets_are_sorted_by_usage_descending(finished):
    header, *lines = read_tsv_lines(finished, "to_lift")
    assert header == "qid\tlog_ts\tusername\tusage_count"
    usage_counts = [line.split("\t")[-1] for line in lines]
    assert usage_counts == ["299", "190", "180", "170", "160", "150", "140", "130", ""]


def test_run_logs_every_decision_and_publishes_summary(finished):
    outputs = finished.outputs
    assert sorted(
        collect_as_dict(outputs.decision_log.read(), "line_no", "qid")
    ) == list(range(1, 18))
    assert collect_rows(outputs.published()) == collect_rows(outputs.summaries.read())
    assert collect_rows(outputs.published(), "added", "lifted") == {(2, 4): 1}


def test_rerunning_finished_run_does_not_modify_outputs(finished):
    mtimes_before = get_file_mtimes(finished.outputs.folder)
    assert finished.execute().count() == 17
    with pytest.raises(RunConflict, match="different policy"):
        replace(finished, policy=Policy(hard_limit=1)).execute()
    with pytest.raises(RunConflict, match="older than the stored state"):
        replace(finished, run_time=DEFAULT_RUN_TIME - timedelta(days=1)).execute()
    assert get_file_mtimes(finished.outputs.folder) == mtimes_before


def test_dry_run_writes_summary_without_applying_changes(spark, tmp_path):
    run = create_run(spark, policy_cases(), tmp_path, Policy(dry_run=True))
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    run.execute()
    outputs = run.outputs
    assert (outputs.changes.read().count(), outputs.state.versions()) == (0, [])
    assert collect_rows(outputs.summaries.read(), "dry_run", "added", "lifted") == {
        (True, 3, 5): 1
    }
    assert outputs.published().isEmpty()
    assert get_file_mtimes(tmp_path / "tables") == mtimes_before


def test_full_cooldown_list_is_retained_after_next_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidegate.operators.summary.PAGE_SIZE", 2)
    site = Site()
    for item_number in range(1, 6):
        site.item(
            item_number,
            400 - item_number,
            [SEMI_PROTECTION],
            f"{item_number}:protect:policy_bot",
        )
    first_run = create_run(spark, site, tmp_path, Policy(dry_run=True))
    first_run.execute()
    inputs_without_usage = replace(
        first_run.inputs, usage=first_run.inputs.usage.filter("false")
    )
    second_run = replace(first_run, inputs=inputs_without_usage, run_time=NEXT_RUN_TIME)
    second_run.execute()
    outputs = first_run.outputs
    assert collect_as_dict(outputs.cooldown_pages.read(), "page_no", "items") == {
        1: 2,
        2: 2,
        3: 1,
    }
    cooldown_lists = [
        outputs.summary(run.run_ts).first()["cooldown_list"]
        for run in (first_run, second_run)
    ]
    assert cooldown_lists == ["{{Q|Q1}}, {{Q|Q2}}, {{Q|Q3}}, {{Q|Q4}}, {{Q|Q5}}", ""]


def test_run_reports_blocking_restrictions_and_list_sizes(finished):
    messages = collect_as_dict(finished.outputs.decision_log.read(), "qid", "message")
    assert messages["Q7"].endswith("restrictions found: move/sysop/infinity)")
    assert messages["Q19"].endswith(
        ": edit/autoconfirmed/infinity;move/sysop/infinity)"
    )
    assert "restrictions found" not in messages["Q13"]
    sizes = collect_rows(
        finished.outputs.published(), "legacy_items", "blacklist_entries"
    )
    assert sizes == {(4, 2): 1}


def test_strict_run_fails_on_malformed_blacklist(spark, tmp_path):
    # Synthetic truncated JSON document.
    site = Site(blacklist_docs=[(8, '["Q77", "Q4')]).item(77, 900)
    with pytest.raises(InvalidInput, match="blacklist document 8"):
        create_run(spark, site, tmp_path, Policy(strict=True)).execute()
    assert not (tmp_path / "out").exists()


def test_run_resumes_from_stored_decisions_after_crash_before_commit(
    spark, tmp_path, empty_dir
):
    run = create_run(spark, policy_cases(), tmp_path)
    run.decide()
    with pytest.raises(RunConflict, match="lifts must be stored before"):
        run.apply(ADD)
    run.apply(LIFT)

    with crash_before_append("state"):
        run.execute()
    assert collect_log_events(run) == expected_events((), LIFTED)
    assert run.outputs.summaries.read().isEmpty()
    with pytest.raises(RunConflict, match="must be finished first"):
        replace(run, run_time=NEXT_RUN_TIME).execute()

    replace(run, inputs=RunInputs.from_tables(Tables(spark, empty_dir))).execute()
    assert collect_log_events(run) == expected_events(ADDED, LIFTED)
    assert collect_rows(run.outputs.published(), "added", "lifted") == {(2, 4): 1}


def test_protections_from_initial_run_are_managed_and_later_lifted(spark, tmp_path):
    first_run = create_run(spark, Site().item(1, 600), tmp_path)
    first_run.execute()
    next_inputs = first_run.inputs.carried_over(first_run.outputs.state)
    assert collect_as_dict(classify_inputs(next_inputs), "qid", "state") == {
        "Q1": "managed"
    }

    second_run = Run(
        replace(next_inputs, usage=next_inputs.usage.filter("false")),
        first_run.outputs,
        NEXT_RUN_TIME,
    )
    assert collect_rows(second_run.execute(), "direction", "outcome") == {
        ("lift", "successful"): 1
    }
    assert read_tsv_lines(second_run, "to_add") == ["qid\tusage_count"]
    changes = collect_as_dict(second_run.outputs.changes.read(), "run_ts", "direction")
    assert changes == {first_run.run_ts: "add", second_run.run_ts: "lift"}
    log_ids = collect_as_dict(
        second_run.outputs.state.log_events(), "log_action", "log_id"
    )
    assert log_ids["protect"] < log_ids["unprotect"]
    version_without_adds = second_run.outputs.state.versions()[-1]
    (version_path,) = Path(second_run.outputs.folder, "state", "restrictions").glob(
        "4-*"
    )
    assert spark.read.parquet(str(version_path)).isEmpty()
    assert second_run.outputs.state.restrictions(version_without_adds).isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_restart_logs_each_change_once_with_lifts_before_adds(spark, messy, messy_dir):
    reference = ReferenceSite(messy)
    decisions = reference.decide(max(row[0] for row in messy.usage_snapshots))
    actions = {"add": "protect", "lift": "unprotect"}
    expected = [
        (qid, reference.pages[qid][0], actions[direction], "policy_bot", 20260703220000)
        for qid, (direction, _, outcome) in decisions.items()
        if outcome == "successful"
    ]
    events = sorted(
        queries.reconcile_restart(spark, messy_dir).collect(), key=lambda e: e.log_id
    )
    assert Counter(event[:5] for event in events) == Counter(expected)
    assert len({event.log_id for event in events}) == len(events)
    assert events[0].log_id > max(row[0] for row in messy.audit_log)
    logged_actions = [event.log_action for event in events]
    assert logged_actions == sorted(logged_actions, reverse=True)
    assert set(logged_actions) == set(actions.values())


def test_summary_is_published_only_for_non_dry_runs_with_changes(
    spark, messy, messy_dir
):
    reference = ReferenceSite(messy)
    latest_date = max(row[0] for row in messy.usage_snapshots)
    expected = []
    for run_no, dry_run in enumerate([True, False, False], 1):
        decisions = reference.decide(latest_date)
        candidates = Counter(direction for direction, *_ in decisions.values())
        success_outcomes = {"successful", "savefailed"} if dry_run else {"successful"}
        successes = Counter(
            direction
            for direction, _, outcome in decisions.values()
            if outcome in success_outcomes
        )
        counts = (
            len(reference.owners()),
            candidates["add"],
            candidates["lift"],
            successes["add"],
            successes["lift"],
        )
        expected.append((run_no, dry_run, *counts, not dry_run and bool(successes)))
        if not dry_run:
            reference.apply(decisions)
    assert (
        sorted(collect_rows(queries.publish_summary(spark, messy_dir)).elements())
        == expected
    )
    assert [row[-1] for row in expected] == [False, True, False]
