"""Tests for reverting a run."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.runs import crash_before_append, create_run
from tests.support.site import (
    BOT,
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    get_file_mtimes,
    make_log_row,
    policy_cases,
)
from tests.support.spark import collect_as_dict, collect_rows
from tidegate.cli import main
from tidegate.plans import queries
from tidegate.plans.revert import revert
from tidegate.plans.run import RunConflict
from tidegate.policy import DEFAULT_RUN_TIME, Policy

NEXT_RUN_TIME = DEFAULT_RUN_TIME + timedelta(weeks=1)
SEMI_TEXT = "/".join(SEMI_PROTECTION)
MOVE_TEXT = "/".join(MOVE_PROTECTION)

# Item number -> (events, restrictions, flags).
# Event format: "<log id>:<seconds since run start>:<action>:<account>".
CASES = {
    1: ("10:0:protect:bot", [SEMI_PROTECTION], ""),
    2: ("20:5:unprotect:bot", [], ""),
    3: ("30:5:protect:bot 31:5:modify:unknown", [SEMI_PROTECTION], ""),
    4: ("40:5:protect:bot 41:4:modify:ann", [SEMI_PROTECTION], "redirect blacklisted"),
    5: ("50:5:protect:bot 51:6:modify:ann 52:7:unprotect:bot", [], ""),
    6: ("60:5:protect:bot 61:6:modify:bot", [SEMI_PROTECTION], ""),
    7: ("70:5:unprotect:bot", [], "blacklisted"),
    8: ("80:5:unprotect:bot", [], "redirect"),
    9: ("90:5:unprotect:bot", [MOVE_PROTECTION], ""),
    10: ("100:5:protect:bot", [SEMI_PROTECTION, MOVE_PROTECTION], ""),
    11: ("110:5:protect:bot", [SEMI_PROTECTION], "missing"),
    12: ("120:5:protect:bot", [SEMI_PROTECTION], "fails"),
    13: ("130:-1:protect:bot", [SEMI_PROTECTION], ""),
    14: ("140:5:protect:Policy_bot", [SEMI_PROTECTION], ""),
    15: ("150:5:protect:bot 151:6:move_prot:ann", [SEMI_PROTECTION], ""),
}


def build_post_run_site():
    site = Site()
    actor_ids = {"bot": site.actor(BOT), "unknown": 99}
    for item_number, (events, restrictions, flags) in CASES.items():
        site.item(item_number, 400, flags=flags)
        site.later_restrictions += [
            (item_number, *restriction) for restriction in restrictions
        ]
        for log_id, offset_seconds, action, account in (
            event.split(":") for event in events.split()
        ):
            event_time = DEFAULT_RUN_TIME + timedelta(seconds=int(offset_seconds))
            actor_id = actor_ids.get(account) or site.actor(account)
            site.later_log.append(
                make_log_row(
                    int(log_id), action, event_time, actor_id, f"Q{item_number}"
                )
            )
    return site


@pytest.fixture
def today(spark, tmp_path):
    site = build_post_run_site()
    site = replace(
        site, audit_log=site.later_log, page_restrictions=site.later_restrictions
    )
    run = create_run(spark, site, tmp_path)
    return run.inputs, run.outputs


@pytest.mark.usefixtures("as_on_a_cluster")
def test_revert_returns_expected_outcome_for_each_case(spark, tmp_path):
    result_df = queries.revert_run(spark, build_post_run_site().write(tmp_path))
    assert sorted(collect_rows(result_df).elements(), key=lambda row: row[1]) == [
        ("Q1", 10, "lift", "successful", ""),
        ("Q2", 20, "add", "successful", SEMI_TEXT),
        ("Q3", 30, "lift", "superseded", SEMI_TEXT),
        ("Q4", 40, "lift", "successful", ""),
        ("Q5", 52, "add", "successful", SEMI_TEXT),
        ("Q6", 60, "lift", "superseded", SEMI_TEXT),
        ("Q7", 70, "add", "blacklisted", ""),
        ("Q8", 80, "add", "itemisredirect", ""),
        ("Q9", 90, "add", "itemhassomeprotection", MOVE_TEXT),
        ("Q10", 100, "lift", "itemisnotsemiprotected", f"{SEMI_TEXT};{MOVE_TEXT}"),
        ("Q11", 110, "lift", "itemnotexists", ""),
        ("Q12", 120, "lift", "savefailed", SEMI_TEXT),
        ("Q15", 150, "lift", "successful", ""),
    ]


def test_interrupted_revert_completes_once_and_logs_skipped_changes(today, caplog):
    inputs, outputs = today
    with crash_before_append("finished"):
        revert(DEFAULT_RUN_TIME, inputs, outputs, NEXT_RUN_TIME)
    assert outputs.changes.read().isEmpty()
    assert "2 changes are not undone: superseded" in caplog.text

    revert(DEFAULT_RUN_TIME, inputs, outputs, NEXT_RUN_TIME + timedelta(days=1))
    expected = {1: "lift", 2: "add", 4: "lift", 5: "add", 15: "lift"}
    assert (
        collect_as_dict(outputs.changes.read(20260710220000), "page_id", "direction")
        == expected
    )
    events = sorted(outputs.state.log_events().collect())
    assert [event.log_action for event in events] == ["unprotect"] * 3 + ["protect"] * 2
    assert events[0].log_id > 151
    assert {(e.log_timestamp, e.log_comment) for e in events} == {
        (b"20260710220000", "Taking back the run of 2026-07-03 22:00 UTC")
    }
    messages = collect_as_dict(outputs.decision_log.read(), "qid", "message")
    assert "since (undoes log event 30; followed by log event 31)" in messages["Q3"]
    assert messages["Q9"].endswith(f"restrictions found: {MOVE_TEXT})")

    mtimes_before = get_file_mtimes(outputs.folder)
    rerun_df = revert(
        DEFAULT_RUN_TIME, inputs.carried_over(outputs.state), outputs, NEXT_RUN_TIME
    )
    assert rerun_df.count() == len(messages) == 13
    assert get_file_mtimes(outputs.folder) == mtimes_before


def test_dry_run_with_end_time_excludes_later_changes(today):
    end_time = DEFAULT_RUN_TIME + timedelta(seconds=5)
    dry_run_policy = Policy(dry_run=True)
    result_df = revert(
        DEFAULT_RUN_TIME, *today, NEXT_RUN_TIME, dry_run_policy, ended=end_time
    )
    assert collect_rows(result_df.filter("qid = 'Q5'"), "log_id", "superseded_by") == {
        (50, 52): 1
    }
    assert today[1].state.versions() == []
    with pytest.raises(RunConflict, match="only after it has started"):
        revert(NEXT_RUN_TIME, *today, DEFAULT_RUN_TIME)


def test_revert_restores_all_restrictions_except_on_redirects(spark, tmp_path):
    run = create_run(spark, policy_cases(), tmp_path)
    run.execute()
    cli_args = [
        "--tables",
        str(tmp_path / "tables"),
        "--output",
        run.outputs.folder,
        "--carry-state",
    ]
    assert (
        main(["revert", str(run.run_ts), *cli_args, "--run-time", "2026-07-04T08:00"])
        == 0
    )
    before = collect_rows(run.inputs.restrictions)
    after = collect_rows(run.outputs.view().restrictions())
    assert (before - after, after - before) == ({(20, *SEMI_PROTECTION): 1}, {})
