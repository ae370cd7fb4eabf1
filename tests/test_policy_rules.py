"""Tests for the policy rules, using one hand-written item per rule."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support.site import make_log_row, policy_cases
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate.operators.checks import check_items
from tidegate.operators.summary import (
    cooldown_pages,
    decision_log,
    format_percent,
    with_cooldown_list,
)
from tidegate.plans.inputs import RunInputs
from tidegate.plans.queries import recheck_held_batch
from tidegate.plans.reconcile import (
    check_all_candidates,
    build_check_inputs,
    recheck,
    reconcile,
)
from tidegate.policy import DEFAULT_RUN_TIME, UNGATED, Policy, Restriction
from tidegate.sources.tables import Tables

UNGATED_POLICY = replace(UNGATED, min_subscribers=2)

EXPECTED_ADD_OUTCOMES = {
    "Q3": "blacklisted",
    "Q4": "belowsubscribedprojects",
    "Q5": "itemnotexists",
    "Q6": "itemisredirect",
    "Q7": "itemhassomeprotection",
    "Q8": "itemhassomeprotection",
    "Q9": "savefailed",
    "Q1": "successful",
}
EXPECTED_LIFT_OUTCOMES = {
    "Q13": "successful",
    "Q17": "successful",
    "Q18": "notwhitelisted",
    "Q19": "itemisnotsemiprotected",
    "Q20": "successful",
    "Q21": "itemnotexists",
    "Q22": "savefailed",
    "Q23": "notwhitelisted",
    "Q14": "successful",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    tables_dir = policy_cases().write(tmp_path_factory.mktemp("cases"))
    return RunInputs.from_tables(Tables(spark, tables_dir))


@pytest.fixture(scope="module")
def found(inputs):
    return reconcile(inputs, UNGATED_POLICY)


def collect_outcomes(inputs, **overrides):
    return collect_as_dict(
        reconcile(inputs, replace(UNGATED_POLICY, **overrides)).decisions,
        "qid",
        "outcome",
    )


def test_decisions_record_position_and_first_failed_check(found):
    expected = {
        (direction, position, qid, outcome)
        for direction, outcomes in (
            ("add", EXPECTED_ADD_OUTCOMES),
            ("lift", EXPECTED_LIFT_OUTCOMES),
        )
        for position, (qid, outcome) in enumerate(outcomes.items(), 1)
    }
    assert (
        set(collect_rows(found.decisions, "direction", "position", "qid", "outcome"))
        == expected
    )


def test_classifies_non_candidate_items(found):
    non_candidates_df = found.classified.filter(~F.col("action").isin("add", "lift"))
    assert set(collect_rows(non_candidates_df, "qid", "state", "action")) == {
        ("Q2", "unprotected", "none"),
        ("Q10", "managed", "none"),
        ("Q11", "managed", "cooldown"),
        ("Q12", "managed", "cooldown"),
        ("Q15", "other", "none"),
        ("Q16", "other", "already_set"),
        ("Q24", "managed", "none"),
    }


def test_entire_batch_is_held_only_when_over_limit(inputs, caplog):
    assert (
        collect_outcomes(inputs, add_limit=7, lift_limit=9)
        == dict.fromkeys(EXPECTED_ADD_OUTCOMES, "held") | EXPECTED_LIFT_OUTCOMES
    )
    assert "add batch: its 8 candidates exceed the limit of 7" in caplog.text
    assert "lift batch" not in caplog.text
    assert collect_outcomes(
        inputs, add_limit=8, lift_limit=8
    ) == EXPECTED_ADD_OUTCOMES | dict.fromkeys(EXPECTED_LIFT_OUTCOMES, "held")


def test_hard_limit_counts_attempts_and_allows_at_least_one(inputs):
    assert collect_outcomes(inputs, hard_limit=2).keys() == {"Q13", "Q17", "Q3", "Q4"}
    assert collect_outcomes(inputs, hard_limit=0).keys() == {"Q13", "Q3"}


def test_dry_run_has_no_write_failures(inputs):
    expected = (
        EXPECTED_ADD_OUTCOMES
        | EXPECTED_LIFT_OUTCOMES
        | {"Q9": "successful", "Q22": "successful"}
    )
    assert collect_outcomes(inputs, dry_run=True) == expected


def test_usage_is_rechecked_for_non_candidates(spark, inputs):
    items_df = create_df(
        spark,
        [
            ("add", "Q2", 499, None),
            ("add", "Q1", None, None),
            ("lift", "Q10", 500, "policy_bot"),
        ],
        "direction string, qid string, usage_count long, username string",
    )
    items_df = items_df.withColumn("verified", F.lit(False))
    outcomes = collect_as_dict(
        check_items(items_df, build_check_inputs(inputs)), "qid", "outcome"
    )
    assert outcomes == {"Q2": "belowlimit", "Q1": "belowlimit", "Q10": "overlimit"}


def test_held_lift_is_rejected_after_manual_protection_change(spark, found, tmp_path):
    site = policy_cases()
    site.audit_log.append(
        make_log_row(999, "modify", DEFAULT_RUN_TIME, site.actor("ann"), "Q13", 13)
    )
    current_inputs = RunInputs.from_tables(Tables(spark, site.write(tmp_path)))
    outcomes = collect_as_dict(
        recheck(found.decisions, current_inputs, UNGATED_POLICY).decisions,
        "qid",
        "outcome",
    )
    assert outcomes == EXPECTED_ADD_OUTCOMES | EXPECTED_LIFT_OUTCOMES | {
        "Q13": "notwhitelisted"
    }


def test_recheck_is_empty_without_previous_snapshot(spark, tmp_path):
    assert recheck_held_batch(spark, policy_cases().write(tmp_path)).isEmpty()


def test_thresholds_and_trusted_accounts_are_configurable(inputs):
    policy = Policy(add_threshold=800, lift_threshold=201, also_trusted=("ann",))
    outcomes = collect_as_dict(check_all_candidates(inputs, policy), "qid", "outcome")
    assert outcomes.keys() == {"Q3", "Q4", "Q15"} | EXPECTED_LIFT_OUTCOMES.keys() - {
        "Q13"
    }
    assert outcomes["Q15"] == outcomes["Q23"] == "successful"


def test_target_restriction_is_configurable(inputs):
    checked_df = check_all_candidates(
        inputs, Policy(target=Restriction("move", "sysop"))
    )
    lift_outcomes = collect_as_dict(
        checked_df.filter("direction = 'lift'"), "qid", "outcome"
    )
    assert lift_outcomes == {"Q19": "itemisnotsemiprotected"}


def test_min_subscribers_requires_subscriber_responses(inputs):
    with pytest.raises(ValueError, match="subscriber responses"):
        check_all_candidates(replace(inputs, subscriber_responses=None), UNGATED_POLICY)


@pytest.mark.parametrize("settings", [{"lift_threshold": 501}, {"add_limit": -1}])
def test_invalid_policy_is_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Policy(**settings)


def test_summary_counts_held_candidates_but_omits_their_outcomes(inputs):
    summary = (
        reconcile(inputs, replace(UNGATED_POLICY, add_limit=7))
        .summary(DEFAULT_RUN_TIME)
        .first()
    )
    assert (summary.n_to_add, summary.added, summary.add_stats) == (8, 0, "")
    assert (summary.n_to_lift, summary.lifted) == (9, 4)
    assert summary.lift_stats == (
        "notwhitelisted=2,itemnotexists=1,itemisnotsemiprotected=1,savefailed=1,successful=4"
    )
    assert summary.cooldown_list == "{{Q|Q11}}, {{Q|Q12}}"
    assert (summary.qualifying_items, summary.qualifying_percent) == (10, 0.03125)
    assert summary.run_time == "2026-07-03, 22:00:00"


def test_cooldown_pages_are_concatenated_in_order(found):
    pages_df = cooldown_pages(found.classified, page_size=1)
    summary = with_cooldown_list(found.figures(DEFAULT_RUN_TIME), pages_df).first()
    assert summary.cooldown_list == "{{Q|Q11}}, {{Q|Q12}}"
    assert collect_as_dict(pages_df, "page_no", "cooldown_list") == {
        1: "{{Q|Q11}}",
        2: "{{Q|Q12}}",
    }


def test_decision_log_lists_attempts_in_order_then_held_candidates(inputs):
    lines = decision_log(
        reconcile(inputs, replace(UNGATED_POLICY, lift_limit=0)).decisions
    ).collect()
    assert [(line.line_no, line.qid) for line in lines[:8]] == list(
        enumerate(EXPECTED_ADD_OUTCOMES, 1)
    )
    assert [line.severity for line in lines[5:8]] == ["WARNING", "ERROR", "INFO"]
    assert {(line.line_no, line.severity) for line in lines[8:]} == {(None, "WARNING")}
    assert all("over its size limit" in line.message for line in lines[8:])


def test_percentages_round_half_to_even(spark):
    cases = {
        (1, 3200): "0.0312",
        (3, 3200): "0.0938",
        (1, 2_000_000): "0.0000",
        (5, 0): None,
    }
    cases |= {(3, 2_000_000): "0.0002", (20_000, 1): "2000000.0000"}
    ratios_df = create_df(spark, cases, "part long, total long")
    percent_col = format_percent(F.col("part"), F.col("total"))
    assert collect_as_dict(ratios_df, F.struct("part", "total"), percent_col) == cases
