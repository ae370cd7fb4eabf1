"""Tests for the history, reconciliation and report queries against hand-computed results."""

import json
from collections import Counter
from datetime import date, timedelta
from hashlib import sha256

import pytest

from tests.support.site import (
    BOT,
    EPOCH,
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    make_log_row,
    policy_cases,
    subscriber_payload,
)
from tests.support.spark import collect_rows
from tidegate.catalog import discover_queries
from tidegate.policy import DEFAULT_RUN_TIME

DAYS = [date(2025, 1, 1) + timedelta(weeks=week) for week in range(60)]
SEMI_PROTECTION_TEXT = "/".join(SEMI_PROTECTION)

# Q1 hits both sides of each threshold and is missing for one week. Q2 drops only at the end.
USAGE_SERIES = {
    "Q1": [499, 500, 499, 300, 299, 300, 500, None, 499],
    "Q2": [900, 900, 900, 900, 900, 900, 900, 150, 250],
}


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_rows(query_name, site, *expected_rows, where="true"):
        result = discover_queries()[query_name](spark, site.write(tmp_path)).filter(
            where
        )
        assert collect_rows(result) == Counter(expected_rows)

    return assert_query_rows


def listed(series):
    rows = [
        (day, qid, n)
        for qid in series
        for day, n in zip(DAYS, series[qid])
        if n is not None
    ]
    return Site(usage_snapshots=rows)


def add_later_log_events(site, *events):
    """Append rows to ``site.later_log`` from (ID, item, action, seconds after the run, user)."""
    for log_id, page_id, action, seconds, username in events:
        event_time = DEFAULT_RUN_TIME + timedelta(seconds=seconds)
        actor_id = site.actor(username)
        site.later_log.append(
            make_log_row(log_id, action, event_time, actor_id, f"Q{page_id}", page_id)
        )
    return site


def test_hysteresis_state_at_thresholds_and_after_missing_week(expect):
    site = listed(USAGE_SERIES)
    site.usage_snapshots += [(DAYS[3], "Q1", 299), (DAYS[7], "Q1", None)]
    expect(
        "hysteresis_history",
        site,
        (DAYS[0], "Q1", 499, False, None),
        (DAYS[1], "Q1", 500, True, "add"),
        (DAYS[2], "Q1", 499, True, None),
        (DAYS[3], "Q1", 300, True, None),
        (DAYS[4], "Q1", 299, False, "lift"),
        (DAYS[5], "Q1", 300, False, None),
        (DAYS[6], "Q1", 500, True, "add"),
        (DAYS[7], "Q1", None, False, "lift"),
        (DAYS[8], "Q1", 499, False, None),
        where="qid = 'Q1'",
    )


@pytest.mark.parametrize("lists", [26, 27, 52, 60])
def test_hysteresis_state_persists_across_half_year_boundaries(expect, lists):
    series = {
        "Q1": [500] + [300] * 52 + [299] * 7,
        "Q2": [400] * 25 + [500] + [None] * 26,
    }
    series["Q2"] += [500] * 8
    protected_weeks = {"Q1": range(53), "Q2": [25, *range(52, 60)]}
    transitions = {
        "Q1": {0: "add", 53: "lift"},
        "Q2": {25: "add", 26: "lift", 52: "add"},
    }
    rows = [
        (
            DAYS[week],
            qid,
            series[qid][week],
            week in protected_weeks[qid],
            transitions[qid].get(week),
        )
        for qid in series
        for week in range(lists)
    ]
    expect(
        "hysteresis_history",
        listed({qid: series[qid][:lists] for qid in series}),
        *rows,
    )


def test_classifies_commands_as_confirmed_undone_or_not_applied(expect):
    site = Site()
    for page_id in (1, 2, 3, 4, 5):
        site.item(page_id, 600)
    for page_id in (6, 7):
        site.item(page_id, 100, [SEMI_PROTECTION], f"{page_id}:protect:policy_bot")
    site.later_restrictions = [
        (1, *SEMI_PROTECTION),
        (2, *SEMI_PROTECTION),
        (6, *MOVE_PROTECTION),
        (7, "edit", "sysop", "2020"),
    ]
    add_later_log_events(site, (10, 1, "protect", 0, BOT), (20, 2, "protect", 5, "ann"))
    add_later_log_events(
        site, (31, 3, "protect", 5, BOT), (30, 3, "unprotect", 6, "ann")
    )
    add_later_log_events(site, (40, 4, "protect", 5, BOT), (50, 5, "protect", -1, BOT))
    add_later_log_events(site, (60, 6, "unprotect", 5, BOT), (70, 7, "protect", 5, BOT))
    expect(
        "confirm_changes",
        site,
        ("Q1", "add", 1, SEMI_PROTECTION_TEXT, 10, "confirmed", None),
        ("Q2", "add", 2, SEMI_PROTECTION_TEXT, None, "confirmed", None),
        ("Q3", "add", 3, "", 31, "undone", site.actor("ann")),
        ("Q4", "add", 4, "", 40, "undone", None),
        ("Q5", "add", 5, "", None, "not_applied", None),
        ("Q6", "lift", 6, "move/sysop/infinity", 60, "confirmed", None),
        ("Q7", "lift", 7, "edit/sysop/2020", None, "not_applied", None),
    )


def test_change_feed_reports_cause_of_each_restriction_change(expect):
    expired = ("sysop", "20260710210000")
    active = ("sysop", "20260710210001")
    site = Site(
        page_restrictions=[
            (2, *SEMI_PROTECTION),
            (3, "edit", *expired),
            (4, "edit", *active),
            (5, *SEMI_PROTECTION),
        ],
        later_restrictions=[
            (1, *SEMI_PROTECTION),
            (2, "edit", "autoconfirmed", None),
            (5, *SEMI_PROTECTION),
        ],
    )
    add_later_log_events(
        site, (11, 1, "unprotect", 4, "ann"), (10, 1, "protect", 5, BOT)
    )
    add_later_log_events(
        site, (20, 2, "modify", -3599, None), (40, 4, "unprotect", -3600, "ann")
    )
    add_later_log_events(
        site, (50, 5, "unprotect", 5, "ann"), (51, 5, "protect", 6, "ann")
    )
    expect(
        "restriction_change_feed",
        site,
        (1, "edit", "added", None, None, *SEMI_PROTECTION[1:], 10, "bot"),
        (
            2,
            "edit",
            "altered",
            *SEMI_PROTECTION[1:],
            "autoconfirmed",
            None,
            20,
            "person",
        ),
        (3, "edit", "removed", *expired, None, None, None, "expired"),
        (4, "edit", "removed", *active, None, None, None, "unexplained"),
    )


def test_band_changes(expect):
    expect(
        "usage_band_changes",
        listed(USAGE_SERIES),
        (DAYS[1], "Q1", "middle", "high", 499, 500),
        (DAYS[2], "Q1", "high", "middle", 500, 499),
        (DAYS[4], "Q1", "middle", "low", 300, 299),
        (DAYS[5], "Q1", "low", "middle", 299, 300),
        (DAYS[6], "Q1", "middle", "high", 300, 500),
        (DAYS[7], "Q1", "high", "absent", 500, None),
        (DAYS[8], "Q1", "absent", "middle", None, 499),
        (DAYS[7], "Q2", "high", "low", 900, 150),
    )


def test_returns_top_twenty_movers_per_trend_with_ties_broken_by_id(expect):
    series = {f"Q{n}": [100, 100 + n] for n in range(25)} | {
        "Q100": [0, 24],
        "gone": [900, None],
    }
    rises = [("Q100", 0, 24), *((f"Q{n}", 100, 100 + n) for n in range(24, 5, -1))]
    rows = [(DAYS[1], "rise", rank, *rise) for rank, rise in enumerate(rises, 1)]
    fall = (DAYS[1], "fall", 1, "down", 7, 6)
    expect("top_usage_movers", listed(series | {"down": [7, 6]}), *rows, fall)


def test_backlog_age_per_candidate(expect):
    site = listed(USAGE_SERIES | {"Q3": [600] * 5 + [499] + [500] * 3})
    for page_id in (1, 2, 4):
        site.item(page_id, None, [SEMI_PROTECTION], f"{page_id}:protect:policy_bot")
    backlog = [
        ("Q1", "cooldown", 1),
        ("Q2", "lift", 2),
        ("Q3", "add", 3),
        ("Q4", "lift", 9),
    ]
    expect("backlog_age", site, *((*row, DAYS[9 - row[2]]) for row in backlog))


def test_cooldown_effect_per_lift_threshold(expect):
    rows = [(100, 2, 1, 0, 6, 1), (200, 2, 2, 0, 4, 0), (300, 3, 3, 1, 2, 0)]
    expect(
        "cooldown_effect",
        listed(USAGE_SERIES),
        *rows,
        (400, 3, 3, 1, 1, 0),
        (500, 3, 3, 1, 0, 0),
    )


def test_calibrates_limits_to_three_times_mean_change_count(expect):
    site = listed(USAGE_SERIES | {"Q3": [900] * 7 + [0] * 2})
    changes = {"add": [1, 0, 0, 0, 0, 1, 0, 0], "lift": [0, 0, 0, 1, 0, 0, 3, 0]}
    rows = [
        (day, direction, count, {"add": 1, "lift": 2}[direction], count == 3)
        for direction, counts in changes.items()
        for day, count in zip(DAYS[1:], counts)
    ]
    expect("calibrate_gate_limits", site, *rows)


def test_threshold_sweep_on_policy_cases(expect):
    rows = [(300, 100, 9, 1, 8, 1), (300, 300, 9, 9, 0, 1), (500, 100, 8, 1, 10, 1)]
    rows += [(500, 300, 8, 9, 2, 1), (1000, 100, 0, 1, 11, 0), (1000, 300, 0, 9, 3, 0)]
    predicate = "add_threshold <= 1000 AND lift_threshold IN (100, 300)"
    expect("threshold_sweep", policy_cases(), *rows, where=predicate)


def test_exclusions_per_subscriber_minimum(expect):
    all_excluded = [(minimum, 10, 6620, 8) for minimum in (3, 5, 10, 20, 50)]
    rows = [(0, 0, 0, 0), (1, 1, 800, 1), (2, 1, 800, 1), *all_excluded]
    expect("subscriber_minimum_sweep", policy_cases(), *rows)


def test_detects_mismatches_between_restrictions_and_log(expect):
    site = (
        Site()
        .item(1, 0, [SEMI_PROTECTION], "1:protect:ann", flags="missing")
        .item(2, 0, [MOVE_PROTECTION])
    )
    site.item(3, 0, [SEMI_PROTECTION], "3:protect:ann 4:unprotect:ann").item(
        4, 0, [], "5:modify:ann"
    )
    site.item(5, 0, [SEMI_PROTECTION], "6:protect:ann").item(
        6, 0, [], "7:protect:ann 8:unprotect:ann"
    )
    rows = [
        (1, None, "no_item", 1),
        (2, "Q2", "unlogged", None),
        (4, "Q4", "lapsed", 5),
    ]
    expect(
        "restriction_log_mismatches", site, *rows, (3, "Q3", "logged_unprotected", 4)
    )


def test_blacklist_audit_reports_status_per_id(expect):
    site = Site(blacklist_docs=[(1, json.dumps(["Q1", "Q2", "Q3", "Q3", "Q4", "q4"]))])
    site.item(1, 900, [SEMI_PROTECTION], "1:protect:policy_bot").item(
        2, None, [SEMI_PROTECTION], "2:protect:hidden"
    )
    site.item(3, 500).item(4, 499)
    protected = [
        ("Q1", 1, 900, "protected_by_bot"),
        ("Q2", 1, None, "protected_by_person"),
    ]
    unprotected = [
        ("Q3", 2, 500, "blocking"),
        ("Q4", 1, 499, "idle"),
        ("q4", 1, None, "no_item"),
    ]
    expect("blacklist_audit", site, *protected, *unprotected)


def test_coverage_by_band_with_subtotals(expect):
    site = (
        Site()
        .item(1, 500)
        .item(2, 999, [SEMI_PROTECTION], "2:protect:policy_bot")
        .item(3, 1000)
    )
    expect(
        "usage_band_coverage",
        site.item(4, None, [SEMI_PROTECTION], "4:protect:policy_bot"),
        ("500_999", "unprotected", 1, 500, 0.5),
        ("500_999", "managed", 1, 999, 0.5),
        ("500_999", "all", 2, 1499, 1),
        ("1000_9999", "unprotected", 1, 1000, 1),
        ("1000_9999", "all", 1, 1000, 1),
        ("missing", "managed", 1, 0, 1),
        ("missing", "all", 1, 0, 1),
        ("all", "unprotected", 2, 1500, 0.5),
        ("all", "managed", 2, 999, 0.5),
        ("all", "all", 4, 2499, 1),
    )


def test_exposure_reports_unprotected_items_per_site(expect):
    site = (
        Site()
        .item(9, 700)
        .item(10, 700)
        .item(3, 900, [SEMI_PROTECTION], "3:protect:ann")
        .item(4, 499)
    )
    for page_id, sites in [(3, "aa"), (4, "c")]:
        qid = f"Q{page_id}"
        fetched_at = EPOCH + timedelta(1)
        site.subscriber_responses.append(
            (100 + page_id, qid, fetched_at, subscriber_payload(qid, sites))
        )
    rows = [
        ("a", 3, 3, 2, 2 / 3, "Q10"),
        ("b", 2, 2, 2, 1, "Q10"),
        ("c", 1, 0, 0, None, None),
    ]
    expect("site_exposure", site, *rows)


def test_reports_restrictions_expiring_within_ninety_days(expect):
    def make_restriction(expiry, restriction_type="edit"):
        return restriction_type, "sysop", str(expiry)

    now, cutoff = 20260703220000, 20261001220000
    site = (
        Site()
        .item(1, 500, [make_restriction(now)])
        .item(2, 500, [make_restriction(now), make_restriction(cutoff, "move")])
    )
    site.item(3, 500, [make_restriction(cutoff + 1)]).item(
        4, 499, [make_restriction(now)]
    ).item(5, 500, [make_restriction(now), MOVE_PROTECTION])
    expect(
        "expiring_restrictions",
        site,
        ("Q1", 500, now, True),
        ("Q2", 500, cutoff, False),
    )


def test_aggregates_redirect_usage_by_final_target(expect):
    site = (
        Site()
        .item(1, 300)
        .item(2, 300, [SEMI_PROTECTION], "2:protect:ann")
        .item(3, None)
    )
    for page_id, target, usage in [
        (4, 1, 150),
        (5, 4, 50),
        (6, 2, 200),
        (7, 3, 499),
        (8, 8, 900),
    ]:
        site.item(page_id, usage, flags="missing")
        site.item_pages.append((page_id, f"Q{page_id}", True, f"Q{target}"))
    rows = [
        ("Q1", 2, 300, 200, True),
        ("Q2", 1, 300, 200, False),
        ("Q3", 1, 0, 499, False),
    ]
    expect("usage_through_redirects", site, *rows)


def test_stratified_sample_has_up_to_twenty_rows_per_decision_type(expect):
    site = Site().item(99, 700, flags="redirect")
    for page_id in range(50):
        site.item(page_id, 600)
    sampled_qids = sorted(
        (f"Q{n}" for n in range(50)), key=lambda qid: sha256(qid.encode()).digest()
    )[:20]
    rows = [(qid, "add", "successful", 600, 50, 2.5) for qid in sampled_qids]
    expect("review_sample", site, *rows, ("Q99", "add", "itemisredirect", 700, 1, 1))
