"""Small test cases with hand-computed results, independent of the SQL statements."""

import json
from datetime import date, datetime, time, timedelta

import pytest

from tests.support.site import (
    EPOCH,
    LIST_DATE,
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    make_log_row,
    subscriber_payload,
)
from tidegate.catalog import discover_queries

DAYS = [date(2026, 1, 7) + timedelta(weeks=week) for week in range(10)]


@pytest.fixture
def rows(spark, tmp_path):
    def run_query(query_name, site, *drop_columns):
        result = discover_queries()[query_name](spark, site.write(tmp_path)).drop(
            *drop_columns
        )
        return sorted(map(tuple, result.collect()))

    return run_query


def log(*events):
    """Build log rows from (qid, action, day, seconds since midnight, actor). IDs start at 1."""
    return [
        make_log_row(
            n,
            action,
            datetime.combine(day, time.min) + timedelta(seconds=seconds),
            actor,
            qid,
        )
        for n, (qid, action, day, seconds, actor) in enumerate(events, start=1)
    ]


def test_held_batch_pushes_next_batch_over_limit(rows):
    # Four adds in nine weeks give a limit of two. In week three, Q4 alone would be within it.
    usage = [(day, "Q0", 900) for day in DAYS] + [(day, "Q4", 500) for day in DAYS[2:]]
    for qid in ("Q1", "Q2", "Q3"):
        usage += [(day, qid, 500 if day <= DAYS[2] else 400) for day in DAYS[1:]]
    assert rows("gated_history_replay", Site(usage_snapshots=usage)) == [
        (DAYS[1], 3, 0, True, False, 1),
        (DAYS[2], 4, 0, True, False, 1),
        (DAYS[3], 1, 0, False, False, 2),
        *((day, 0, 0, False, False, 2) for day in DAYS[4:]),
    ]


def test_protection_spells_break_timestamp_ties_by_log_id(rows):
    actions = ["unprotect", "protect", "modify", "unprotect", "unprotect", "modify"]
    events = [("Q1", action, DAYS[0], 5, actor) for actor, action in enumerate(actions)]
    late_event = ("Q1", "protect", DAYS[0], 1, 9)
    assert rows("protection_spells", Site(audit_log=log(*events, late_event))) == [
        ("Q1", 1, 20260107000001, 20260107000005, 9, 0, 0),
        ("Q1", 2, 20260107000005, 20260107000005, 1, 3, 1),
        ("Q1", 3, 20260107000005, None, 5, None, 0),
    ]


def test_midnight_event_is_excluded_from_same_day_coverage(rows):
    site = Site(
        usage_snapshots=[(day, f"Q{n}", 500 + n) for day in DAYS[:2] for n in (1, 2)]
    )
    site.usage_snapshots.append((DAYS[2], "Q1", 499))
    site.audit_log = log(
        ("Q1", "protect", DAYS[0], 0, 1),
        ("Q2", "protect", DAYS[0], -1, 1),
        ("Q2", "unprotect", DAYS[0], 0, 1),
    )
    assert rows("coverage_over_time", site) == [
        (DAYS[0], 2, 1, 0.5, 501),
        (DAYS[1], 2, 1, 0.5, 502),
        (DAYS[2], 0, 0, None, 0),
    ]


def test_median_delay_is_interpolated_for_even_count(rows):
    site = Site(
        usage_snapshots=[(day, f"Q{n}", 500) for day in DAYS[1:3] for n in range(5)]
    )
    site.usage_snapshots.append((DAYS[0], "Q0", 499))
    delays = [(0, 0), (1, 10), (1, 11), (2, 15), (3, 1000), (4, -1)]
    site.audit_log = log(
        *((f"Q{n}", "protect", DAYS[1], delay, 1) for n, delay in delays)
    )
    expected = [(DAYS[1], 5, 4, 12.5, 1000), (DAYS[2], 0, 0, None, None)]
    assert rows("protection_delay", site) == expected


def test_snapshot_at_exactly_80_percent_of_previous_size_is_not_flagged(rows):
    sizes = {DAYS[0]: 10, DAYS[1]: 8, DAYS[3]: 6}
    site = Site(snapshot_manifests=[(DAYS[1], EPOCH), (DAYS[2], EPOCH)])
    site.usage_snapshots = [
        (day, f"Q{n}", 491 + n) for day in sizes for n in range(sizes[day])
    ]
    site.usage_snapshots += [(DAYS[3], None, 5), (DAYS[3], "Q0", 5)]
    assert rows("snapshot_health", site) == [
        (DAYS[0], False, 10, 10, 0, False),
        (DAYS[1], True, 8, 8, 1, False),
        (DAYS[2], True, 0, 0, 0, True),
        (DAYS[3], False, 8, 6, 0, True),
    ]


def test_subscriber_count_uses_latest_valid_response_and_is_capped_at_500(rows):
    counts = [("Q1", 499), ("Q2", 500), ("Q3", 501), ("Q4", 7), ("Q4", 0)]
    payloads = [
        (qid, subscriber_payload(qid, ["site"] * count)) for qid, count in counts
    ]
    payloads += [("Q1", None), ("Q5", "{")]
    site = Site(
        subscriber_responses=[
            (n, qid, EPOCH, text) for n, (qid, text) in enumerate(payloads)
        ]
    )
    expected = [
        ("Q1", 0, 499),
        ("Q2", 1, 500),
        ("Q3", 2, 500),
        ("Q4", 4, 0),
        ("Q5", None, 0),
    ]
    assert rows("subscriber_counts", site) == expected


def test_item_state_before_and_after_change(rows):
    site = (
        Site()
        .item(1, 0)
        .item(2, 0, [SEMI_PROTECTION], flags="redirect")
        .item(3, 0, [MOVE_PROTECTION, SEMI_PROTECTION])
    )
    site.item(4, 0, [("edit", "sysop", None)]).item(
        5, 0, [SEMI_PROTECTION], flags="missing"
    )
    semi = "edit/autoconfirmed/infinity"
    move = "move/sysop/infinity"
    assert rows("lookup_item_state", site) == [
        ("Q1", False, "", True, False, semi, ""),
        ("Q2", True, semi, False, True, semi, ""),
        ("Q3", False, f"{semi};{move}", False, False, f"{semi};{move}", move),
        ("Q4", False, "edit/sysop/", False, False, semi, ""),
    ]


def test_mistyped_ids_match_items_after_normalization(rows):
    site = Site().item(1, 600).item(2, None)
    site.usage_snapshots += [(LIST_DATE, qid, 1) for qid in ("q2", "q2", "q3", "Q 2")]
    site.usage_snapshots.append((DAYS[0], "q1", 1))
    site.blacklist_docs = [(1, json.dumps(["Ｑ１", "Q2"]))]
    site.legacy_protections = [(" Q1 ", 1, "ann")]
    expected = [("blacklist", "Ｑ１", "Q1", 1), ("legacy", " Q1 ", "Q1", 1)]
    assert rows("mistyped_ids", site) == [*expected, ("usage", "q2", "Q2", 2)]


def test_stuck_changes_include_only_otherwise_eligible_changes(rows):
    site = Site().item(1, 600, flags="fails").item(2, 600, flags="fails blacklisted")
    site.item(3, 400, flags="fails").item(
        4, None, [SEMI_PROTECTION], "40:protect:policy_bot", flags="fails"
    )
    site.apply_failures += [("Q1", EPOCH + timedelta(1), "locked")] * 2
    actual = rows("stuck_changes", site, "first_refused_at", "last_refused_at")
    assert actual == [
        ("Q1", "add", 600, 2, "locked"),
        ("Q4", "lift", None, 1, "refused"),
    ]
