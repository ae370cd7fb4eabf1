"""Generate a small random site with every kind of data quality issue the schemas allow.

All names, payloads and malformed text are synthetic test data.
"""

import json
from datetime import datetime, time, timedelta, timezone
from random import Random

from tests.support.site import (
    BOT,
    EPOCH,
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    make_log_row,
    statistics_payload,
    subscriber_payload,
)

MALFORMED_IDS = [
    "",
    " Q1",
    "q2",
    "Ｑ3",
    "Q4\u00a0",
    'Q"5',
    "Q\\6",
    "Q'7.x",
    "\U0001f600",
    "#8",
    "null",
]
USERNAMES = [
    BOT,
    BOT,
    "Policy_bot",
    "policy_bot ",
    None,
    "",
    "ann",
    'b, "b"',
    "c\\d\te",
    "湖\nλ",
]
USAGE_COUNTS = [
    None,
    -1,
    0,
    100,
    299,
    299,
    300,
    300,
    400,
    499,
    499,
    500,
    500,
    500,
    999,
    1000,
    20_000,
]
BIG = 2**33


def generate_messy_site(seed, num_items=150, num_snapshots=30):
    rng, site = Random(seed), Site()
    qids = [f"Q{number}" for number in range(num_items)] + MALFORMED_IDS
    page_ids = {qid: BIG + number for number, qid in enumerate(qids)}
    snapshot_dates = [
        EPOCH.date() + timedelta(weeks=week) for week in range(num_snapshots)
    ]
    site.actors = [
        (i, None if name is None else name.encode()) for i, name in enumerate(USERNAMES)
    ]
    _add_pages(site, rng, page_ids)
    _add_log(site, rng, page_ids)
    _add_usage(site, rng, qids, snapshot_dates)
    _add_payloads(site, rng, qids)
    for qid in rng.choices([None, *qids], k=25):
        failure = (
            qid,
            EPOCH + timedelta(rng.randrange(3)),
            rng.choice([None, "no\nno"]),
        )
        site.apply_failures += [failure] * rng.randint(1, 2)
    _add_next_week(site, rng, page_ids)
    return site


def _add_next_week(site, rng, page_ids):
    restrictions = {row[:2]: row[2:] for row in site.page_restrictions}
    site.later_log = sorted(site.audit_log)[-20:]
    expiries = [SEMI_PROTECTION[2]] * 4 + [None, "20260801000000"]
    for log_id, qid in enumerate(rng.choices(list(page_ids), k=300), start=2 * BIG):
        action = rng.choice(["protect", "protect", "unprotect", "unprotect", "modify"])
        restrictions[page_ids[qid], "edit"] = (SEMI_PROTECTION[1], rng.choice(expiries))
        if action == "unprotect":
            del restrictions[page_ids[qid], "edit"]
        # Generate timestamps near the table snapshot time and the run time.
        event_time = datetime(2026, 7, 3, 21) + timedelta(
            seconds=rng.choice([0, 1, 3600, 9000])
        )
        if page_ids[qid] % 4:
            actor_id = rng.choice([0, 0, 0, 4, 6, 99])
            page_id = rng.choice([page_ids[qid], None])
            site.later_log.append(
                make_log_row(log_id, action, event_time, actor_id, qid, page_id)
            )
    site.later_restrictions = [
        (*key, *settings) for key, settings in restrictions.items()
    ]


def _add_pages(site, rng, page_ids):
    edit_restrictions = [SEMI_PROTECTION] * 8 + [
        ("edit", "sysop", "infinity"),
        *(
            ("edit", "autoconfirmed", expiry)
            for expiry in (None, "Infinity", "infinity ", "2026")
        ),
        *(("edit", "sysop", expiry) for expiry in ("20260703220000", "20261001220000")),
        ("edit", "sysop", "20261001220001"),
    ]
    redirects = rng.sample(sorted(page_ids), 30)
    for qid, page_id in page_ids.items():
        if rng.random() < 0.92:
            target = rng.choice([None, "gone", *redirects, *list(page_ids)[:8]])
            site.item_pages.append((page_id, qid, qid in redirects, target))
        if rng.random() < 0.65:
            site.page_restrictions.append((page_id, *rng.choice(edit_restrictions)))
        if rng.random() < 0.12:
            other_restriction = rng.choice(
                [MOVE_PROTECTION, ("create", "sysop", "20260801000000")]
            )
            site.page_restrictions.append((page_id, *other_restriction))


def _add_log(site, rng, page_ids):
    for log_id in rng.sample(range(BIG, BIG + 5000), 1500):
        qid = "Q0" if rng.random() < 1 / 3 else rng.choice(list(page_ids))
        page_id = rng.choice(
            [*[page_ids[qid]] * 12, None, 0, rng.choice(list(page_ids.values()))]
        )
        # A small set of offsets produces ties, midnight timestamps, and gaps of exactly 30 minutes and one week.
        seconds = rng.choice([0, 0, 1, 1800, 3601, 86_399])
        event_time = EPOCH + timedelta(days=rng.randrange(-14, 230), seconds=seconds)
        action = rng.choice(
            ["protect"] * 3 + ["unprotect"] * 2 + ["modify", "move_prot"]
        )
        actor_id = rng.choice([0] * 5 + list(range(len(USERNAMES) + 1)))
        row = list(
            make_log_row(
                log_id,
                action,
                event_time,
                actor_id,
                qid,
                page_id,
                rng.choice(USERNAMES),
            )
        )
        if rng.random() < 0.1:
            row[1] = "review"
        if rng.random() < 0.1:
            row[5], row[6] = 1, rng.choice([row[6], "湖".encode()[:2]])
        site.audit_log.append(tuple(row))
        if action == "protect" and rng.random() < 0.3:
            entry = [qid, log_id, USERNAMES[actor_id % len(USERNAMES)]]
            if rng.random() < 0.2:
                entry[rng.randrange(3)] = None
            site.legacy_protections += [tuple(entry)] * rng.randint(1, 2)
    site.legacy_protections += [(None, None, None), ("Q1", 7, "ann"), ("q9", 8, "ann")]


def _add_usage(site, rng, qids, snapshot_dates):
    for index, day in enumerate(snapshot_dates):
        sampled_qids = rng.choices(
            [None, *qids], k=len(qids) // (4 if index == 4 else 1)
        )
        counts = [None] if index == 7 else USAGE_COUNTS
        site.usage_snapshots += [(day, qid, rng.choice(counts)) for qid in sampled_qids]
    unloaded_date = snapshot_dates[2] + timedelta(1)
    for hour, day in enumerate(
        [
            snapshot_dates[0],
            snapshot_dates[0],
            unloaded_date,
            snapshot_dates[2],
            snapshot_dates[1],
            snapshot_dates[-1],
        ]
    ):
        site.snapshot_manifests.append(
            (day, datetime.combine(snapshot_dates[0], time(hour), timezone.utc))
        )
    malformed_lines = [
        "",
        " ",
        "\t",
        "Q1\t",
        "\t5",
        "Q1\t5\tx",
        "Q1\t-5",
        "Q1\t5 ",
        "Q1\t５",
    ]
    malformed_lines.append(f"Q1\t{10**18}")
    next_week = snapshot_dates[-1] + timedelta(7)
    files = {"a.tsv.gz": snapshot_dates[3], "b c+d.tsv.gz": next_week, "e": next_week}
    for (name, day), header in zip(files.items(), ["id\tpages", "", "Q1\t900"]):
        valid_lines = [
            f"{qid}\t{rng.choice(USAGE_COUNTS[2:])}" for qid in rng.choices(qids, k=90)
        ]
        lines = [
            header,
            *rng.sample(
                valid_lines + malformed_lines, len(valid_lines + malformed_lines)
            ),
        ]
        site.usage_lines += [
            (name, line_number, day, line) for line_number, line in enumerate(lines, 1)
        ]
    rng.shuffle(site.usage_lines)


def _add_payloads(site, rng, qids):
    malformed = [
        None,
        "",
        "<html>Q1</html>",
        '{"error": "busy"}',
        '["Q1", "Q',
        '["Q1"] and more',
    ]
    documents = [
        json.dumps([*rng.sample(qids, 6), None, 5, ["Q9"]], indent=1) for _ in range(3)
    ]
    site.blacklist_docs = list(
        enumerate([*documents, "[]", '["q11", "Ｑ12 "]', *malformed])
    )
    for response_id, qid in enumerate(rng.choices(qids, k=300)):
        sites = rng.choices(
            ["a", "b", "B", "", None, 7], k=rng.choice([0, 1, 2, 3, 9, 510])
        )
        invalid_payloads = [
            subscriber_payload("other", sites),
            '{"query":{"subscribers":[]}}',
            *malformed,
        ]
        payload = rng.choice([subscriber_payload(qid, sites)] * 20 + invalid_payloads)
        response = (response_id, qid, EPOCH + timedelta(rng.randrange(3)), payload)
        site.subscriber_responses += [response] * rng.randint(1, 2)
    totals = [3200, "6400", 0, 1.5, "12x", 2**63, 160_000]
    for fetch_id, payload in enumerate([*map(statistics_payload, totals), *malformed]):
        end_of_day = EPOCH + timedelta(weeks=2 * fetch_id + 1, seconds=86_399)
        site.site_stats_responses.append((fetch_id, end_of_day, payload))
