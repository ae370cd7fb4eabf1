"""Test data builders for a site's input tables."""

import json
from dataclasses import dataclass, field, fields
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.spark import create_arrow_table
from tidegate import schemas

BOT = "policy_bot"
SEMI_PROTECTION = ("edit", "autoconfirmed", "infinity")
MOVE_PROTECTION = ("move", "sysop", "infinity")
LIST_DATE = date(2026, 6, 24)
EPOCH = datetime(2026, 1, 1, tzinfo=timezone.utc)


def write_rows(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def make_log_row(log_id, action, event_time, actor_id, qid, page_id=None, comment=None):
    timestamp = f"{event_time:%Y%m%d%H%M%S}".encode()
    return (
        log_id,
        "protect",
        action,
        timestamp,
        actor_id,
        0,
        qid.encode(),
        page_id,
        comment,
    )


def subscriber_payload(qid, sites):
    entries = [{"site": site} for site in sites]
    return json.dumps({"query": {"subscribers": {qid: {"subscribers": entries}}}})


def statistics_payload(total):
    return json.dumps({"query": {"statistics": {"pages": 1, "articles": total}}})


@dataclass
class Site:
    """In-memory input tables, each stored as a list of tuples in schema column order."""

    audit_log: list = field(default_factory=list)
    page_restrictions: list = field(default_factory=list)
    actors: list = field(default_factory=list)
    item_pages: list = field(default_factory=list)
    usage_snapshots: list = field(default_factory=list)
    usage_lines: list = field(default_factory=list)
    snapshot_manifests: list = field(default_factory=list)
    legacy_protections: list = field(default_factory=list)
    blacklist_docs: list = field(default_factory=list)
    subscriber_responses: list = field(default_factory=list)
    site_stats_responses: list = field(default_factory=list)
    apply_failures: list = field(default_factory=list)
    later_log: list = field(default_factory=list)
    later_restrictions: list = field(default_factory=list)

    def actor(self, name):
        """Return the actor ID for ``name``, creating the actor if needed."""
        encoded_name = None if name is None else name.encode()
        ids_by_name = {actor_name: actor_id for actor_id, actor_name in self.actors}
        if encoded_name not in ids_by_name:
            ids_by_name[encoded_name] = len(self.actors) + 1
            self.actors.append((ids_by_name[encoded_name], encoded_name))
        return ids_by_name[encoded_name]

    def item(
        self, number, usage_count, restrictions=(), events="", legacy="", flags=""
    ):
        """Add item Q<number>, using ``number`` as its page ID.

        ``events`` has the format "<id>:<action>:<account> ...", and timestamps increase with the ID.
        ``legacy`` has the format "<id>:<account> ...". The "hidden" actor has a null name. Unless
        overridden by ``flags``, the item exists, is not a redirect and has two subscribers.
        """
        qid = f"Q{number}"
        if usage_count is not None:
            self.usage_snapshots.append((LIST_DATE, qid, usage_count))
        self.page_restrictions += [
            (number, *restriction) for restriction in restrictions
        ]
        for log_id, action, name in (event.split(":") for event in events.split()):
            event_time = EPOCH + timedelta(minutes=int(log_id))
            actor_id = self.actor(None if name == "hidden" else name)
            self.audit_log.append(
                make_log_row(int(log_id), action, event_time, actor_id, qid, number)
            )
        for log_id, name in (entry.split(":") for entry in legacy.split()):
            self.legacy_protections.append((qid, int(log_id), name))
        if "missing" not in flags:
            self.item_pages.append((number, qid, "redirect" in flags, None))
        if "blacklisted" in flags:
            self.blacklist_docs.append((number, json.dumps([qid])))
        if "fails" in flags:
            self.apply_failures.append((qid, EPOCH, "refused"))
        if "no_sites" not in flags:
            self.subscriber_responses.append(
                (number, qid, EPOCH, subscriber_payload(qid, "ab"))
            )
        return self

    def write(self, tables_dir):
        for table in fields(self):
            schema = getattr(schemas, table.name.upper())
            write_rows(
                Path(tables_dir) / f"{table.name}.parquet",
                getattr(self, table.name),
                schema,
            )
        return str(tables_dir)


def policy_cases():
    """Build a site with one item per policy rule, including 8 add and 9 lift candidates."""
    site = Site(site_stats_responses=[(1, EPOCH, statistics_payload(32_000))])
    site.item(1, 500)
    site.item(2, 499)
    site.item(3, 900, flags="blacklisted missing")
    site.item(4, 800, flags="no_sites")
    site.item(5, 700, flags="missing")
    site.item(6, 650, flags="redirect")
    site.item(7, 600, [MOVE_PROTECTION])
    site.item(8, 550, [SEMI_PROTECTION])
    site.item(9, 520, flags="fails")
    site.item(10, 500, [SEMI_PROTECTION], "100:protect:policy_bot", flags="blacklisted")
    site.item(11, 499, [SEMI_PROTECTION], "110:protect:policy_bot")
    site.item(12, 300, [SEMI_PROTECTION], "120:protect:policy_bot")
    site.item(13, 299, [SEMI_PROTECTION], "130:protect:policy_bot")
    site.item(14, None, [SEMI_PROTECTION], "140:protect:policy_bot")
    site.item(15, 200, [SEMI_PROTECTION], "150:protect:policy_bot 151:modify:ann")
    site.item(16, 900, [SEMI_PROTECTION], "160:protect:hidden")
    site.item(
        17,
        190,
        [SEMI_PROTECTION],
        "170:protect:ann 171:modify:ben",
        legacy="169:ben 170:ann",
    )
    site.item(
        18, 180, [SEMI_PROTECTION], "180:protect:ann 181:protect:ben", legacy="180:ann"
    )
    site.item(19, 170, [SEMI_PROTECTION, MOVE_PROTECTION], "190:protect:policy_bot")
    site.item(20, 160, [SEMI_PROTECTION], "200:protect:policy_bot", flags="redirect")
    site.item(21, 150, [SEMI_PROTECTION], "210:protect:policy_bot", flags="missing")
    site.item(22, 140, [SEMI_PROTECTION], "220:protect:policy_bot", flags="fails")
    site.item(23, 130, [SEMI_PROTECTION], "230:modify:ann", legacy="229:ann")
    site.item(24, 120, [SEMI_PROTECTION], "240:protect:hidden", legacy="240:ann")
    return site


def read_site(tables_dir):
    tables = (
        pq.read_table(f"{tables_dir}/{table.name}.parquet") for table in fields(Site)
    )
    return Site(
        *([tuple(row.values()) for row in table.to_pylist()] for table in tables)
    )
