"""Pure-Python reference implementation of a run without size limits."""

import json
from copy import deepcopy
from datetime import datetime

from tests.support.site import BOT, SEMI_PROTECTION, make_log_row


class ReferenceSite:
    """In-memory site state that is updated by successive runs."""

    def __init__(self, site):
        self.site = deepcopy(site)
        self.pages = {
            qid: (page_id, is_redirect)
            for page_id, qid, is_redirect, _ in site.item_pages
        }

    def owners(self):
        """Map each protected item to the user who last set or modified its protection."""
        page_ids = {
            page_id
            for page_id, *settings in self.site.page_restrictions
            if tuple(settings) == SEMI_PROTECTION
        }
        events = self._events("protect", "modify")
        return {qid: name for qid, page_id, _, name in events if page_id in page_ids}

    def decide(self, target_date):
        """Map each candidate to (direction, usage, outcome) using the ``target_date`` snapshot."""
        usage = {}
        for snapshot_date, qid, count in self.site.usage_snapshots:
            if snapshot_date == target_date and None not in (qid, count):
                usage[qid] = max(count, usage.get(qid, count))
        owners = self.owners()
        legacy_qids = {qid for qid, *_ in self.site.legacy_protections}
        decisions = {}
        for qid in usage.keys() | owners.keys():
            count, owner = usage.get(qid), owners.get(qid)
            if qid not in owners and count >= 500:
                decisions[qid] = (
                    "add",
                    count,
                    self._outcome(qid, self._against_add(qid)),
                )
            elif (
                owner is not None
                and (owner == BOT or qid in legacy_qids)
                and (count or 0) < 300
            ):
                decisions[qid] = (
                    "lift",
                    count,
                    self._outcome(qid, self._against_lift(qid, owner)),
                )
        return decisions

    def apply(self, decisions):
        """Apply the successful decisions and record them in the audit log."""
        site = self.site
        for qid, (direction, _, outcome) in decisions.items():
            if outcome != "successful":
                continue
            page_id = self.pages[qid][0]
            if direction == "add":
                site.page_restrictions.append((page_id, *SEMI_PROTECTION))
            else:
                site.page_restrictions.remove((page_id, *SEMI_PROTECTION))
            log_id = max((row[0] for row in site.audit_log), default=0) + 1
            action = "protect" if direction == "add" else "unprotect"
            site.audit_log.append(
                make_log_row(
                    log_id, action, datetime.max, site.actor(BOT), qid, page_id
                )
            )

    def _outcome(self, qid, skip_conditions):
        save_failed = any(
            failed_qid == qid for failed_qid, *_ in self.site.apply_failures
        )
        outcomes_by_priority = {
            **skip_conditions,
            "savefailed": save_failed,
            "successful": True,
        }
        return next(
            outcome for outcome, applies in outcomes_by_priority.items() if applies
        )

    def _against_add(self, qid):
        return {
            "blacklisted": any(
                qid in _parse_json_list(text) for _, text in self.site.blacklist_docs
            ),
            "itemnotexists": qid not in self.pages,
            "itemisredirect": qid in self.pages and self.pages[qid][1],
            "itemhassomeprotection": self._restrictions(qid) != [],
        }

    def _against_lift(self, qid, owner):
        protect_events = [
            (i, name) for title, _, i, name in self._events("protect") if title == qid
        ]
        entries = [
            (log_id, name)
            for legacy_qid, log_id, name in self.site.legacy_protections
            if legacy_qid == qid and log_id is not None
        ]
        entries.sort(key=lambda entry: (entry[0], entry[1] is not None, entry[1] or ""))
        verified = (
            entries
            and entries[-1:] == protect_events[-1:]
            and entries[-1][1] is not None
        )
        return {
            "notwhitelisted": owner != BOT and not verified,
            "itemnotexists": qid not in self.pages,
            "itemisnotsemiprotected": self._restrictions(qid) != [SEMI_PROTECTION],
        }

    def _restrictions(self, qid):
        item_page_id = self.pages.get(qid, [None])[0]
        return [
            tuple(settings)
            for page_id, *settings in self.site.page_restrictions
            if page_id == item_page_id
        ]

    def _events(self, *actions):
        """Return (qid, page ID, log ID, username) for matching events by known actors, oldest first."""
        names = {
            i: None if raw is None else raw.decode() for i, raw in self.site.actors
        }
        sorted_log = sorted(self.site.audit_log, key=lambda row: (row[3], row[0]))
        return [
            (title.decode(), page_id, log_id, names[actor_id])
            for log_id, log_type, action, _, actor_id, namespace, title, page_id, _ in sorted_log
            if (log_type, namespace) == ("protect", 0)
            and action in actions
            and actor_id in names
        ]


def _parse_json_list(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return []
    return value if isinstance(value, list) else []
