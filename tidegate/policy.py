"""Policy settings that determine which items gain or lose protection."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

ADD = "add"
LIFT = "lift"

# A run processes lifts before adds.
DIRECTIONS = (LIFT, ADD)

# As-of time for the built-in queries. Jobs supply their own run time.
DEFAULT_RUN_TIME = datetime(2026, 7, 3, 22, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Restriction:
    """A page restriction: the restricted action, the required user level and the expiry."""

    kind: str = "edit"
    level: str = "autoconfirmed"
    expiry: str = "infinity"


@dataclass(frozen=True)
class Policy:
    """The job's thresholds, safeguards and account settings. ``None`` disables a safeguard.

    Attributes:
        add_threshold: Minimum usage at which an item qualifies for protection.
        lift_threshold: Usage below which protection is lifted. Items between the two thresholds
            are left unchanged, which stops borderline items from flapping every week.
        add_limit: Maximum number of add candidates. If exceeded, all adds are held for review.
        lift_limit: Maximum number of lift candidates. If exceeded, all lifts are held for review.
        hard_limit: Maximum attempts per direction, for trial runs. At least one is always made.
        min_subscribers: Minimum number of sites that must use an item before it is protected.
        subscriber_cap: Value at which subscriber counts are capped.
        dry_run: Compute decisions and the report without applying or publishing anything.
        strict: Reject a usage list with null or duplicate keys, null counts or malformed lines,
            and a blacklist with an unparseable document.
        account: Account name under which the job logs its changes.
        also_trusted: Additional accounts whose protections the job may lift.
        target: Restriction that the job sets and lifts.
        add_reason: Comment recorded with every add.
        lift_reason: Comment recorded with every lift.
    """

    add_threshold: int = 500
    lift_threshold: int = 300
    add_limit: int | None = 1000
    lift_limit: int | None = 100
    hard_limit: int | None = None
    min_subscribers: int | None = None
    subscriber_cap: int = 500
    dry_run: bool = False
    strict: bool = False
    account: str = "policy_bot"
    also_trusted: tuple[str, ...] = ()
    target: Restriction = Restriction()
    add_reason: str = (
        "Many pages depend on this item, so edits are limited to established accounts"
    )
    lift_reason: str = (
        "Few pages still depend on this item, so anyone may edit it again"
    )

    def __post_init__(self) -> None:
        if self.lift_threshold > self.add_threshold:
            raise ValueError("lift_threshold must not be above add_threshold")
        for name in (
            "add_limit",
            "lift_limit",
            "hard_limit",
            "min_subscribers",
            "subscriber_cap",
        ):
            if (getattr(self, name) or 0) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def trusted_accounts(self) -> tuple[str, ...]:
        """The accounts whose protections are treated as owned by the job."""
        return (self.account, *self.also_trusted)

    def size_limit(self, direction: str) -> int | None:
        """Return the maximum batch size allowed for ``direction``."""
        return self.add_limit if direction == ADD else self.lift_limit

    def ungated(self) -> Policy:
        """Return a copy of this policy without size limits, for releasing an approved batch."""
        return replace(self, add_limit=None, lift_limit=None)


DEFAULT_POLICY = Policy()
UNGATED = DEFAULT_POLICY.ungated()
