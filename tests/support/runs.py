"""Helpers for creating runs and injecting failures."""

from contextlib import contextmanager

import pytest

from tidegate.plans.inputs import RunInputs
from tidegate.plans.run import Run
from tidegate.policy import DEFAULT_RUN_TIME, DEFAULT_POLICY
from tidegate.sinks.ledger import Lease
from tidegate.sinks.outputs import OutputStore
from tidegate.sources.tables import Tables


def create_run(spark, site, base_dir, policy=DEFAULT_POLICY, **store_options):
    inputs = RunInputs.from_tables(Tables(spark, site.write(base_dir / "tables")))
    return Run(
        inputs,
        OutputStore(spark, str(base_dir / "out"), **store_options),
        DEFAULT_RUN_TIME,
        policy,
    )


@contextmanager
def before_append(kind, action):
    """Call ``action`` once, after the tables are written but before a ``kind`` ledger entry is appended."""
    original_append = Lease.append
    pending_actions = [action]

    def patched_append(lease, entry_kind, **content):
        if entry_kind == kind and pending_actions:
            pending_actions.pop()()
        original_append(lease, entry_kind, **content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Lease, "append", patched_append)
        yield
    assert not pending_actions


@contextmanager
def crash_before_append(kind):
    def simulate_crash():
        raise OSError("lost")

    with before_append(kind, simulate_crash), pytest.raises(Exception, match="lost"):
        yield
