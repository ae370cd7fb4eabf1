"""Property-based tests for run invariants on generated sites."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.plain_run import ReferenceSite
from tests.support.site import LIST_DATE, MOVE_PROTECTION, SEMI_PROTECTION, Site
from tests.support.spark import collect_as_dict
from tidegate.operators.changes import build_change_commands
from tidegate.plans.inputs import RunInputs
from tidegate.plans.reconcile import check_all_candidates, reconcile
from tidegate.policy import UNGATED
from tidegate.sinks.ledger import Ledger
from tidegate.sinks.state import LogAuthor, StateStore
from tidegate.sources.tables import Tables
from tidegate.storage import materialize

RUN_TS = 20260703220000

accounts = st.sampled_from(["policy_bot", "ann", "hidden"])
actions = st.sampled_from(["protect", "modify", "unprotect"])
items = st.tuples(
    st.sampled_from([500, None, 0, 299, 300, 499, 501]),
    st.sampled_from(
        [
            [],
            [SEMI_PROTECTION],
            [SEMI_PROTECTION],
            [MOVE_PROTECTION],
            [SEMI_PROTECTION, MOVE_PROTECTION],
        ]
    ),
    st.lists(st.tuples(actions, accounts), max_size=3),
    st.lists(st.tuples(st.integers(0, 2), accounts), max_size=2),
    st.sampled_from(["", "", "missing", "redirect", "blacklisted", "fails"]),
)


def build_site(drawn):
    site = Site()
    for item_id, (usage, restrictions, events, legacy_entries, flags) in enumerate(
        drawn
    ):
        log_specs = [
            f"{3 * item_id + offset}:{action}:{username}"
            for offset, (action, username) in enumerate(events)
        ]
        legacy_specs = [
            f"{3 * item_id + offset}:{username}" for offset, username in legacy_entries
        ]
        site.item(
            item_id,
            usage,
            restrictions,
            " ".join(log_specs),
            " ".join(legacy_specs),
            flags,
        )
    return site


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(site=st.lists(items, min_size=60, max_size=90).map(build_site))
def test_run_matches_reference_and_is_idempotent(spark, tmp_path_factory, site):
    site_dir = tmp_path_factory.mktemp("site")
    inputs = RunInputs.from_tables(Tables(spark, site.write(site_dir)))
    reconciliation = reconcile(inputs, UNGATED)
    decisions_df = materialize(reconciliation.decisions, "decisions")
    sizes = reconciliation.sizes
    decision_col = F.struct("direction", "usage_count", "outcome")
    first_decisions = collect_as_dict(decisions_df, "qid", decision_col)
    assert first_decisions == ReferenceSite(site).decide(LIST_DATE)
    assert len(first_decisions) == sizes["n_to_add"] + sizes["n_to_lift"]
    assert sizes["n_managed"] + sizes["n_other"] == len(ReferenceSite(site).owners())

    state = StateStore(Ledger(spark, str(site_dir / "state")))
    author = LogAuthor.find(inputs.audit_log, inputs.actors, UNGATED.account)
    with state.ledger.lease() as lease:
        commands_df = build_change_commands(decisions_df, RUN_TS)
        state.commit(lease, "1", inputs.restrictions, commands_df, author, RUN_TS)
    second_decisions = collect_as_dict(
        check_all_candidates(inputs.carried_over(state)), "qid", decision_col
    )
    assert second_decisions == {
        qid: row for qid, row in first_decisions.items() if row.outcome != "successful"
    }
