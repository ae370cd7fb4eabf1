"""Tests for the versioned restriction table, which stores each version as a delta."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from tests.support.plain_run import ReferenceSite
from tests.support.site import (
    EPOCH,
    LIST_DATE,
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    get_file_mtimes,
)
from tests.support.spark import create_df, get_executed_plan, collect_rows
from tidegate import schemas
from tidegate.cli import main
from tidegate.operators.changes import build_change_commands
from tidegate.plans import queries
from tidegate.plans.list_runs import SnapshotRuns
from tidegate.sinks.ledger import Ledger, MissingDataError
from tidegate.sinks.state import LogAuthor, StateStore
from tidegate.sources.tables import Tables
from tidegate.storage import materialize

AUTHOR = LogAuthor("policy_bot", 1, 0)


@pytest.fixture
def state(spark, tmp_path):
    return StateStore(Ledger(spark, str(tmp_path / "out")))


def commit(state, adds=(), lifts=(), site=None):
    rows = [
        (direction, f"Q{p}", p)
        for direction, pages in [("add", adds), ("lift", lifts)]
        for p in pages
    ]
    decisions = create_df(
        state.ledger.spark, rows, "direction string, qid string, page_id long"
    )
    commands = build_change_commands(
        decisions.selectExpr("*", "'successful' AS outcome"), 1
    )
    with state.ledger.lease() as lease:
        version_name = f"{len(state.versions()) + 1:03d}"
        state.commit(
            lease, version_name, site, commands.coalesce(1), AUTHOR, 20260703220000
        )


def count_stored_rows(state, version):
    (version_dir,) = Path(state.ledger.folder, "state", "restrictions").glob(
        f"{version}-*"
    )
    return state.ledger.spark.read.parquet(str(version_dir)).count()


def reference_history(versions):
    """Compute each row's validity intervals (SCD Type 2) from a list of per-version row sets."""
    intervals = []
    for version, rows in enumerate(versions):
        for row in rows - (versions[version - 1] if version else set()):
            absent_versions = (
                n for n in range(version, len(versions)) if row not in versions[n]
            )
            intervals.append((*row[:2], version, next(absent_versions, None), *row[2:]))
    return Counter(intervals)


def test_version_stores_only_changed_rows(spark, state):
    columns = (
        "id AS pr_page",
        "'edit' AS pr_type",
        "'sysop' AS pr_level",
        "md5(string(id))",
    )
    initial_df = (
        spark.range(50_000).selectExpr(*columns).toDF(*schemas.PAGE_RESTRICTIONS.names)
    )
    commit(state, adds=[-1, -2], lifts=[7], site=initial_df)
    commit(state)
    site_df = materialize(state.restrictions(2).filter("pr_page <> 8"), "site")
    commit(state, lifts=[9], site=site_df)
    assert [count_stored_rows(state, version) for version in range(4)] == [
        50_000,
        3,
        0,
        2,
    ]
    assert [state.restrictions(n).count() for n in range(4)] == [
        50_000,
        50_001,
        50_001,
        49_999,
    ]
    assert "BroadcastHashJoin" in get_executed_plan(state.restrictions("003"))


def test_history_matches_hand_computed_intervals(spark, state):
    expired = ("edit", "sysop", "20200101000000")
    open_ended = ("edit", "sysop", None)
    initial_rows = [
        (1, *SEMI_PROTECTION),
        (1, *MOVE_PROTECTION),
        (2, *expired),
        (3, *open_ended),
    ]
    state.begin(create_df(spark, initial_rows, schemas.PAGE_RESTRICTIONS))
    assert collect_rows(state.table.history(), "from_version", "to_version") == {
        (0, None): 4
    }
    commit(state, adds=[4], lifts=[1])
    commit(state, adds=[4], lifts=[1, 99])
    commit(state, adds=[1, 3], lifts=[4])
    assert collect_rows(state.table.history()) == Counter(
        [
            (1, "edit", 0, 1, "autoconfirmed", "infinity"),
            (1, "edit", 3, None, "autoconfirmed", "infinity"),
            (1, "move", 0, None, "sysop", "infinity"),
            (2, "edit", 0, None, "sysop", "20200101000000"),
            (3, "edit", 0, 3, "sysop", None),
            (3, "edit", 3, None, "autoconfirmed", "infinity"),
            (4, "edit", 1, 3, "autoconfirmed", "infinity"),
        ]
    )
    for missing in (-1, 4):
        with pytest.raises(MissingDataError, match=f"no version {missing}"):
            state.restrictions(missing)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_versions_are_unchanged_by_later_commits_and_compaction(spark, state, tmp_path):
    rng = Random(5)
    versions = [{(page, *MOVE_PROTECTION) for page in range(0, 20, 3)}]
    assert not state.table.compact()
    state.begin(create_df(spark, versions[0], schemas.PAGE_RESTRICTIONS))
    for version in range(1, 7):
        rows, site, pages = set(versions[-1]), None, rng.sample(range(20), 9)
        if version % 3 == 0:
            manual_changes = {(page, "edit", "sysop", None) for page in pages[::2]}
            rows = {row for row in rows if row[0] not in pages[::2]} | manual_changes
            site = create_df(spark, rows, schemas.PAGE_RESTRICTIONS)
        commit(state, pages[:4], pages[4:7], site)
        rows = {row for row in rows if row[1] != "edit" or row[0] not in pages[:7]}
        versions.append(rows | {(page, *SEMI_PROTECTION) for page in pages[:4]})
        if version == 4:
            assert not state.table.compact(share=100)
            assert main(["compact", "--output", state.ledger.folder]) == 0
            assert "Join" not in get_executed_plan(state.restrictions(version))
            mtimes_before = get_file_mtimes(state.ledger.folder)
            assert not state.table.compact(share=0)
            assert get_file_mtimes(state.ledger.folder) == mtimes_before
    assert [collect_rows(state.restrictions(n)) for n in range(7)] == list(
        map(Counter, versions)
    )
    assert collect_rows(state.table.history()) == reference_history(versions)


def test_manifest_triggered_versions_match_reference_runs(spark, messy, messy_dir):
    reference = ReferenceSite(messy)
    versions = [set(messy.page_restrictions)]
    for day, _ in (messy.snapshot_manifests[n] for n in (0, 3, 5)):
        reference.apply(reference.decide(day))
        versions.append(set(reference.site.page_restrictions))
    assert collect_rows(
        queries.restriction_versions(spark, messy_dir)
    ) == reference_history(versions)


def test_reprocessing_manifests_writes_nothing(spark, tmp_path):
    site = Site(snapshot_manifests=[(LIST_DATE, EPOCH)]).item(1, 600)
    tables = Tables(spark, site.write(tmp_path / "tables"))
    runs = SnapshotRuns(tables, str(tmp_path / "out"))
    assert [
        manifest.reason for manifest in runs.work_off(tables.snapshot_manifests)
    ] == [None]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert [
        manifest.reason for manifest in runs.work_off(tables.snapshot_manifests)
    ] == ["repeated"]
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert [count_stored_rows(runs.outputs.state, version) for version in (0, 1)] == [
        0,
        1,
    ]
    for as_of, expected in [
        ([], {(1, "edit", 1, None, *SEMI_PROTECTION[1:]): 1}),
        (["--as-of", "0"], {}),
    ]:
        export_path = str(tmp_path / f"export-{len(as_of)}")
        assert (
            main(
                [
                    "versions",
                    "--runs",
                    runs.outputs.folder,
                    *as_of,
                    "--output",
                    export_path,
                ]
            )
            == 0
        )
        assert collect_rows(spark.read.parquet(export_path)) == expected
