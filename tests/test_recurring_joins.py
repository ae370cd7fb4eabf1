"""Tests that recurring runs do not rebroadcast the site tables for each usage snapshot."""

import json
import re
from datetime import datetime, timezone
from random import Random

import pytest

from tests.support.site import (
    LIST_DATE,
    SEMI_PROTECTION,
    Site,
    make_log_row,
    write_rows,
)
from tests.support.spark import (
    get_broadcast_plan_lines,
    get_executed_plan,
    collect_rows,
)
from tidegate import schemas
from tidegate.operators.classify import ITEM_SETS
from tidegate.operators.gates import cap_candidates
from tidegate.plans import queries
from tidegate.policy import UNGATED
from tidegate.session import override_conf
from tidegate.sinks.ledger import Ledger
from tidegate.sinks.versions import VersionedTable
from tidegate.sources.tables import Tables
from tidegate.streaming.announced_runs import ManifestTriggeredRuns

ANNOUNCED_AT = datetime(2026, 7, 3, tzinfo=timezone.utc)
UNRELATED_ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def wide_site(tmp_path_factory):
    """Write a site with one add, one lift and tables of a few MB, below Spark's broadcast threshold."""
    site = Site(snapshot_manifests=[(LIST_DATE, ANNOUNCED_AT)])
    rng = Random(5)
    site.item(1, 600).item(2, 100, [SEMI_PROTECTION], "10:protect:policy_bot")
    site.item(3, 700, flags="blacklisted")
    # Generate synthetic account and item names.
    names = [rng.randbytes(50).hex() for _ in range(20_000)]
    site.actors += [(100 + i, name.encode()) for i, name in enumerate(names)]
    site.audit_log += [
        make_log_row(i, "protect", ANNOUNCED_AT, i, qid, i)
        for i, qid in enumerate(names, 100)
    ]
    site.legacy_protections += [(name, i, "ann") for i, name in enumerate(names)]
    site.blacklist_docs += [(100 + i, json.dumps(names[i::100])) for i in range(100)]
    page_ids = rng.sample(range(100, 2**62), UNRELATED_ROW_COUNT)
    site.page_restrictions += [(page_id, *SEMI_PROTECTION) for page_id in page_ids]
    return site.write(tmp_path_factory.mktemp("wide"))


def broadcast_columns(plans):
    """Return the marker columns scanned for a broadcast; each identifies one of the large tables."""
    scans = "".join(
        line for line in get_broadcast_plan_lines(plans) if line.startswith("FileScan")
    )
    marker_columns = ("actor_name", "admin_name", "payload", "pr_expiry")
    return [name for name in marker_columns if f"{name}#" in scans]


def test_publishing_run_does_not_broadcast_site_tables(spark, wide_site, stored_plans):
    result_df = queries.publish_run_atomically(spark, wide_site)
    assert collect_rows(
        result_df, "moment", "restriction_rows", "commands", "added", "lifted"
    ) == {
        ("interrupted", UNRELATED_ROW_COUNT + 1, 0, None, None): 1,
        ("finished", UNRELATED_ROW_COUNT + 1, 2, 1, 1): 1,
    }
    assert broadcast_columns(stored_plans) == []


def test_versioned_read_does_not_broadcast_large_change_set(spark, tmp_path):
    base_df = spark.range(300_000).selectExpr("xxhash64(id) AS key", "id AS value")
    table = VersionedTable(
        Ledger(spark, str(tmp_path)), "table", base_df.schema, ("key",)
    )
    deletes_df = base_df.filter("value >= 3").selectExpr("*", "true AS removed")
    with table.ledger.lease() as lease:
        parts = [
            table.write_whole(lease, 0, base_df),
            table.write_changes(lease, 1, deletes_df),
        ]
        lease.append("start", parts=parts)
    assert collect_rows(table.read(), "value") == {(0,): 1, (1,): 1, (2,): 1}
    assert get_broadcast_plan_lines([get_executed_plan(table.read())]) == []


def create_announced_runs_job(spark, tables_dir, work_dir):
    write_rows(
        work_dir / "inbox/list.parquet",
        [(LIST_DATE, ANNOUNCED_AT)],
        schemas.SNAPSHOT_MANIFESTS,
    )
    paths = str(work_dir / "inbox"), str(work_dir / "out")
    job = ManifestTriggeredRuns(
        spark, *paths, Tables(spark, tables_dir), policy=UNGATED
    )
    job.catch_up()
    return job


def test_streaming_decisions_do_not_broadcast_site_tables(
    spark, wide_site, stored_plans, tmp_path
):
    assert collect_rows(
        create_announced_runs_job(spark, wide_site, tmp_path).result(), "qid", "outcome"
    ) == {
        ("Q1", "successful"): 1,
        ("Q2", "successful"): 1,
        ("Q3", "blacklisted"): 1,
    }
    assert broadcast_columns(stored_plans) == []


def create_large_candidates_df(spark):
    columns = "concat('Q', id) AS qid", "100000 - id AS usage_count"
    return spark.range(100_000).selectExpr(
        *columns, "'add' AS action", "'add' AS direction"
    )


def get_range_partition_counts(plan):
    return [int(count) for count in re.findall(r"rangepartitioning\(.*, (\d+)\)", plan)]


def test_candidate_ranking_scales_partition_count_to_data_size(spark, stored_plans):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "1000"}):
        ranked_df = cap_candidates(create_large_candidates_df(spark), UNGATED)
    assert ranked_df.filter("position + usage_count = 100001").count() == 100_000
    assert get_range_partition_counts(*stored_plans) == [
        spark.sparkContext.defaultParallelism
    ]


def test_streaming_reports_do_not_broadcast_site_tables(
    spark, wide_site, stored_plans, tmp_path
):
    reports_df = create_announced_runs_job(spark, wide_site, tmp_path).reports()
    columns = (
        "legacy_items",
        "blacklist_entries",
        "add_stats",
        "lift_stats",
        "published",
    )
    expected = 20_000, 20_001, "blacklisted=1,successful=1", "successful=1", True
    assert collect_rows(reports_df, *columns) == {expected: 1}
    assert broadcast_columns(stored_plans) == []


def test_item_set_sort_scales_partition_count_to_data_size(spark):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "1000"}):
        items_df = ITEM_SETS["to_add"].of(create_large_candidates_df(spark))
        assert get_range_partition_counts(get_executed_plan(items_df)) == [
            spark.sparkContext.defaultParallelism
        ]
        assert items_df.toArrow()["usage_count"].to_pylist() == list(
            range(100_000, 0, -1)
        )
