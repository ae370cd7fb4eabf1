"""Tests for scan counts and partition pruning on materialized intermediate tables."""

import re

import pytest

from tests.support.spark import get_executed_plan
from tidegate.models.features import Examples
from tidegate.operators.spells import build_protection_intervals
from tidegate.sources.tables import Tables


@pytest.mark.usefixtures("as_on_a_cluster")
def test_protection_intervals_scan_sorted_events_once(spark, messy_dir):
    plan = get_executed_plan(
        build_protection_intervals(Tables(spark, messy_dir).audit_log)
    )
    columns_per_scan = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("log_action" in columns for columns in columns_per_scan) == 1


def test_single_snapshot_examples_use_partition_pruning(spark, messy_dir):
    examples = Examples.of(
        Tables(spark, messy_dir).usage_snapshots, hold_out_latest=True
    )
    for df in (examples.recent, examples.present):
        assert re.search(
            r"PartitionFilters: \[[^\]]*slot#\d+ = ", get_executed_plan(df)
        )
