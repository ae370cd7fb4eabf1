"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.spark import collect_as_dict
from tests.support.sql import sql_rows
from tidegate.reports import queries, sketches
from tidegate.sql_statements import build_statement


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def usage_per_list(tables_dir):
    usage_by_date = defaultdict(dict)
    for day, qid, usage in sql_rows(build_statement("usage_by_date"), tables_dir):
        usage_by_date[day][qid] = usage
    return usage_by_date


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables_dir):
    values_by_date = {
        day: sorted(usage.values()) for day, usage in usage_per_list(tables_dir).items()
    }
    estimates = queries.approx_usage_quantiles(spark, tables_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (day, percentile)
        for day in sorted(values_by_date)
        for percentile in (10, 25, 50, 75, 90, 99)
    ]
    for day, percentile, estimate in estimates:
        values = values_by_date[day]
        rank = len(values) * percentile / 100
        tolerance = len(values) / 1000 + 1
        assert estimate in values
        assert bisect_left(values, estimate) <= rank + tolerance
        assert bisect_right(values, estimate) >= rank - tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, tables_dir):
    exact = sql_rows(
        """
        SELECT log_type, period, count(*), count(DISTINCT (log_namespace, log_title)),
               count(DISTINCT log_actor)
        FROM (SELECT *, decode(log_timestamp) AS ts, unnest([ts[:6], ts[:4], 'all']) AS period
              FROM audit_log)
        GROUP BY ALL
        """,
        tables_dir,
    )
    estimates = queries.approx_log_reach(spark, tables_dir).collect()
    for estimated_row, exact_row in zip(sorted(estimates), sorted(exact), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def assert_heavy_hitters(result_df, exact_counts, total_events):
    estimates = collect_as_dict(
        result_df, F.struct("dimension", "subject"), "events_estimate"
    )
    assert {
        key for key, count in exact_counts.items() if count >= total_events / 1000
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total_events / 2000
        assert abs(estimate - exact_counts[key]) <= total_events / 2000


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, tables_dir):
    count_rows = sql_rows(
        """
        SELECT dimension, subject, count(*)
        FROM (SELECT unnest(['item', 'account']) AS dimension,
                     unnest([TRY(decode(log_title)), log_actor::VARCHAR]) AS subject
              FROM audit_log WHERE log_namespace = 0)
        GROUP BY ALL
        """,
        tables_dir,
    )
    exact_counts = {
        (dimension, subject): count for dimension, subject, count in count_rows
    }
    result_df = queries.approx_log_heavy_hitters(spark, tables_dir)
    assert_heavy_hitters(result_df, exact_counts, sum(exact_counts.values()) / 2)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Use 50 subjects exactly at the frequency threshold and 50 just below half of it.

    All other subjects are rare.
    """
    total_events, row_id = 1_000_000, F.col("id")
    at_threshold = row_id % 1000 < 50
    below_half_threshold = (row_id % 2000).between(50, 99) & (row_id >= 2000)
    subject = F.when(at_threshold | below_half_threshold, row_id % 1000).otherwise(
        row_id + 1000
    )
    log_df = spark.range(total_events).select(
        F.lit(0).alias("log_namespace"),
        subject.cast("string").cast("binary").alias("log_title"),
        subject.alias("log_actor"),
    )
    exact_counts = {
        (dimension, str(subject_id)): 1000 if subject_id < 50 else 499
        for dimension in ("item", "account")
        for subject_id in range(100)
    }
    assert_heavy_hitters(
        sketches.find_heavy_hitters(log_df), exact_counts, total_events
    )


def test_overlap_error_is_within_five_percent_of_union_size(spark, tables_dir):
    qualifying_by_date = {
        day: {qid for qid, count in usage.items() if count >= 500}
        for day, usage in usage_per_list(tables_dir).items()
    }
    days = sorted(day for day, items in qualifying_by_date.items() if items)
    estimates = queries.approx_snapshot_overlap(spark, tables_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (a, b) for a in days for b in days if a < b
    ]
    for earlier, later, union_size, intersection_size in estimates:
        earlier_qids = qualifying_by_date[earlier]
        later_qids = qualifying_by_date[later]
        exact = len(earlier_qids | later_qids), len(earlier_qids & later_qids)
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def create_snapshot_df(day, start_id):
        columns = F.lit(day).alias("snapshot_date"), F.lit(500).alias("usage_count")
        return spark.range(start_id, start_id + 400_000).select(
            F.hex("id").alias("qid"), *columns
        )

    snapshots_df = create_snapshot_df(date(2026, 1, 7), 0).union(
        create_snapshot_df(date(2026, 1, 14), 100_000)
    )
    estimate = sketches.estimate_qualifying_overlap(snapshots_df).first()
    assert estimate[2:] == pytest.approx((500_000, 300_000), abs=25_000)
