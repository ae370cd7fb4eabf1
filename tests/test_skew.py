"""Tests for operator correctness and partition balance with hot keys and long chains."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.spark import (
    create_df,
    collect_as_dict,
    get_executed_plan,
    collect_rows,
)
from tests.support.sql import assert_matches_sql
from tidegate import schemas
from tidegate.catalog import discover_queries
from tidegate.operators.chains import resolve_redirects
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.ordering import Timelines, top_n_per_group, with_row_numbers
from tidegate.operators.queries import latest_protection
from tidegate.operators.sizing import fits_broadcast
from tidegate.plans.inputs import RunInputs
from tidegate.plans.queries import DECISION_VIEW
from tidegate.plans.reconcile import classify_inputs, reconcile
from tidegate.reports.tuning import plan_rollout
from tidegate.session import override_conf
from tidegate.sources.tables import Tables
from tidegate.sql_statements import build_statement

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_skewed_df(spark, hot_key):
    """Create a DataFrame in which half of the rows share one key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, F.lit(hot_key)).otherwise(row_id % 1000)
    return spark.range(20_000).select(
        "id", key.alias("key"), (F.hash(row_id) % 50).alias("value")
    )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    fact_df = create_skewed_df(spark, 501).union(create_skewed_df(spark, None))
    dim_df = spark.range(0, 700, 3).select(
        F.col("id").alias("key"), F.hash("id").alias("name")
    )
    expected_df = fact_df.join(dim_df, "key", how)
    assert collect_rows(lookup(fact_df, dim_df, "key", how)) == collect_rows(
        expected_df
    )


@pytest.mark.parametrize("hot_key", [501, None])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    fact_df = create_skewed_df(spark, hot_key)
    dim_df = spark.range(1000).selectExpr("id AS key", "-id AS name")
    assert max_partition_share(fact_df.join(dim_df, "key", "left")) > 0.5
    assert max_partition_share(lookup(fact_df, dim_df, "key", "left")) < 0.25


def test_lookup_broadcasts_small_dimension_without_shuffling_facts(spark):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = get_executed_plan(
            lookup(create_skewed_df(spark, 1), spark.range(1000).toDF("key"), "key")
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_fact_table_filters_large_dimension_before_shuffle(spark, how):
    fact_df = spark.range(-2, 3).toDF("key")
    dim_df = spark.range(1_000_000).toDF("key")
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        result_df = lookup(fact_df, dim_df, "key", how)
        assert re.search(
            r"BroadcastHashJoin.*LeftSemi.*\n.*Range \(0, 1000000",
            get_executed_plan(result_df),
        )
        assert collect_rows(result_df) == collect_rows(fact_df.join(dim_df, "key", how))


def test_row_numbering_matches_window_and_splits_large_group(spark):
    df = create_skewed_df(spark, 1).withColumn("group", F.col("id") < 19_000)
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("group")
    row_number = F.row_number().over(window.orderBy(*order_by))
    expected_df = df.select("*", row_number, F.count("*").over(window))
    numbered_df = with_row_numbers(df, ["group"], order_by)
    assert collect_rows(numbered_df) == collect_rows(expected_df)
    assert max_partition_share(numbered_df) < 0.3


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_below_and_above_partial_ranking_limit(spark, count):
    df = spark.range(4000).withColumn("group", F.col("id") % 2)
    top_df = top_n_per_group(df, ["group"], ["id"], count)
    assert collect_as_dict(top_df, "id", "position") == {
        row_id: row_id // 2 + 1 for row_id in range(2 * count)
    }


def test_timelines_match_window_and_split_hot_key(spark):
    df = create_skewed_df(spark, 501)
    is_positive = F.col("value") > 0
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "id", F.lag(F.struct("id")).over(window), F.count_if(is_positive).over(window)
    )
    timelines = Timelines.of(df, "key", ["id"]).with_previous("id")
    result_df = timelines.with_running_count("so_far", is_positive).rows()
    assert collect_rows(result_df, "id", "previous", "so_far") == collect_rows(
        expected_df
    )
    assert max_partition_share(result_df) < 0.45


def test_latest_protection_uses_pushdown_and_partial_aggregation(spark, sample_dir):
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(latest_protection(spark, sample_dir))
    assert "EqualTo(log_type,protect)" in plan
    assert "log_comment" not in plan
    assert re.search(r"partial_max\(.*struct\(log_ts", plan)


def test_classification_profiles_skew_once_and_aggregates_log_before_shuffle(
    spark, sample_dir, monkeypatch
):
    calls = []
    original_summaries = SkewProfile._summaries.func
    monkeypatch.setattr(
        SkewProfile._summaries,
        "func",
        lambda profile: calls.append(1) or original_summaries(profile),
    )
    plan_lines = get_executed_plan(
        classify_inputs(RunInputs.from_tables(Tables(spark, sample_dir)))
    ).splitlines()
    (scan_index,) = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "log_type" in line
    ]
    exchange_index = max(i for i in range(scan_index) if "Exchange" in plan_lines[i])
    assert len(calls) == 1
    assert "partial_max" in plan_lines[exchange_index + 1]


@pytest.mark.parametrize("name", ["bot_action_compliance", "protection_delay"])
def test_predicate_pushdown_skips_history_before_first_snapshot(
    spark, sample_dir, stored_plans, name
):
    with override_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(discover_queries()[name](spark, sample_dir))
    scans = re.findall(r"PushedFilters: .*log_type.*", "\n".join([*stored_plans, plan]))
    assert scans and all("GreaterThanOrEqual(log_timestamp" in scan for scan in scans)


def test_small_batch_is_checked_without_shuffling_large_tables(spark, sample_dir):
    inputs = RunInputs.from_tables(Tables(spark, sample_dir))
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        assert not fits_broadcast(inputs.item_pages)
        decisions_df = reconcile(inputs).decisions.select(*DECISION_VIEW)
        assert not any("item_pages" in path for path in decisions_df.inputFiles())
        assert_matches_sql(decisions_df, build_statement("weekly_run"), sample_dir)


def test_resolve_redirects_handles_long_chains_cycles_and_broken_targets(spark):
    targets = {f"C{n}": f"C{n - 1}" for n in range(1, 70)}
    targets |= {f"R{n}": f"R{(n + 1) % 5}" for n in range(5)}
    targets |= {
        "self": "self",
        "into_ring": "R0",
        "null": None,
        "gone": "Q0",
        "to_gone": "gone",
    }
    pages = [(n, qid, True, target) for n, (qid, target) in enumerate(targets.items())]
    pages.append((999, "C0", False, "C5"))
    resolved_df = resolve_redirects(create_df(spark, pages, schemas.ITEM_PAGES))
    expected = {qid: ("cycle", None, None) for qid in targets}
    expected |= dict.fromkeys(["null", "gone", "to_gone"], ("broken", None, None))
    expected |= {f"C{n}": ("resolved", "C0", n) for n in range(1, 70)}
    assert (
        collect_as_dict(resolved_df, "qid", F.struct("status", "final_qid", "hops"))
        == expected
    )


def simulate_sequential_runs(queue):
    """Simulate runs sequentially and return the first run number of each attempted candidate."""
    batch_size = -(-len(queue) // 4)
    first_runs = {}
    run_no = 0
    while queue:
        run_no += 1
        for qid, _ in queue[:batch_size]:
            first_runs.setdefault(qid, run_no)
        rejected = [entry for entry in queue[:batch_size] if entry[1] != "successful"]
        if rejected == queue[:batch_size]:
            break
        queue = rejected + queue[batch_size:]
    return first_runs


def test_rollout_plan_matches_sequential_simulation(spark):
    rng = Random(3)
    outcomes_by_case = {
        "one free place": ["blacklisted"] * 9 + ["successful"] * 31,
        "stalls": rng.choices(["successful", "blacklisted"], k=61),
        "never starts": ["blacklisted"] * 2 + ["successful"] * 5,
        "single": ["successful"],
    }
    queues = {
        case: [(f"{case} {n:02}", outcome) for n, outcome in enumerate(outcomes)]
        for case, outcomes in outcomes_by_case.items()
    }
    rows = [
        (case, qid, None, outcome)
        for case, queue in queues.items()
        for qid, outcome in queue
    ]
    schema = "direction string, qid string, usage_count long, outcome string"
    expected = dict.fromkeys(row[1] for row in rows)
    for queue in queues.values():
        expected |= simulate_sequential_runs(queue)
    assert (
        collect_as_dict(
            plan_rollout(create_df(spark, rows, schema)), "qid", "first_run"
        )
        == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_activity",
        "bot_action_compliance",
        "gated_decisions",
        "ownership_handovers",
        "protected_stock_daily",
        "protection_delay",
        "protection_spells",
        "validate_inputs",
    ],
)
def test_results_are_independent_of_salting_and_partitioning(spark, messy_dir, name):
    assert_matches_sql(
        discover_queries()[name](spark, messy_dir), build_statement(name), messy_dir
    )
