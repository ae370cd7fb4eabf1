"""Test large joins that reduce shuffling with Bloom filters and bucketed tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.site import (
    MOVE_PROTECTION,
    SEMI_PROTECTION,
    Site,
    get_file_mtimes,
    write_rows,
)
from tests.support.spark import collect_as_dict, get_executed_plan, collect_rows
from tidegate import schemas
from tidegate.cli import main
from tidegate.operators import queries
from tidegate.operators.bloom import BloomFilter
from tidegate.plans import reconcile, steps
from tidegate.plans.inputs import RunInputs
from tidegate.policy import Policy
from tidegate.session import override_conf
from tidegate.sinks.page_copies import BucketedPageTables
from tidegate.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def items(spark, count):
    return spark.range(count).select("id", F.concat(F.lit("Q"), "id").alias("qid"))


@pytest.mark.parametrize(("words", "strangers"), [(10**6, 0.01), (500, 0.5)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, words, strangers
):
    bloom = BloomFilter.of(items(spark, 10_000), "qid", words)
    filtered_df = bloom.sift(items(spark, 110_000))
    match_counts = collect_as_dict(
        filtered_df.groupBy((F.col("id") < 10_000).alias("own")).count(), "own", "count"
    )
    assert match_counts[True] == 10_000
    assert match_counts[False] < 100_000 * strangers
    assert bloom.words.count() <= words
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)


def test_empty_bloom_filter_matches_no_rows(spark):
    assert BloomFilter.of(items(spark, 0), "qid").sift(items(spark, 100)).isEmpty()


def test_responses_are_prefiltered_before_parsing_without_broadcast_joins(
    spark, tmp_path, monkeypatch
):
    site = Site()
    parsed_counts = []
    original_count_subscribers = reconcile.count_subscribers
    for number in range(3000):
        site.item(
            number, 600 if number < 100 else 1, flags="no_sites" if number < 30 else ""
        )

    def count_subscribers_spy(responses_df, *args):
        parsed_counts.append(responses_df.count())
        return original_count_subscribers(responses_df, *args)

    for module in (reconcile, steps):
        monkeypatch.setattr(module, "count_subscribers", count_subscribers_spy)
    inputs = RunInputs.from_tables(Tables(spark, site.write(tmp_path)))
    outcomes = collect_rows(
        reconcile.reconcile(inputs, Policy(min_subscribers=2)).decisions, "outcome"
    )
    assert outcomes == {("belowsubscribedprojects",): 30, ("successful",): 70}
    flagged_df = steps.flag_low_subscribers(spark, str(tmp_path))
    assert collect_rows(flagged_df, "few_subscribers") == {(True,): 30, (False,): 70}
    assert [70 <= count < 120 for count in parsed_counts] == [True, True]
    plan = get_executed_plan(flagged_df)
    assert plan.lower().rindex("parsejson") < plan.rindex("LeftSemi")


def test_bucketed_joins_avoid_exchange_regardless_of_shuffle_partitions(
    spark, messy_dir, tmp_path
):
    unbucketed_df = queries.lookup_item_state(spark, messy_dir)
    assert "Exchange" in get_executed_plan(unbucketed_df)
    queries.lookup_item_state(spark, messy_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with override_conf(spark, {"spark.sql.shuffle.partitions": "13"}):
        bucketed_df = queries.lookup_item_state(spark, messy_dir, str(tmp_path))
        assert get_file_mtimes(tmp_path) == mtimes_before
        assert "Exchange" not in get_executed_plan(bucketed_df)
        assert "Exchange" not in get_executed_plan(
            queries.item_state_drift(spark, messy_dir, str(tmp_path))
        )
        assert collect_rows(bucketed_df) == collect_rows(unbucketed_df)


def test_bucketed_table_is_rebuilt_only_when_source_changes(spark, tmp_path):
    site = (
        Site()
        .item(1, 0, [SEMI_PROTECTION])
        .item(2, 0)
        .item(3, 0, [MOVE_PROTECTION])
        .item(4, 0, flags="missing")
    )
    site.later_restrictions = site.page_restrictions
    tables = Tables(spark, site.write(tmp_path / "tables"))
    bucketed_tables = BucketedPageTables(
        tables, str(tmp_path / "it's copied"), buckets=2
    )
    bucketed_tables.read("item_pages")
    assert queries.item_state_drift(
        spark, tables.folder, bucketed_tables.folder
    ).isEmpty()

    mtimes_before = get_file_mtimes(Path(bucketed_tables.folder, "item_pages"))
    updated_rows = [
        (1, *SEMI_PROTECTION),
        (1, *MOVE_PROTECTION),
        (2, *SEMI_PROTECTION),
        (3, *MOVE_PROTECTION),
        (4, *SEMI_PROTECTION),
    ]
    write_rows(
        tables.path("later_restrictions"), updated_rows, schemas.LATER_RESTRICTIONS
    )
    path_args = [
        "--tables",
        tables.folder,
        "--copies",
        bucketed_tables.folder,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main(["query", "item_state_drift", *path_args]) == 0
    semi_protection = "edit/autoconfirmed/infinity"
    assert sorted(collect_rows(spark.read.parquet(path_args[-1]))) == [
        (
            "Q1",
            1,
            semi_protection,
            "lift",
            f"{semi_protection};move/sysop/infinity",
            None,
        ),
        ("Q2", 2, "", "add", semi_protection, "lift"),
    ]
    assert get_file_mtimes(Path(bucketed_tables.folder, "item_pages")) == mtimes_before
