"""Tests that each built-in query with a SQL equivalent returns the same rows as that SQL."""

from functools import partial
from pathlib import Path

import pytest

import tidegate
from tests.support.spark import get_executed_plan
from tests.support.sql import assert_matches_sql
from tidegate.catalog import discover_queries
from tidegate.plans.queries import run_summary
from tidegate.session import run_concurrently
from tidegate.sql_statements import build_statement

QUERIES = discover_queries()
SQL_QUERY_NAMES = {
    path.stem for path in Path(tidegate.__file__).parent.glob("*/sql/*.sql")
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def on_all_tables(spark, sample_dir, messy_dir, empty_dir):
    """Return a function that runs a check concurrently on the sample, messy and empty datasets."""
    dataset_dirs = (sample_dir, messy_dir, empty_dir)
    return lambda check: run_concurrently(
        spark, *(partial(check, tables_dir) for tables_dir in dataset_dirs)
    )


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL_QUERY_NAMES))
def test_query_matches_sql(spark, name, on_all_tables):
    def check(tables_dir):
        result_df = QUERIES[name](spark, tables_dir)
        plan = get_executed_plan(result_df)
        assert [node for node in UNSCALABLE_OPERATORS if node in plan] == []
        assert_matches_sql(result_df, build_statement(name), tables_dir)

    on_all_tables(check)


def test_run_summary_matches_sql(spark, on_all_tables):
    def check(tables_dir):
        summary_df = run_summary(spark, tables_dir)
        assert len(summary_df.columns) == 26
        sources_df = summary_df.select("usage_source", "blacklist_source")
        assert all(location.startswith(tables_dir) for location in sources_df.first())
        assert_matches_sql(
            summary_df.drop(*sources_df.columns),
            build_statement("summary_figures"),
            tables_dir,
        )

    on_all_tables(check)
