"""Compare Spark results with DuckDB queries over the same tables."""

from collections import Counter
from dataclasses import fields
from datetime import datetime

import duckdb

from tests.support.site import Site
from tidegate.functions.log_fields import to_utc


def run_sql(sql, tables_dir):
    """Run ``sql`` in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in fields(Site):
            conn.read_parquet(f"{tables_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql, tables_dir):
    return [tuple(row.values()) for row in run_sql(sql, tables_dir).to_pylist()]


def assert_matches_sql(df, sql, tables_dir):
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        actual_rows == expected_rows
    ), f"{tables_dir}: surplus rows {extra}, missing rows {missing}"


def _to_multiset(table):
    return Counter(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.12g}"
    return to_utc(value) if isinstance(value, datetime) else value
