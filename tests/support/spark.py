"""Helpers for creating DataFrames, collecting results and inspecting query plans."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, struct), struct)


def collect_rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_dict(df, key_col, value_col):
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_plan_lines(plans):
    """Return the lines in ``plans`` that are nested under a BroadcastExchange node."""
    nodes, broadcast_depth = [], None
    for line in "\n".join(plans).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if broadcast_depth is not None and depth > broadcast_depth:
            nodes.append(node)
        else:
            broadcast_depth = depth if node.startswith("BroadcastExchange") else None
    return nodes
