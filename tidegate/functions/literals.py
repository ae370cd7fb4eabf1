"""Convert settings and other small Python values to typed columns and DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_array(values: Iterable[Any], element_type: DataType) -> Column:
    """Build a single typed array literal from ``values``, which may be empty."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def explode_literal_rows(
    rows: Iterable[Sequence[Any]], schema: StructType | str
) -> Column:
    """Return a generator expression that emits all ``rows`` and their columns per input row."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return F.inline(
        literal_array((dict(zip(row_type.names, row)) for row in rows), row_type)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(explode_literal_rows(rows, schema))
