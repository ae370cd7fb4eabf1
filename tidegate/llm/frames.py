"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluating each once per row regardless of how it is referenced.

    The optimizer may inline a regular column's expression into a filter, or into a higher-order
    array function, where it would run for every element. Generator output is never inlined.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def left_join_by_doc_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Null-safe left join on ``doc_id``. ``results`` must have at most one row per id."""
    renamed = results.withColumnRenamed("doc_id", "found_id")
    return docs.join(
        renamed, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    ).drop("found_id")


def anti_join_by_doc_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``doc_ids`` (null-safe)."""
    return _join_by_doc_id(docs, doc_ids, "left_anti")


def semi_join_by_doc_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``doc_ids`` (null-safe)."""
    return _join_by_doc_id(docs, doc_ids, "left_semi")


def concat_sorted_distinct(values: Column) -> Column:
    """Deduplicate and sort an array of strings, then join it with commas."""
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _join_by_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    condition = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id"))
    return docs.alias("docs").join(
        doc_ids.select("doc_id").alias("listed"), condition, how
    )
