"""Choose join strategies and partition counts from Spark's size estimates."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tidegate.storage import materialize

# A run has about a dozen joins, and each run in a series would collect and rebroadcast the inputs.
# The limit applies to compressed file size; the uncompressed rows are several times larger.
_MAX_RECURRING_BROADCAST_BYTES = 512 * 1024

_BYTES_PER_RANGE_PARTITION = 4 * 1024 * 1024


def fits_broadcast(df: DataFrame, *, recurring: bool = False) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold.

    For a ``recurring`` join (one repeated in every run), the source tables must also be very small.
    Their full size is used, since the estimate for a parsed or exploded column can be far too low.
    """
    if _estimated_bytes(df) > _get_sql_conf(df).autoBroadcastJoinThreshold():
        return False
    return not recurring or _source_bytes(df) <= _MAX_RECURRING_BROADCAST_BYTES


def hint_recurring_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint for a recurring join, unless ``df`` is small enough to broadcast."""
    return df if fits_broadcast(df, recurring=True) else df.hint("merge")


def materialize_for_stats(df: DataFrame, *, recurring: bool = False) -> DataFrame:
    """Materialize a small subset of a large table, if needed, to get accurate size statistics."""
    return (
        df if fits_broadcast(df, recurring=recurring) else materialize(df, "measured")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row processing.

    Spark sizes tasks by bytes and would assign a few megabytes of compressed JSON to a single task.
    A table that is already large enough for one task per core is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        _estimated_bytes(df) >= num_cores * _get_sql_conf(df).filesOpenCostInBytes()
    )
    return df if uses_all_cores else df.repartition(num_cores)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_range_partitions(df: DataFrame) -> int | None:
    """Estimate the number of range partitions for sorting rows of a materialized table.

    Spark samples about 300 rows per partition to find the boundaries and only coalesces excess
    partitions afterwards, so use one per core and add more only as the table's size requires.
    Returns ``None`` for a tiny table, leaving the choice to Spark.
    """
    if (size_bytes := _source_bytes(df)) <= _MAX_RECURRING_BROADCAST_BYTES:
        return None
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, size_bytes // _BYTES_PER_RANGE_PARTITION), shuffle_partitions(df)
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _source_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
