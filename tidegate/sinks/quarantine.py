"""Quarantine invalid input rows so that they are not silently dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.sinks.partitions import PartitionedTable
from tidegate.storage import store

_log = logging.getLogger(__name__)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write the ``rejected`` rows to ``path`` and log a warning if there are any."""
    if row_count := store(rejected, path).count():
        _log.warning("%d rows were set aside in %s", row_count, path)


def write_quarantine_partitions(
    column: str, rejected: DataFrame, loaded: DataFrame, path: str
) -> None:
    """Write the ``rejected`` rows of a load that overwrites whole partitions by ``column``.

    An existing quarantine partition is cleared if it is in ``loaded`` and now has no rejected rows.
    """
    table = PartitionedTable(rejected.sparkSession, path, column, rejected.schema)
    if existing_partitions := table.stored_values():
        reloaded = loaded.select(column).filter(
            F.col(column).cast("string").isin(existing_partitions)
        )
        for (stale_partition,) in (
            reloaded.distinct().subtract(rejected.select(column).distinct()).collect()
        ):
            table.replace(stale_partition, rejected.filter(F.lit(False)))
    table.replace_all_in(rejected)
