"""JDBC source for the site's audit log, page restrictions and actors.

Filters are pushed down to the database to limit data transfer, and each table is read once and
materialized. This gives all steps of a run the same rows from a live database. It also makes
downstream string comparisons exact, whereas a database may ignore case and trailing spaces.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegate import schemas
from tidegate.operators.events import is_protection_event
from tidegate.operators.protection import (
    PROTECT_OR_MODIFY,
    is_target,
    restriction_history,
)
from tidegate.policy import DEFAULT_POLICY, Policy
from tidegate.session import run_concurrently
from tidegate.storage import materialize

# Schema and JDBC partition column for each table.
_TABLES: dict[str, tuple[StructType, str]] = {
    "audit_log": (schemas.AUDIT_LOG, "log_id"),
    "page_restrictions": (schemas.PAGE_RESTRICTIONS, "pr_page"),
    "actors": (schemas.ACTORS, "actor_id"),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database, which must be reachable from every executor.

    Attributes:
        spark: The Spark session used for reads.
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: The number of key ranges or physical tables read in parallel for each table.
        table_names: Overrides mapping a logical table name to its physical name, or to a list of
            names if its rows are split across several physical tables, such as partitions.
        after_log_id: A run fetches only log rows above this ID; the rest are in the compacted log.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_names: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    after_log_id: int | None = None

    def protection_history(self, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Return the protect and modify events for all pages with the target restriction."""
        tables = self._read_all(
            is_protection_event(PROTECT_OR_MODIFY), is_target(policy.target)
        )
        return restriction_history(*tables, policy)

    def run_tables(self) -> list[DataFrame]:
        """Read the audit log, page restrictions and actors needed for a run.

        The log is filtered to protect and modify events, plus the row with the highest ID.
        """
        _, max_log_id = self._key_range("audit_log")
        log_filter = is_protection_event(PROTECT_OR_MODIFY) | (
            F.col("log_id") >= max_log_id
        )
        if self.after_log_id is not None:
            log_filter &= F.col("log_id") > self.after_log_id
        return self._read_all(log_filter, F.lit(True))

    def _read_all(
        self, log_filter: Column, restriction_filter: Column
    ) -> list[DataFrame]:
        return run_concurrently(
            self.spark,
            partial(self._read, "audit_log", log_filter, skip="log_comment"),
            partial(self._read, "page_restrictions", restriction_filter),
            partial(self._read, "actors", F.lit(True)),
        )

    def _read(self, name: str, predicate: Column, skip: str | None = None) -> DataFrame:
        df = reduce(DataFrame.unionByName, self._scans(name)).filter(predicate)
        if skip:
            df = df.withColumn(skip, F.lit(None))
        typed_columns = [
            F.col(column.name).cast(column.dataType) for column in _TABLES[name][0]
        ]
        return materialize(df.select(*typed_columns).coalesce(self.connections), name)

    def _scans(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per physical table.

        Reads are partitioned by key range only if there are fewer tables than connections. Without
        an index on the key, the bounds query and every range each require a full table scan.
        """
        key = _TABLES[name][1]
        physical_tables = self._parts(name)
        partition_options = {}
        if len(physical_tables) < self.connections:
            min_key, max_key = self._key_range(name)
            if name == "audit_log" and self.after_log_id is not None:
                min_key = min(max(min_key, self.after_log_id), max_key)
            # The outer ranges are unbounded, so rows added after the bounds query are still read.
            num_partitions = math.ceil(self.connections / len(physical_tables))
            partition_options = {
                "lowerBound": min_key,
                "upperBound": max_key,
                "numPartitions": num_partitions,
            }

        def scan_table(table: str) -> DataFrame:
            reader = self._reader().option("dbtable", table)
            df = reader.load()
            column_mapping = {column.lower(): column for column in df.columns}
            if partition_options:
                df = reader.load(
                    partitionColumn=column_mapping[key], **partition_options
                )
            return df.toDF(*column_mapping)

        return [scan_table(table) for table in physical_tables]

    def _key_range(self, name: str) -> tuple[int, int]:
        key, bounds = _TABLES[name][1], []
        for table in self._parts(name):
            query = f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}"
            bounds += [
                bound
                for bound in self._reader().load(query=query).first()
                if bound is not None
            ]
        return int(min(bounds, default=0)), int(max(bounds, default=0))

    def _parts(self, name: str) -> Sequence[str]:
        physical_tables = self.table_names.get(name, name)
        if not physical_tables:
            raise ValueError(f"table_names gives no table for {name}")
        return (
            [physical_tables] if isinstance(physical_tables, str) else physical_tables
        )

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options, "url": self.url}
        return self.spark.read.format("jdbc").options(**options)
