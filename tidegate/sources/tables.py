"""Read the input tables from a directory of Parquet data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate import schemas, storage
from tidegate.functions.strict_json import allow_duplicate_keys


class _LazyTable:
    """A descriptor on :class:`Tables` that reads the table of the same name on access."""

    def __init__(self, schema: StructType) -> None:
        self._schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, tables: Tables | None, owner: type) -> DataFrame | _LazyTable:
        if tables is None:
            return self
        return tables.spark.read.schema(self._schema).parquet(tables.path(self._name))


@dataclass(frozen=True)
class Tables:
    """The input tables in ``folder``, each a Parquet file or directory named ``<table>.parquet``.

    Only the tables that a job uses need to exist.
    """

    spark: SparkSession
    folder: str

    audit_log = _LazyTable(schemas.AUDIT_LOG)
    page_restrictions = _LazyTable(schemas.PAGE_RESTRICTIONS)
    actors = _LazyTable(schemas.ACTORS)
    item_pages = _LazyTable(schemas.ITEM_PAGES)
    usage_snapshots = _LazyTable(schemas.USAGE_SNAPSHOTS)
    usage_lines = _LazyTable(schemas.USAGE_LINES)
    snapshot_manifests = _LazyTable(schemas.SNAPSHOT_MANIFESTS)
    legacy_protections = _LazyTable(schemas.LEGACY_PROTECTIONS)
    blacklist_docs = _LazyTable(schemas.BLACKLIST_DOCS)
    subscriber_responses = _LazyTable(schemas.SUBSCRIBER_RESPONSES)
    site_stats_responses = _LazyTable(schemas.SITE_STATS_RESPONSES)
    apply_failures = _LazyTable(schemas.APPLY_FAILURES)
    later_log = _LazyTable(schemas.LATER_LOG)
    later_restrictions = _LazyTable(schemas.LATER_RESTRICTIONS)

    def __post_init__(self) -> None:
        """Allow duplicate JSON keys. Every job starts here, so this covers external sessions."""
        allow_duplicate_keys(self.spark)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def optional(self, name: str) -> DataFrame | None:
        """Return the table ``name``, or ``None`` if it does not exist."""
        return (
            getattr(self, name) if storage.exists(self.spark, self.path(name)) else None
        )
