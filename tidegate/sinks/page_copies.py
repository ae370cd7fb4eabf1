"""Identically bucketed copies of the tables joined on page id, so those joins avoid a shuffle."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidegate import storage
from tidegate.sources.tables import Tables

PAGE_ID_COLUMNS = {
    "item_pages": "page_id",
    "page_restrictions": "pr_page",
    "later_restrictions": "pr_page",
}


@dataclass(frozen=True)
class BucketedPageTables:
    """Bucketed copies of the page-keyed ``tables``, persisted in ``folder`` across sessions.

    A table is shuffled once, on first read. Its copy is keyed by a hash of its source file names,
    sizes and modification times, so only tables that have changed are copied again.

    The first copy fixes the number of ``buckets`` for the folder, which defaults to the session's
    shuffle partition count.
    """

    tables: Tables
    folder: str
    buckets: int | None = None

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` bucketed by page id, with one sorted file per bucket."""
        spark = self.tables.spark
        join_key = PAGE_ID_COLUMNS[name]
        num_buckets = self._buckets()
        df = getattr(self.tables, name)
        source_path = self.tables.path(name)
        fingerprint = source_path, sorted(
            storage.list_data_files(spark, source_path).items()
        )
        marker_path = f"{self.folder}/{name}/of-{hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:32]}"
        if not storage.exists(spark, marker_path):
            path = f"{name}/{uuid.uuid4().hex}"
            writer = (
                df.repartition(num_buckets, join_key)
                .write.bucketBy(num_buckets, join_key)
                .sortBy(join_key)
            )
            with self._catalog_name() as table:
                writer.saveAsTable(table, format="parquet", path=self._in_full(path))
            storage.claim(spark, marker_path, {"path": path})

        location = self._in_full(storage.read_claim(spark, marker_path)["path"])
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table:
            spark.sql(
                f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet CLUSTERED BY ({join_key}) "
                f"SORTED BY ({join_key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
            )
            return spark.table(table)

    def _buckets(self) -> int:
        spark = self.tables.spark
        path = f"{self.folder}/layout"
        if not storage.exists(spark, path):
            num_buckets = self.buckets or int(
                spark.conf.get("spark.sql.shuffle.partitions")
            )
            storage.claim(spark, path, {"buckets": num_buckets})
        return int(storage.read_claim(spark, path)["buckets"])

    def _in_full(self, path: str) -> str:
        """Fully qualify ``path``; the catalog resolves unqualified paths against its warehouse."""
        file_system, location = storage.locate(
            self.tables.spark, f"{self.folder}/{path}"
        )
        return file_system.makeQualified(location).toString()

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, then drop the table while keeping its files.

        Needed because Spark tracks bucketing metadata only in its catalog.
        """
        name = f"page_copy_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.tables.spark.sql(f"DROP TABLE IF EXISTS {name}")
