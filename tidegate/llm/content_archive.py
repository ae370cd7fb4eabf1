"""Content-addressed archive that deduplicates payloads by SHA-256 and stores headers separately.

``payloads`` is bucketed by digest, so reconstructing records shuffles only the headers. Digests are
checked for collisions with a second hash on write, and verified against the payload bytes on read.

Edge cases: a null ``head`` or ``payload`` is treated as empty. Duplicate records are preserved and
share one payload. Extra columns are stored with the headers, but a ``digest`` column is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate import storage
from tidegate.operators.joins import SkewProfile, lookup
from tidegate.operators.sizing import shuffle_partitions


def content_address(payload: Column) -> Column:
    """Return the binary SHA-256 digest used as the payload's storage key."""
    return F.unhex(F.sha2(payload, 256))


def _raise_digest_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message} "), F.hex("digest")))


@dataclass(frozen=True)
class ContentArchive:
    """A write-once archive in ``folder``. A marker file indicates that the write completed."""

    spark: SparkSession
    folder: str

    def store(self, records: DataFrame) -> None:
        """Archive records with ``head`` and ``payload`` columns, such as those from WARC files."""
        filled = records.withColumns(
            {c: F.ifnull(c, F.lit(b"")) for c in ("head", "payload")}
        )
        headers = filled.withColumn("digest", content_address(F.col("payload"))).drop(
            "payload"
        )
        self.store_parts(headers, filled.select("payload"))

    def store_parts(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Archive headers and payloads. Each header's ``digest`` references a payload or is null."""
        payload = F.col("payload")
        checksum = F.xxhash64("payload")
        collision_error = _raise_digest_error("Different payloads have the digest")
        deduplicated = (
            payloads.select(
                content_address(payload).alias("digest"),
                payload,
                checksum.alias("check"),
            )
            .groupBy("digest")
            .agg(
                F.when(F.min("check") == F.max("check"), F.first(payload)).otherwise(
                    collision_error
                )
            )
            .toDF("digest", "payload")
        )
        headers.write.parquet(f"{self.folder}/heads", compression="zstd")
        num_buckets = shuffle_partitions(payloads)
        with self._table_name() as table_name:
            writer = deduplicated.write.format("parquet").bucketBy(
                num_buckets, "digest"
            )
            writer.saveAsTable(
                table_name, path=self._payloads_path(), compression="zstd"
            )
        storage.write_marker(
            self.spark, f"{self.folder}/_ARCHIVE", {"buckets": num_buckets}
        )

    def heads(self) -> DataFrame:
        """Read all records without their payloads."""
        return self.spark.read.parquet(f"{self.folder}/heads")

    def payloads(self) -> DataFrame:
        """Read each distinct ``payload`` with its ``digest``."""
        num_buckets = int(
            storage.read_marker(self.spark, f"{self.folder}/_ARCHIVE")["buckets"]
        )
        location = self._payloads_path().replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (digest binary, payload binary) USING parquet "
                f"CLUSTERED BY (digest) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def records(self) -> DataFrame:
        """The records as they were stored. A missing or altered payload fails the read."""
        headers = self.heads()
        payloads = self.payloads()
        digest = F.col("digest")
        keyed_headers = headers.filter(digest.isNotNull())
        skew = SkewProfile(keyed_headers, "digest")
        if (num_salts := skew.salts("digest")) is None:
            joined = keyed_headers.join(payloads, "digest", "left")
        else:
            # Shuffle only the few payloads with hot keys; the rest use the bucketed join.
            unskewed = keyed_headers.filter(num_salts == 1).join(
                payloads, "digest", "left"
            )
            hot_payloads = payloads.filter(num_salts > 1)
            skewed = lookup(
                keyed_headers.filter(num_salts > 1),
                hot_payloads,
                "digest",
                "left",
                skew,
            )
            joined = unskewed.unionByName(skewed)
        integrity_error = _raise_digest_error("Missing or altered payload")
        payload = F.col("payload")
        verified = F.when(content_address(payload) == digest, payload).otherwise(
            integrity_error
        )
        header_only = headers.filter(digest.isNull()).withColumn("payload", F.lit(b""))
        return header_only.unionByName(joined.withColumn("payload", verified)).drop(
            "digest"
        )

    def _payloads_path(self) -> str:
        """Return the fully qualified path; the catalog resolves relative ones in the warehouse."""
        file_system, path = storage.locate(self.spark, f"{self.folder}/payloads")
        return file_system.makeQualified(path).toString()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark tracks bucketing only in its catalog.

        The table is dropped on exit, but its data files are retained.
        """
        table_name = f"payloads_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
