"""Parquet tables partitioned by run, date or month, with partition-level overwrites."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate import storage


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by ``column``."""

    spark: SparkSession
    path: str
    column: str
    schema: StructType | str

    def replace(self, value: object, rows: DataFrame) -> DataFrame:
        """Overwrite the partition for ``value`` with ``rows``, even if empty, and read it back."""
        data_columns = [name for name in self._declared().names if name != self.column]
        rows.select(*data_columns).write.mode("overwrite").parquet(self._folder(value))
        return self.read(value)

    def replace_all_in(self, rows: DataFrame, *, few_values: bool = False) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Unless ``few_values`` is set, rows are first rebalanced by the partition column to avoid
        one small file per task and partition. A large partition is still split across tasks.
        """
        if not few_values:
            rows = rows.hint("rebalance", self.column)
        writer = rows.write.partitionBy(self.column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def stored_values(self) -> list[str]:
        """Return the existing partition values as strings."""
        folders = storage.list_marked_folders(self.spark, self.path, "*.parquet")
        return [name.removeprefix(f"{self.column}=") for name in folders]

    def read(self, value: object | None = None) -> DataFrame:
        """Read one partition, or all by default. A table that was never written reads as empty."""
        schema = self._declared()
        reader = self.spark.read.schema(schema)
        if value is not None:
            rows = reader.option("basePath", self.path).parquet(self._folder(value))
        else:
            rows = reader.parquet(
                *([self.path] if storage.exists(self.spark, self.path) else [])
            )
        return rows.select(*schema.names)

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.column}={value}"

    def _declared(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
