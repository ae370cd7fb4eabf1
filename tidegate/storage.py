"""Read and write tables and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Paths of the tables materialized in the active ``temp_table_scope``, if any.
_temp_table_paths: ContextVar[list[str] | None] = ContextVar("passing", default=None)

_CLAIM = "claim.json"


class FileInfo(NamedTuple):
    """A file's ``size`` in bytes and last ``modified`` time in epoch milliseconds."""

    size: int
    modified: int


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new location in the folder that the cluster shares through ``spark.checkpoint.dir``."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tidegate/{label}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegate-"))
    return sc.getCheckpointDir()


def store(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to ``path`` as Parquet and return a DataFrame that reads it back.

    The ``partition_by`` columns allow partition pruning and come last in the returned schema.
    """
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``frame`` once into a table on shared storage that is deleted when Spark exits.

    The table survives executor loss and truncates the lineage. Unlike a checkpoint, it supports
    column pruning and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(frame.sparkSession, label)
    materialized_df = store(frame, path, partition_by)
    fs, hadoop_path = locate(frame.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    if (temp_paths := _temp_table_paths.get()) is not None:
        temp_paths.append(path)
    return materialized_df


@contextmanager
def temp_table_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables created by :func:`materialize` within this context when it exits.

    Without this, a long-running stream would accumulate temporary tables from every micro-batch.
    """
    temp_paths: list[str] = []
    token = _temp_table_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = locate(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of directories in ``parent`` with a file matching ``marker``."""
    fs, pattern = locate(spark, f"{parent}/*/{marker}")
    statuses = fs.globStatus(pattern) or []
    return sorted({status.getPath().getParent().getName() for status in statuses})


def list_data_files(spark: SparkSession, folder: str) -> dict[str, FileInfo]:
    """Return metadata for the files that Spark would read at ``folder``, keyed by name.

    ``folder`` may also be a single file or a path that does not exist.
    """
    fs, hadoop_path = locate(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {
        name: FileInfo(status.getLen(), status.getModificationTime())
        for status in statuses
        if not (name := status.getPath().getName()).startswith(("_", "."))
    }


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Atomically write a JSON marker file to record that a step is complete."""
    fs, hadoop_path = locate(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    write_json(spark, staging_path.toString(), content)
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise OSError(f"Could not write {path}; is another job using the same output?")


def claim(spark: SparkSession, path: str, content: dict[str, Any]) -> bool:
    """Atomically write ``content`` to ``path`` if absent, and return whether the claim succeeded.

    Only one concurrent claim can succeed. A claim is a single-file directory renamed into place:
    renaming a file could overwrite a competing claim, whereas renaming a directory either fails or
    nests it inside the existing one. This requires atomic directory renames, as provided by HDFS
    and POSIX file systems.
    """
    fs, hadoop_path = locate(spark, path)
    claim_id = uuid.uuid4().hex
    staging_path = hadoop_path.suffix(f".{claim_id}")
    write_json(
        spark,
        f"{staging_path.toString()}/{_CLAIM}",
        {"mark": claim_id, "content": content},
    )
    if not fs.exists(hadoop_path):
        fs.rename(staging_path, hadoop_path)
    if read_marker(spark, f"{path}/{_CLAIM}")["mark"] == claim_id:
        return True
    for cleanup_path in (
        staging_path,
        hadoop_path.suffix(f"/{staging_path.getName()}"),
    ):
        fs.delete(cleanup_path, True)
    return False


def read_claim(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the content of the successful :func:`claim` at ``path``."""
    return read_marker(spark, f"{path}/{_CLAIM}")["content"]


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file in place."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_marker` or :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
