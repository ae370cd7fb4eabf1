"""Reading and writing WARC files (ISO 28500).

A DataFrame holds each record's raw bytes in ``head`` and ``payload``. The head is the WARC header
plus, for an HTTP message, the HTTP header. A full record is the head, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.storage import locate

RECORD_END = b"\r\n\r\n"

_READ_COLUMNS = ("file", "position", "head", "payload")
_BATCH_BYTES = 1 << 22
_GZIP_LEVEL = 3
_RENAMING_THREADS = 8
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\n\r?\n")


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(
        F.make_valid_utf8(head.cast("string")), RECORD_END.decode(), 1
    )
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def write_warc(
    df: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    bytes_per_file: int = 1 << 25,
) -> None:
    """Write ``df`` to a new ``output_dir`` as ``.warc.gz`` files, with one gzip member per record.

    Each file stays within both limits, unless it holds a single oversized record.
    """
    records_df = df.select(
        F.concat("head", "payload", F.lit(RECORD_END)).alias("record")
    )
    serialize = partial(
        _serialize_files, max_records=records_per_file, max_bytes=bytes_per_file
    )
    # Spark's text writer commits files safely. Its line separator restores the final zero byte.
    writer = (
        records_df.mapInArrow(serialize, "file binary")
        .select(F.col("file").cast("string"))
        .write
    )
    writer.options(lineSep="\0", compression="none", maxRecordsPerFile=1).text(
        output_dir
    )

    file_system, output_path = locate(df.sparkSession, output_dir)

    def rename_part_file(status: JavaObject) -> None:
        path = status.getPath()
        if (name := path.getName()).endswith(".txt"):
            target = path.getParent().suffix(f"/{name.removesuffix('.txt')}.warc.gz")
            if not file_system.rename(path, target):
                raise OSError(f"Could not rename {name} in {output_dir}")

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename_part_file, file_system.listStatus(output_path)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload``, with its ``file`` and zero-based ``position``.

    Files may be uncompressed or gzipped. A task holds one raw file at a time, which Spark limits to
    2 GB. A corrupt file fails the read with an error naming the file; no record is skipped.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    schema = "file string, position long, head binary, payload binary"
    return files_df.select("path", "content").mapInArrow(_parse_files, schema)


def _serialize_files(
    batches: Iterable[pa.RecordBatch], max_records: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the gzipped content of each output file, without its final zero byte."""

    def build_file(members: list[bytes]) -> pa.RecordBatch:
        # A gzip member ends with the most significant byte of its uncompressed size, which is
        # nonzero from 16 MB up. In that case, append an empty member so the file ends in zero.
        padding = [gzip.compress(b"", mtime=0)] if members[-1][-1] else []
        return pa.record_batch({"file": [b"".join(members + padding)[:-1]]})

    members, size = [], 0
    for record in (record for batch in batches for record in batch["record"]):
        member = gzip.compress(record.as_py(), _GZIP_LEVEL, mtime=0)
        if members and (len(members) >= max_records or size + len(member) > max_bytes):
            yield build_file(members)
            members, size = [], 0
        members.append(member)
        size += len(member)
    if members:
        yield build_file(members)


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(dict(zip(_READ_COLUMNS, map(pa.array, zip(*rows)))))

    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data[:2] == b"\x1f\x8b"
                else io.BytesIO(data)
            )
            try:
                for position, (head, payload) in enumerate(_iter_records(stream)):
                    rows.append((path, position, head, payload))
                    if (size := size + len(head) + len(payload)) >= _BATCH_BYTES:
                        yield build_batch(rows)
                        rows, size = [], 0
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error
    if rows:
        yield build_batch(rows)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a version")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if (
            len(block) < int(length_match[1])
            or stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError("a record does not end where its Content-Length says")
        payload_start = 0
        if _HTTP_CONTENT_TYPE.search(header):
            payload_start = (
                match.end() if (match := _BLANK_LINE.search(block)) else len(block)
            )
        yield header + block[:payload_start], block[payload_start:]
