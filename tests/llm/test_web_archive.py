"""Tests for WARC I/O and the content-addressed archive. The corrupt files are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_columns_match_sql, with_junk_columns, write_tables
from tests.support.spark import create_df, get_executed_plan, collect_rows
from tidegate.llm.content_archive import ContentArchive, content_address
from tidegate.llm.page_archive import archive_pages, list_pages, restore_pages
from tidegate.llm.queries import archived_pages
from tidegate.llm.tables import SCHEMAS
from tidegate.llm.warc_files import read_warc, write_warc
from tidegate.sql_statements import build_statement

RECORDS_SCHEMA = "head binary, payload binary"
ADVERSARIAL_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0😀"
EDGE_CASE_PAGES = [
    *((n, f"http://example.org/{n}", "é" * 500) for n in (3, 1, 2)),
    *((n, "http://example.org/small", "x" * 999) for n in (4, 5)),
    (6, None, None),
    (7, "http://example.org/a b\r\nWARC-Type: revisit", ""),
    (8, "http://example.org/ü", ADVERSARIAL_PAYLOAD),
    (9, "http://example.org/long", "long " * 400_000),
]
# Covers duplicate responses, revisits and small pages, a tie for the largest ID, and null IDs.
DUPLICATE_PAGES = [
    *EDGE_CASE_PAGES[:5] * 2,
    (3, "http://example.org/tie", "é" * 500),
    *((None, f"http://example.org/no-id/{n}", "y" * 1000) for n in (1, 2)),
]


def make_warc_record(record_type, block, content_type="text/plain"):
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nContent-Type: {content_type}\r\nX-Odd: \xff\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode("latin-1")
        + block
        + b"\r\n\r\n"
    )


def read_gzip_members(directory):
    """Yield each decompressed gzip member of every .warc.gz file in the directory."""
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.mark.usefixtures("as_on_a_cluster")
def test_archive_round_trips_records_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n"
    responses = [f"HTTP/1.0 200 OK\nX: {n}\n\n".encode() + body for n in range(300)]
    originals = [
        make_warc_record("response", block, "application/http") for block in responses
    ]
    originals += [
        make_warc_record("warcinfo", b"a: b\r\n\r\nc"),
        make_warc_record("metadata", b""),
        originals[0],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(originals[:100]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[100:]))
    )

    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store(with_junk_columns(read_warc(spark, str(tmp_path)), "digest", "check"))
    assert archive.payloads().count() == 3
    restored_df = archive.records()
    sorted_rows = restored_df.orderBy(F.desc("file"), "position").collect()
    assert [
        row["head"] + row["payload"] + b"\r\n\r\n" for row in sorted_rows
    ] == originals
    partition_counts = collect_rows(
        restored_df, F.spark_partition_id(), F.length("payload")
    )
    assert max(partition_counts.values()) < len(originals) / 2

    write_warc(restored_df, str(tmp_path / "out"), records_per_file=20)
    assert Counter(read_gzip_members(tmp_path / "out")) == Counter(originals)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_restore_shuffles_only_headers(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.store(
        create_df(spark, [(b"a", b"1"), (None, b"2"), (b"c", None)], RECORDS_SCHEMA)
    )
    assert get_executed_plan(archive.records()).count("Exchange") == 1
    assert collect_rows(archive.records()) == {
        (b"a", b"1"): 1,
        (b"", b"2"): 1,
        (b"c", b""): 1,
    }


def test_read_fails_on_missing_or_altered_payload(spark, tmp_path, monkeypatch):
    records_df = create_df(spark, [(b"head", b"payload")], RECORDS_SCHEMA)
    headers_df = records_df.select(
        "head", content_address(F.col("payload")).alias("digest")
    )
    archive = ContentArchive(spark, str(tmp_path))
    archive.store_parts(headers_df, records_df.limit(0))
    with pytest.raises(Exception, match="Missing or altered payload"):
        archive.records().collect()
    altered_df = headers_df.select("digest", F.lit(b"altered").alias("payload"))
    monkeypatch.setattr(ContentArchive, "payloads", lambda _: altered_df)
    with pytest.raises(Exception, match="Missing or altered payload"):
        archive.records().collect()


@pytest.mark.parametrize(
    "content",
    [
        b"not a record",
        make_warc_record("resource", b"cut off")[:-8],
        gzip.compress(make_warc_record("a", b"b"))[:-9],
    ],
)
def test_corrupt_file_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match="damaged.warc is not a sound WARC file"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_record_larger_than_16_mb(spark, tmp_path):
    record = make_warc_record("resource", b"x" * 17_000_000)
    write_warc(
        create_df(spark, [(record[:-4], b"")], RECORDS_SCHEMA), str(tmp_path / "out")
    )
    assert b"".join(read_gzip_members(tmp_path / "out")) == record


def test_splits_output_files_at_size_limit(spark, tmp_path):
    records = [
        make_warc_record("resource", Random(n).randbytes(30_000)) for n in range(10)
    ]
    records_df = create_df(
        spark, [(record[:-4], b"") for record in records], RECORDS_SCHEMA
    ).coalesce(1)
    write_warc(records_df, str(tmp_path / "out"), bytes_per_file=100_000)
    file_sizes = [path.stat().st_size for path in (tmp_path / "out").glob("*.warc.gz")]
    assert len(file_sizes) == 4 and max(file_sizes) <= 100_000
    assert Counter(read_gzip_members(tmp_path / "out")) == Counter(records)


def test_archived_pages_match_reference(spark, tmp_path):
    payloads = {
        page_id: (html or "").encode() for page_id, _, html in sorted(EDGE_CASE_PAGES)
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = Counter()
    for page_id, payload in payloads.items():
        canonical_id = canonical_ids.get(payload, page_id)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        ] += 1
    result_df = archived_pages(spark, write_tables(tmp_path, pages=EDGE_CASE_PAGES))
    assert collect_rows(result_df, *result_df.columns[:5]) == expected


def test_edge_case_pages_round_trip_as_valid_warc_records(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[0],
        (None, "http://example.org/", "é" * 500),
    ]
    pages_df = with_junk_columns(
        create_df(spark, rows, SCHEMAS["pages"]), "digest", "payload", "head", "size"
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive_pages(pages_df, archive, datetime(2026, 1, 2, 3, 4, 5))
    write_warc(archive.records(), str(tmp_path / "out"))

    record_ids = set()
    for member in read_gzip_members(tmp_path / "out"):
        header, block = member[:-4].split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert fields["WARC-Date"] == "2026-01-02T03:04:05Z"
        assert int(fields["Content-Length"]) == len(block)
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        record_ids.add(fields["WARC-Record-ID"])
        payload = block.split(b"\r\n\r\n", 1)[1]
        if fields["WARC-Type"] == "revisit":
            assert (payload, fields["WARC-Refers-To-Target-URI"]) == (
                b"",
                "http://example.org/3",
            )
            payload = ("é" * 500).encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
    assert len(record_ids) == len(rows)

    records_df = read_warc(spark, str(tmp_path / "out"))
    expected = Counter((page_id, html or "") for page_id, _, html in rows)
    assert collect_rows(restore_pages(records_df), "page_id", "html") == expected
    orphan_revisits_df = list_pages(records_df.filter(F.length("payload") == 0)).filter(
        "record_type = 'revisit'"
    )
    assert collect_rows(orphan_revisits_df, "payload_bytes", "refers_to") == {
        (None, None): 3
    }


@pytest.mark.parametrize(
    "pages",
    [EDGE_CASE_PAGES, DUPLICATE_PAGES, [], None],
    ids=["odd", "repeated", "empty", "sample"],
)
def test_archived_pages_match_sql(spark, tmp_path, sample_dir, pages):
    data_dir = sample_dir if pages is None else write_tables(tmp_path, pages=pages)
    assert_columns_match_sql(
        archived_pages(spark, data_dir), build_statement("archived_pages"), data_dir
    )
