"""Archive web pages as WARC records, deduplicating payloads with ``revisit`` records.

Edge cases: null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace in
a URL is percent-encoded so it cannot break a header. Every row, including duplicates, gets a record
with a unique id. Rows that tie for a payload's largest ``page_id`` are all responses, so no page
revisits itself. A null ``page_id`` ranks lowest. Each page is one record regardless of length, and
an empty table produces an empty archive. Other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions.log_fields import to_utc
from tidegate.llm.content_archive import ContentArchive, content_address
from tidegate.llm.warc_files import get_header_field
from tidegate.operators.joins import lookup
from tidegate.storage import materialize

RESPONSE, REVISIT = "response", "revisit"

# Smaller payloads are not deduplicated, since a revisit's longer header would offset the saving.
MIN_REVISIT_BYTES = 1000

# Columns that distinguish rows with the same payload, in sort key order.
_CAPTURE_COLUMNS = ("page_id", "url", "serial")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    archive: ContentArchive,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Store a record for each row (``page_id``, ``url``, ``html``) in a new ``archive``.

    When pages share a payload of at least ``min_revisit_bytes``, the one with the largest id is
    stored as a response and the others as revisits that refer to it.
    """
    payload = F.ifnull("html", F.lit("")).cast("binary")
    metadata = pages.select(
        "page_id",
        _escape_url_whitespace(F.ifnull("url", F.lit("about:blank"))).alias("url"),
        content_address(payload).alias("digest"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialize so that serial numbers stay stable across task retries.
    metadata = materialize(metadata, "pages")
    originals = (
        metadata.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct(*_CAPTURE_COLUMNS)).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    headers = lookup(
        metadata, materialize(originals, "originals"), "digest", "left"
    ).select(
        _build_record_headers(
            is_revisit, to_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")
        ).alias("head"),
        F.when(~is_revisit, F.col("digest")).alias("digest"),
    )
    archive.store_parts(headers, pages.select(payload.alias("payload")))


def list_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``url`` for each response or revisit.

    Size and SHA-1 are computed from the payload. A revisit uses the payload of its response, whose
    page id is in ``refers_to``. These values are null if the response is missing from ``records``.
    """
    stats = F.length("payload").cast("long").alias("bytes"), F.sha1("payload").alias(
        "digest"
    )
    return _resolve_revisits(records, F.struct(*stats)).select(
        "page_id",
        F.col("content.bytes").alias("payload_bytes"),
        F.col("content.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of each response or revisit."""
    html = F.make_valid_utf8(F.col("payload").cast("string"))
    return _resolve_revisits(records, html).select(
        "page_id", "url", F.col("content").alias("html")
    )


def _resolve_revisits(records: DataFrame, content: Column) -> DataFrame:
    """Parse the header fields and add ``content``, which revisits look up from their response."""
    header = F.col("head")
    is_revisit = F.col("record_type") == REVISIT
    parsed = records.select(
        get_header_field(header, "Page-ID").try_cast("long").alias("page_id"),
        get_header_field(header, "WARC-Target-URI").alias("url"),
        get_header_field(header, "WARC-Type").alias("record_type"),
        F.ifnull(
            get_header_field(header, "WARC-Refers-To"),
            get_header_field(header, "WARC-Record-ID"),
        ).alias("holder"),
        content.alias("content"),
    )
    parsed = materialize(parsed, "records")
    responses = parsed.filter(F.col("record_type") == RESPONSE)
    revisits = parsed.filter(is_revisit).drop("content")
    originals = (
        responses.join(revisits.select("holder").distinct(), "holder", "left_semi")
        .select("holder", "content", F.col("page_id").alias("refers_to"))
        .dropDuplicates(["holder"])
    )
    resolved_revisits = lookup(revisits, originals, "holder", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def _build_record_headers(is_revisit: Column, date: str) -> Column:
    http_header = F.format_string(_HTTP_HEADER, "size")
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original")),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.lit(date),
    }
    warc_header = _build_warc_header(
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": _record_id(F.struct(*_CAPTURE_COLUMNS)),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), _encode_base32(F.col("sha1"))
            ),
            **{
                name: F.when(is_revisit, value)
                for name, value in revisit_fields.items()
            },
            "Page-ID": F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        }
    )
    return F.concat(warc_header, http_header).cast("binary")


def _build_warc_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header from the non-null ``fields``."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _record_id(capture: Column) -> Column:
    """Derive a deterministic UUID from the materialized row, so task retries are idempotent."""
    key_columns = (capture[name].cast("string") for name in _CAPTURE_COLUMNS)
    row_hash = F.sha2(F.concat_ws(" ", F.hex("digest"), *key_columns), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(row_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _encode_base32(sha1: Column) -> Column:
    """Encode a 20-byte digest as RFC 4648 Base32, five bytes at a time."""
    groups = (
        F.conv(F.hex(F.substring(sha1, start, 5)), 16, 32) for start in range(1, 20, 5)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    letters = string.ascii_uppercase
    return F.translate(digits, string.digits + letters[:22], letters + "234567")


def _escape_url_whitespace(url: Column) -> Column:
    def percent_encode(text: Column, character: str) -> Column:
        return F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))

    return reduce(percent_encode, " \t\r\n", url)
