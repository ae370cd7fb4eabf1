"""Read and write the manually maintained list of legacy protections.

The list is a headerless TSV of item ID, log ID and protecting account. Each line is one record,
terminated by LF or CRLF, so large files are splittable and a malformed line never affects the next.
Empty or missing fields are null. Quoted fields escape quotes by doubling them and may use ``\\t``,
``\\n``, ``\\r`` and ``\\\\``; unquoted fields are read verbatim.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.schemas import LEGACY_PROTECTIONS

_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", '"': '""'}
_NEEDS_QUOTES_PATTERN = r'\A\z|[\t\n\r"\uFEFF]'
_FIELD_PATTERN = r'(?:"(?:[^"\t]++|"")*+"|(?!")[^\t]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:\t(?:-?[0-9]+)?(?:\t{_FIELD_PATTERN})?)?\z"


def read_legacy_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the list's entries, skipping empty and malformed lines (:func:`bad_legacy_lines`)."""
    qid, log_id, admin_name = _fields()
    valid_df = spark.read.text(path).filter(_is_valid_line() & (F.col("value") != ""))
    columns = _unquote_field(qid), log_id.try_cast("long"), _unquote_field(admin_name)
    return valid_df.select(*columns).toDF(*LEGACY_PROTECTIONS.names)


def bad_legacy_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return lines with extra fields, a non-numeric log ID or an unclosed quote."""
    invalid_df = spark.read.text(path).filter(~_is_valid_line())
    return invalid_df.select(
        F.col("_metadata.file_name"), F.col("value").alias("bad_line")
    )


def write_legacy_list(entries_df: DataFrame, path: str) -> None:
    """Write ``entries_df`` in the legacy format, escaping values so that they round-trip."""
    fields = (
        _quote_field(F.col(name).cast("string")) for name in LEGACY_PROTECTIONS.names
    )
    entries_df.select(F.concat_ws("\t", *fields)).write.text(path)


def _fields() -> list[Column]:
    return [F.nullif(F.get(F.split("value", "\t"), i), F.lit("")) for i in range(3)]


def _is_valid_line() -> Column:
    log_id = _fields()[1]
    return F.col("value").rlike(_LINE_PATTERN) & (
        log_id.isNull() | log_id.try_cast("long").isNotNull()
    )


def _quote_field(value: Column) -> Column:
    escaped = _replace_all(value, [("\\", "\\\\"), *_ESCAPES.items()])
    quoted = F.when(
        value.rlike(_NEEDS_QUOTES_PATTERN), F.concat(F.lit('"'), escaped, F.lit('"'))
    )
    return F.coalesce(quoted, value, F.lit(""))


def _unquote_field(field: Column) -> Column:
    segments = F.split(F.substr(field, F.lit(2), F.length(field) - 2), r"\\\\")
    replacements = [(escape, character) for character, escape in _ESCAPES.items()]
    unescaped = F.transform(
        segments, lambda segment: _replace_all(segment, replacements)
    )
    return F.when(field.startswith('"'), F.array_join(unescaped, "\\")).otherwise(field)


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
