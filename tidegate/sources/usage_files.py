"""Read usage snapshots delivered as gzipped TSV files with a header and item ID and count rows.

Each delivery is stored in ``<folder>/snapshot_date=<yyyy-mm-dd>/``. Files are read as text because
the CSV reader would skip whitespace-only lines, parse blank counts as null and lose the raw text of
malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidegate.operators.joins import lookup
from tidegate.storage import list_marked_folders, materialize

_DATE_PARTITION_PREFIX = "snapshot_date="

# An ID, a tab and a count. Up to 18 digits always fit in a 64-bit integer.
_VALID_LINE_PATTERN = r"\A[^\t]+\t[0-9]{1,18}\z"


def read_usage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all usage files under ``folder`` and parse them with :func:`parse_lines`."""
    return parse_lines(drop_headers(read_raw_usage_lines(spark.read, folder)))


def read_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the latest date partition that has files, even if they are header-only."""
    non_empty_dirs = list_marked_folders(spark, folder, "[^._]*")
    partition_paths = [
        f"{folder}/{name}"
        for name in non_empty_dirs
        if name.startswith(_DATE_PARTITION_PREFIX)
    ]
    return read_usage_files(spark, max(partition_paths, default=folder))


def parse_numbered_lines(usage_lines_df: DataFrame) -> DataFrame:
    """Parse usage files stored as a table with one numbered row per line, skipping headers."""
    return parse_lines(usage_lines_df.filter(F.col("line_no") > 1))


def read_raw_usage_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read all raw lines under ``folder`` as a batch or a stream, depending on ``reader``."""
    lines_df = reader.schema("line_text string").text(folder, recursiveFileLookup=True)
    return lines_df.select(
        "line_text", "_metadata.file_path", "_metadata.file_block_start"
    )


def drop_headers(raw_df: DataFrame) -> DataFrame:
    """Drop each file's first line, regardless of content, and add the file name and snapshot date.

    Lines from :func:`read_raw_usage_lines` are numbered in read order and materialized. Gzip files
    are not splittable, so this decompresses each file once and lets later steps run in parallel.
    """
    lines_df = materialize(
        raw_df.withColumn("line_id", F.monotonically_increasing_id()), "lines"
    )
    path = F.col("file_path")
    # The path is a URL. Escape plus signs so that url_decode does not turn them into spaces.
    file_name = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    snapshot_date = F.regexp_extract(
        path, f"/{_DATE_PARTITION_PREFIX}([^/]+)/[^/]+$", 1
    ).try_cast("date")
    missing_date_error = F.raise_error(
        F.concat(F.lit("A usage file lies in no date folder: "), path)
    )
    files_df = (
        lines_df.filter(F.col("file_block_start") == 0)
        .groupBy(path)
        .agg(F.min("line_id").alias("header_id"))
        .withColumns(
            {
                "file_name": file_name,
                "snapshot_date": F.ifnull(snapshot_date, missing_date_error),
            }
        )
    )
    data_lines_df = lookup(
        lines_df, materialize(files_df, "files"), "file_path"
    ).filter("line_id != header_id")
    return data_lines_df.select("file_name", "snapshot_date", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line into ``qid`` and ``usage_count``, or ``bad_line`` if malformed.

    Values are not trimmed or repaired, so a blank count is malformed and never treated as zero.
    """
    text, is_valid = F.col("line_text"), F.col("good")
    return (
        lines_df.filter(text != "")
        .withColumn("good", text.rlike(_VALID_LINE_PATTERN))
        .select(
            "file_name",
            "snapshot_date",
            F.when(is_valid, F.substring_index(text, "\t", 1)).alias("qid"),
            F.when(is_valid, F.substring_index(text, "\t", -1).try_cast("long")).alias(
                "usage_count"
            ),
            F.when(~is_valid, text).alias("bad_line"),
        )
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines in the usage snapshot schema."""
    return parsed_df.filter(F.col("bad_line").isNull()).select(
        "snapshot_date", "qid", "usage_count"
    )


def select_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file name and snapshot date."""
    invalid_df = parsed_df.filter(F.col("bad_line").isNotNull())
    return invalid_df.select("file_name", "snapshot_date", "bad_line")
