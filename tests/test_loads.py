"""Tests for loading and validation. The malformed titles and lines are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.support.site import LIST_DATE, Site, make_log_row
from tests.support.spark import create_df, collect_as_dict, collect_rows
from tidegate import schemas
from tidegate.plans import loads
from tidegate.plans.validation import InvalidInput, validate_usage, validate
from tidegate.sources.tables import Tables
from tidegate.sources.usage_files import parse_numbered_lines

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))


def make_event(log_id, month, title=b"Q1"):
    row = make_log_row(log_id, "protect", datetime(2026, month, 1), 1, "")
    return (*row[:6], title, *row[7:])


def test_reloading_month_overwrites_only_its_partition(spark, tmp_path):
    def load(rows, months=None):
        log_df = create_df(spark, rows, schemas.AUDIT_LOG)
        actors_df = create_df(spark, [], schemas.ACTORS)
        events_df = loads.load_log(log_df, actors_df, str(tmp_path), months)
        quarantined_df = spark.read.parquet(
            str(tmp_path / "quarantine" / "undecodable_title")
        )
        return collect_as_dict(events_df, "log_id", "title"), collect_as_dict(
            quarantined_df, "log_id", "log_title"
        )

    truncated_utf8 = "湖".encode()[:2]
    first_load = load(
        [
            make_event(1, 5, truncated_utf8),
            make_event(2, 6, truncated_utf8),
            make_event(3, 6),
        ]
    )
    assert first_load == (
        {1: None, 2: None, 3: "Q1"},
        {1: truncated_utf8, 2: truncated_utf8},
    )
    assert (tmp_path / "events" / "log_month=202605").is_dir()
    second_load = load(
        [make_event(4, 5), make_event(2, 6, b"Q2"), make_event(5, 7)], months=[202606]
    )
    assert second_load == ({1: None, 2: "Q2"}, {1: truncated_utf8})


def test_delivery_fully_overwrites_only_its_own_snapshots(spark, tmp_path):
    stored_rows = [
        (MAY, "Q1", 1),
        (MAY, "Q1", 2),
        (MAY, None, 3),
        (JUNE, "Q1", 4),
        (JUNE, "Q2", 5),
    ]
    files = {MAY: ["h", "Q1\t"], JUNE: ["h", "Q2\t6", "Q2\t7"], JULY: ["h", "Q3\t8"]}
    lines = [
        (str(day), line_no, day, text)
        for day, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    snapshots_df = create_df(spark, stored_rows, schemas.USAGE_SNAPSHOTS)
    delivery_df = parse_numbered_lines(create_df(spark, lines, schemas.USAGE_LINES))
    may_files = []
    for _ in range(2):
        loads.import_usage_snapshots(snapshots_df, str(tmp_path))
        may_files.append(set((tmp_path / "history" / f"snapshot_date={MAY}").iterdir()))
        loads.merge_delivery(delivery_df, str(tmp_path))
    loads.import_usage_snapshots(snapshots_df, str(tmp_path))

    assert collect_rows(loads.usage_history(spark, str(tmp_path)).read()) == Counter(
        [
            (MAY, "Q1", 2, "stored"),
            (JUNE, "Q2", 7, "delivery"),
            (JULY, "Q3", 8, "delivery"),
        ]
    )
    assert may_files[0] == may_files[1]
    bad_lines_df = spark.read.parquet(str(tmp_path / "quarantine" / "usage_bad_lines"))
    incomplete_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "usage_incomplete")
    )
    assert collect_rows(bad_lines_df, "bad_line") == {("Q1\t",): 1}
    assert collect_rows(incomplete_df, "usage_count") == {(3,): 1}


def test_strict_validation_quarantines_rows_before_raising(spark, tmp_path):
    counts = [5, 5, 5, 2, None]
    site = Site(usage_snapshots=[(LIST_DATE, "Q1", count) for count in counts])
    quarantine_dir = tmp_path / "quarantine"
    with pytest.raises(
        InvalidInput, match="usage_null_count: 1 rows, usage_repeated_key: 4 rows"
    ):
        validate(Tables(spark, site.write(tmp_path)), str(quarantine_dir), strict=True)
    duplicates_df = spark.read.parquet(
        str(quarantine_dir / "check_name=usage_repeated_key")
    )
    assert collect_as_dict(duplicates_df, "usage_count", "copies") == {
        5: 2,
        2: 1,
        None: 1,
    }


def test_validation_allows_same_item_in_multiple_snapshots(spark):
    validate_usage(
        create_df(spark, [(MAY, "Q1", 0), (JUNE, "Q1", 0)], schemas.USAGE_SNAPSHOTS)
    )
