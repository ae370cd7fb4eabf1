"""Test that the manifest prevents reading item sets that are incomplete or mix two runs."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support.runs import create_run
from tests.support.site import Site
from tests.support.spark import create_df, collect_rows
from tidegate.sinks import item_sets
from tidegate.sinks.item_sets import (
    IncompleteItemSetsError,
    read_item_sets,
    write_item_sets,
)

CANDIDATES_SCHEMA = "qid string, usage_count long, log_ts long, username string, state string, action string"


def to_add(spark, *qids):
    rows = [(qid, 500, None, None, "unprotected", "add") for qid in qids]
    return create_df(spark, rows, CANDIDATES_SCHEMA)


def test_rejects_item_sets_from_mixed_runs_until_write_completes(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_write_tsv = item_sets.write_tsv
    with pytest.raises(IncompleteItemSetsError, match="no manifest"):
        read_item_sets(spark, output_dir)
    first_write = write_item_sets(to_add(spark, "Q1"), output_dir)

    def failing_write_tsv(df, path):
        if not path.endswith("to_add"):
            raise OSError("lost")
        original_write_tsv(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(item_sets, "write_tsv", failing_write_tsv)
        write_item_sets(to_add(spark, "Q2"), output_dir)
    with pytest.raises(
        IncompleteItemSetsError, match="to_add are not those of the manifest"
    ):
        read_item_sets(spark, output_dir)

    second_write = write_item_sets(to_add(spark, "Q2", "Q\n3"), output_dir)
    item_sets_df = read_item_sets(spark, output_dir, second_write, count_rows=True)
    assert set(collect_rows(item_sets_df, "set_name", "qid")) == {
        ("to_add", "Q2"),
        ("to_add", "Q\n3"),
    }
    with pytest.raises(IncompleteItemSetsError, match="Another run has replaced"):
        read_item_sets(spark, output_dir, first_write)


def test_detects_corrupt_data_file_or_manifest(spark, tmp_path):
    write_item_sets(to_add(spark, "Q1", "Q2"), str(tmp_path))
    for checksum in tmp_path.rglob(".*.crc"):
        checksum.unlink()
    # Simulate corruption: merge two rows into one line, then truncate the files.
    (part_file,) = (tmp_path / "to_add").glob("part-*")
    part_file.write_text(part_file.read_text().replace("\t500\nQ2", "-500-Q2"))
    with pytest.raises(IncompleteItemSetsError, match="should have 2 rows"):
        read_item_sets(spark, str(tmp_path), count_rows=True)
    for file, message in [
        (part_file, "not those of"),
        (tmp_path / "_MANIFEST.json", "cut off"),
    ]:
        file.write_text(file.read_text()[:-3])
        with pytest.raises(IncompleteItemSetsError, match=message):
            read_item_sets(spark, str(tmp_path))


def test_completed_run_view_rejects_item_sets_from_next_run(spark, tmp_path):
    run = create_run(spark, Site().item(1, 600), tmp_path)
    run.execute()
    assert collect_rows(run.outputs.view().item_sets(), "set_name") == {("to_add",): 1}
    replace(run, run_time=run.run_time + timedelta(weeks=1)).decide()
    with pytest.raises(IncompleteItemSetsError, match="Another run has replaced"):
        run.outputs.view().item_sets()
