"""Tests for shared scratch storage, marker files and concurrent actions."""

from types import SimpleNamespace

import pytest

from tidegate import storage
from tidegate.session import run_concurrently


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        storage.new_scratch_path(session, "step") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/tidegate/step-")
    assert first_path != second_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(mock_cluster_session({}), "step")


def test_marker_is_written_only_once(spark, tmp_path):
    path = str(tmp_path / "step" / "_DONE")
    storage.write_marker(spark, path, {"name": "湖", "id": 2**40})
    with pytest.raises(OSError, match="another job"):
        storage.write_marker(spark, path, {})
    assert storage.read_marker(spark, path) == {"name": "湖", "id": 2**40}
    (tmp_path / "unfinished").mkdir()
    assert storage.list_marked_folders(spark, str(tmp_path), "_DONE") == ["step"]


def test_temp_table_scope_removes_only_tables_created_in_scope(spark):
    def create_materialized_file():
        return storage.materialize(spark.range(3), "step").inputFiles()[0]

    existing_path = create_materialized_file()
    with storage.temp_table_scope(spark):
        scoped_paths = [
            create_materialized_file(),
            *run_concurrently(spark, create_materialized_file),
        ]
        assert all(storage.exists(spark, path) for path in scoped_paths)
    assert [storage.exists(spark, path) for path in (existing_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_concurrent_actions_inherit_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "weekly")
    try:
        job_groups = run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["weekly"]


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(7).count())
        )
    assert counts == [7]
