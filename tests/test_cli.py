"""Test the command-line interface."""

import gzip
import json

import pytest

from tests.support.site import (
    LIST_DATE,
    policy_cases,
    statistics_payload,
    subscriber_payload,
    write_rows,
)
from tests.support.spark import collect_as_dict, collect_rows
from tidegate import schemas
from tidegate.cli import main
from tidegate.plans.inputs import RunInputs
from tidegate.plans.loads import usage_history
from tidegate.plans.run import Run
from tidegate.policy import DEFAULT_RUN_TIME
from tidegate.sinks.outputs import OutputStore
from tidegate.sources.tables import Tables
from tidegate.streaming.event_log import AccountSessions

pytestmark = pytest.mark.usefixtures("spark")


def tidegate(*arguments):
    return main([str(argument) for argument in arguments])


@pytest.fixture
def tables(tmp_path):
    return policy_cases().write(tmp_path / "tables")


@pytest.fixture
def usage_folder(tmp_path):
    partition_dir = tmp_path / "usage" / "snapshot_date=2026-07-01"
    partition_dir.mkdir(parents=True)
    # The malformed last line is synthetic test data.
    text = "item\tpages\nQ1\t900\nQ2\t800\nQ4\t700\nQ13\t300\nQ17\tmany\n"
    (partition_dir / "usage.tsv.gz").write_bytes(gzip.compress(text.encode()))
    return partition_dir.parent


def test_run_reads_inputs_from_files(spark, tmp_path, tables, usage_folder):
    def write_jsonl(name, *records):
        timestamped_records = [
            {"fetched_at": "2026-07-01T00:00:00Z", **record} for record in records
        ]
        (tmp_path / name).write_text("\n".join(map(json.dumps, timestamped_records)))
        return tmp_path / name

    (tmp_path / "legacy.tsv").write_text("Q17\t170\tann\n")
    (tmp_path / "blacklist.json").write_text('[\n  "Q2"\n]\n')
    subscribers_path = write_jsonl(
        "subscribers.jsonl",
        {"response_id": 1, "qid": "Q1", "payload": subscriber_payload("Q1", "ab")},
        {"response_id": 2, "qid": "Q4", "payload": None},
    )
    statistics_path = write_jsonl(
        "statistics.jsonl", {"fetch_id": 1, "payload": statistics_payload(300)}
    )
    options = {
        "--tables": tables,
        "--output": tmp_path / "out",
        "--run-time": "2026-07-04T00:00:00+02:00",
        "--min-subscribers": 2,
        "--lift-limit": "off",
        "--usage": usage_folder,
        "--legacy": tmp_path / "legacy.tsv",
        "--blacklist": tmp_path / "blacklist.json",
        "--subscribers": subscribers_path,
        "--site-stats": statistics_path,
    }
    assert (
        tidegate("run", "--bare-blacklist", *(f"{k}={v}" for k, v in options.items()))
        == 0
    )

    outputs = OutputStore(spark, str(tmp_path / "out"))
    outcomes = collect_as_dict(outputs.decisions.read(20260703220000), "qid", "outcome")
    expected = {
        "Q1": "successful",
        "Q2": "blacklisted",
        "Q4": "belowsubscribedprojects",
    }
    assert outcomes.items() >= (expected | {"Q17": "successful"}).items()
    assert "Q13" not in outcomes
    summary = outputs.published().first()
    assert (summary.usage_source, summary.lift_limit) == (str(usage_folder), None)
    assert summary.qualifying_percent == 1.0
    for check_name in ("usage_bad_lines", "response_unusable"):
        assert spark.read.parquet(outputs.quarantine(check_name)).count() == 1


def test_same_command_resumes_interrupted_run(spark, tmp_path, tables):
    outputs = OutputStore(spark, str(tmp_path / "out"))
    interrupted_run = Run(
        RunInputs.from_tables(Tables(spark, tables)), outputs, DEFAULT_RUN_TIME
    )
    interrupted_run.decide()
    assert (
        tidegate("run", "--tables", tables, "--output", outputs.folder, "--ungated")
        == 1
    )
    assert tidegate("run", "--tables", tables, "--output", outputs.folder) == 0
    assert collect_rows(outputs.summaries.read(), "run_ts") == {
        (interrupted_run.run_ts,): 1
    }


def test_strict_run_rejects_duplicate_item_before_writing(tmp_path):
    site = policy_cases()
    site.usage_snapshots.append((LIST_DATE, "Q1", 3))
    tables = site.write(tmp_path / "tables")
    assert (
        tidegate("run", "--strict", "--tables", tables, "--output", tmp_path / "out")
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_strict_run_rejects_file_with_malformed_line(
    tmp_path, tables, usage_folder, caplog
):
    empty_file = tmp_path / "nothing"
    empty_file.touch()
    file_args = (
        "--usage",
        usage_folder,
        "--legacy",
        empty_file,
        "--blacklist",
        empty_file,
    )
    assert (
        tidegate(
            "run",
            "--strict",
            "--tables",
            tables,
            "--output",
            tmp_path / "o",
            *file_args,
        )
        == 1
    )
    assert "usage_bad_lines: 1 rows" in caplog.text


def test_merge_usage_load_log_and_validate_commands(
    spark, tmp_path, tables, usage_folder, capsys
):
    output_dir = tmp_path / "out"
    path_args = ("--tables", tables, "--output", output_dir)
    assert tidegate("merge-usage", *path_args, "--usage", usage_folder) == 0
    origins = collect_rows(usage_history(spark, str(output_dir)).read(), "origin")
    assert origins == {("stored",): 23, ("delivery",): 4}
    assert tidegate("load-log", *path_args, "--months", 202601) == 0
    assert spark.read.parquet(str(output_dir / "events")).count() == len(
        policy_cases().audit_log
    )
    assert (
        tidegate(
            "validate",
            "--strict",
            "--tables",
            tables,
            "--output",
            output_dir / "checks",
        )
        == 0
    )
    assert "restriction_unknown_page" in capsys.readouterr().out


def test_stream_processes_available_input(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    write_rows(inbox / "log.parquet", policy_cases().audit_log[:2], schemas.AUDIT_LOG)
    assert (
        tidegate("stream", "account-sessions", "--inbox", inbox, "--output", output_dir)
        == 0
    )
    assert collect_rows(
        AccountSessions(spark, str(inbox), str(output_dir)).result(), "protects"
    ) == {(2,): 1}


def test_listed_query_writes_result_to_parquet(spark, tmp_path, tables, capsys):
    assert tidegate("list") == 0
    assert "in_cooldown" in capsys.readouterr().out
    assert (
        tidegate(
            "query", "in_cooldown", "--tables", tables, "--output", tmp_path / "out"
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_as_dict(result_df, "qid", "usage_count") == {"Q11": 499, "Q12": 300}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("run --tables t --output o --lift-threshold 600", "must not be above"),
        (
            "run --tables t --output o --usage u",
            "needs --usage, --legacy and --blacklist",
        ),
        ("stream override-alerts --inbox i --output o", "needs --tables"),
    ],
)
def test_rejects_invalid_argument_combinations(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert message in capsys.readouterr().err
