"""End-to-end CLI tests, from input files to reports."""

import json
import re
from pathlib import Path

import pytest

from tests.comparing import assert_dataframes_equal
from vialmark.cli import main
from vialmark.jobs.queries import nightly_refresh
from vialmark.monitoring.queries import last_success
from vialmark.sources.warehouse import LOG, SNAPSHOT


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and JSON report."""

    def run_command(*args):
        exit_code = main([str(arg) for arg in args], spark)
        stdout = capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout else None

    return run_command


def test_refresh_adopts_existing_tables(run, spark, sample, warehouse):
    exit_code, report = run(
        *("refresh", "--feed", f"{sample.path}/drug_price_feed.parquet"),
        *("--warehouse", warehouse.path, "--run-time", "2025-01-01 02:00"),
        *("--adopt", "snapshot", f"{sample.path}/stored_snapshot.parquet"),
        *("--adopt", "history", f"{sample.path}/stored_history.parquet"),
    )
    assert (exit_code, report["status"]) == (0, "COMPLETED")
    assert_dataframes_equal(
        warehouse.table(SNAPSHOT).read(), nightly_refresh(spark, sample.path)
    )

    exit_code, preview = run("clean-up", "--warehouse", warehouse.path, "--dry-run")
    assert (exit_code, preview["rows_to_delete"]) == (0, 0)


def test_verify_fails_until_tables_are_refreshed(run, sample, warehouse):
    job_args = (
        "--feed",
        f"{sample.path}/drug_price_feed.parquet",
        "--warehouse",
        warehouse.path,
    )
    assert [
        run(command, *job_args)[0] for command in ("verify", "refresh", "verify")
    ] == [1, 0, 0]
    entry = last_success(warehouse.spark, warehouse.path).first()
    assert entry.message.startswith("Run 1: All 24")


def test_failed_job_is_logged_and_exits_with_code_1(run, warehouse, tmp_path):
    feed_path = tmp_path / "feed.parquet"
    feed_path.write_bytes(b"made unreadable for the test")
    assert run("refresh", "--feed", feed_path, "--warehouse", warehouse.path) == (
        1,
        None,
    )
    entries = warehouse.table(LOG).read().collect()
    assert {entry.status for entry in entries} == {"STARTED", "FAILED"}


def test_missing_feed_is_logged_as_failure(run, warehouse, tmp_path):
    assert (
        run("refresh", "--feed", tmp_path / "nowhere", "--warehouse", warehouse.path)[0]
        == 1
    )
    assert warehouse.table(LOG).read().first().status == "FAILED"


def test_rejects_unknown_names_and_ids(run, sample, warehouse):
    warehouse_args = ("--warehouse", warehouse.path)
    assert run("clean-up", *warehouse_args, "--adopt", "snapshoot", sample.path)[0] == 1
    assert (
        run("close-run", *warehouse_args, "--run-id", 9, "--status", "FAILED")[0] == 1
    )
    assert run("query", "orphans", "--data", sample.path)[0] == 1


def test_named_queries_can_be_listed_and_written(run, spark, sample, tmp_path):
    assert "orphan_codes" in run("queries")[1]
    output_path = tmp_path / "orphans"
    assert run(
        "query", "orphan_codes", "--data", sample.path, "--output", output_path
    ) == (0, None)
    assert spark.read.parquet(str(output_path)).count() == 2
