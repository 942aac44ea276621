"""Tests for the daily cycle, its backups and downstream reads of the tables it writes."""

import pytest
from pyspark.sql.functions import raise_error

from tests.comparing import assert_dataframes_equal, collect_sorted_rows
from tests.made_up_tables import make_feed_row
from tests.worked_example import FIRST_RUN, SECOND_RUN
from vialmark.cli import main
from vialmark.jobs import cycle, report_tables
from vialmark.plans.queries import aligned_series
from vialmark.quality.reconciliation import ChecksFailed
from vialmark.reports import queries as reports
from vialmark.sources.warehouse import CONSOLIDATED, LOG, SERIES, UNIFIED, Warehouse

YESTERDAY_FEED_ROWS = [
    make_feed_row(code, "April.2024", asp="5", asp_override="5")
    for code in ("J1", "J2", "J2")
]
TODAY_FEED_ROWS = [
    *YESTERDAY_FEED_ROWS,
    make_feed_row("J3", "July.2024", asp="7", asp_override="7"),
]


@pytest.fixture(scope="module")
def built_once(spark, feed_of, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("cycle")))
    cycle.daily_cycle(feed_of(YESTERDAY_FEED_ROWS), warehouse, FIRST_RUN)
    return warehouse


@pytest.fixture
def built(built_once):
    """Yield the warehouse built by yesterday's cycle and restore its cycle tables on teardown."""
    backup = built_once.back_up(cycle.CYCLE_TABLES)
    yield built_once
    built_once.restore(backup)


def collect_cycle_tables(warehouse):
    return {
        name: collect_sorted_rows(df)
        for name, df in warehouse.read(cycle.CYCLE_TABLES).items()
    }


def test_failed_quality_check_leaves_tables_unchanged(built, feed_of, monkeypatch):
    tables_before = collect_cycle_tables(built)
    stale_df = built.table(CONSOLIDATED).read()
    monkeypatch.setattr(report_tables, "consolidated_drugs", lambda feed_df: stale_df)
    with pytest.raises(ChecksFailed, match="'consolidated_codes_missing': 1"):
        cycle.daily_cycle(feed_of(TODAY_FEED_ROWS), built, SECOND_RUN)
    assert collect_cycle_tables(built) == tables_before
    cycle_log_df = built.table(LOG).read().filter("refresh_type = 'daily_cycle'")
    assert collect_sorted_rows(cycle_log_df.select("id", "status"))[-1][1] == "FAILED"


def test_failed_series_build_publishes_no_report_tables(built, feed_of, monkeypatch):
    tables_before = collect_cycle_tables(built)
    failing_df = (
        built.table(UNIFIED).read().filter(raise_error("bad block").cast("boolean"))
    )
    monkeypatch.setattr(report_tables, "unified_history", lambda prices: failing_df)
    with pytest.raises(Exception, match="bad block"):
        report_tables.rebuild_report_tables(feed_of(TODAY_FEED_ROWS), built, SECOND_RUN)
    assert collect_cycle_tables(built) == tables_before


def test_reports_run_on_built_warehouse_without_feed(spark, built):
    assert reports.pricing_table(spark, built.path).count() == 2
    assert reports.drug_history(spark, built.path, "J2").count() == 1
    assert_dataframes_equal(
        aligned_series(spark, built.path), built.table(UNIFIED).read()
    )
    report_args = ["report", "quarterly_trend", "--warehouse", built.path]
    assert (main([*report_args, "--code", "J1"], spark), main(report_args, spark)) == (
        0,
        1,
    )


def test_audit_detects_missing_extra_and_modified_rows(spark, built, feed_of, tmp_path):
    feed_of(YESTERDAY_FEED_ROWS).write.parquet(feed_path := str(tmp_path / "feed"))
    job_args = ["--feed", feed_path, "--warehouse", built.path]
    assert main(["audit-reports", *job_args], spark) == 0

    built.table(CONSOLIDATED).rewrite(lambda df: df.replace("J1", "J0", "hcpcs_code"))
    built.table(SERIES["asp"]).rewrite(lambda df: df.distinct())
    built.table(UNIFIED).rewrite(lambda df: df.replace("Q22024", "q22024"))
    assert [
        main([command, *job_args], spark) for command in ("audit-reports", "verify")
    ] == [1, 1]
    assert collect_sorted_rows(built.table(report_tables.AUDIT_FINDINGS).read()) == [
        ("asp_series", "J2", "different", 1, 2),
        ("consolidated", "J0", "surplus", 1, 0),
        ("consolidated", "J1", "missing", 0, 1),
        ("unified", "J1", "different", 1, 1),
        ("unified", "J2", "different", 1, 1),
    ]


def test_restore_rejects_unknown_backup(spark, warehouse):
    assert main(["restore", "--warehouse", warehouse.path], spark) == 1
