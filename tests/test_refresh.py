"""Test snapshot and history refreshes against the worked example."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.comparing import (
    assert_dataframes_equal,
    collect_sorted_rows,
    collect_as_strings,
)
from tests.made_up_tables import make_feed_row
from tests.worked_example import (
    APRIL_SNAPSHOT,
    FEED_ROWS,
    FIRST_RUN,
    HISTORY_ROWS,
    SECOND_RUN,
    SNAPSHOT_MEASURES,
)
from vialmark.jobs.refresh import (
    QuarterLoad,
    rebuild_snapshot,
    refresh_all,
    refresh_month,
)
from vialmark.monitoring import log_reports
from vialmark.quality.reconciliation import compute_refresh_checks
from vialmark.scratch import materialize
from vialmark.sources.warehouse import HISTORY, LOG, SNAPSHOT, Warehouse


@pytest.fixture
def feed(feed_of):
    return feed_of(FEED_ROWS)


def values(warehouse, spec):
    return warehouse.table(spec).read().drop("updated_date")


def collect_log_statuses(warehouse):
    return [
        status
        for _, status in collect_sorted_rows(
            warehouse.table(LOG).read().select("id", "status")
        )
    ]


def with_failing_column(feed, column):
    """Return the feed with a column that raises an error when evaluated."""
    return materialize(feed).withColumn(column, raise_error("bad block").cast("string"))


def assert_matches_worked_example(warehouse):
    assert collect_sorted_rows(values(warehouse, HISTORY)) == HISTORY_ROWS
    assert (
        collect_as_strings(values(warehouse, SNAPSHOT), *SNAPSHOT_MEASURES)
        == APRIL_SNAPSHOT
    )


def test_first_run_creates_tables_and_logs_each_quarter(feed, warehouse):
    report = refresh_all(feed, warehouse, FIRST_RUN)

    assert_matches_worked_example(warehouse)
    assert (report.status, report.quarters_processed) == ("COMPLETED", 3)
    assert (report.total_pricing_rows, report.total_historical_rows) == (7, 8)
    quarter_statuses = ["IN_PROGRESS", "COMPLETED_QUARTER"] * 3
    assert collect_log_statuses(warehouse) == [
        "STARTED",
        *quarter_statuses,
        "COMPLETED",
    ]
    log = warehouse.table(LOG).read()
    assert collect_sorted_rows(log_reports.quarters_done(log)) == [
        ("Q12024", 1, 3, 3),
        ("Q22024", 1, 3, 4),
        ("Q42023", 1, 1, 1),
    ]
    assert log_reports.open_runs(log).isEmpty()


def test_rerun_with_reordered_rows_changes_only_timestamps(feed, feed_of, warehouse):
    refresh_all(feed, warehouse, FIRST_RUN)
    first_snapshot = values(warehouse, SNAPSHOT)
    refresh_all(feed_of(FEED_ROWS[::-1]).repartition(5), warehouse, SECOND_RUN)

    assert_matches_worked_example(warehouse)
    assert_dataframes_equal(values(warehouse, SNAPSHOT), first_snapshot)
    for spec in (SNAPSHOT, HISTORY):
        assert set(
            collect_sorted_rows(warehouse.table(spec).read().select("updated_date"))
        ) == {(SECOND_RUN,)}


def test_incremental_refresh_matches_full_refresh(feed, warehouse):
    quarter_starts = [date(2023, 10, 1), date(2024, 1, 1), date(2024, 4, 1)]
    loads = [
        refresh_month(feed, warehouse, start, FIRST_RUN) for start in quarter_starts
    ]

    assert_matches_worked_example(warehouse)
    assert loads[-1] == QuarterLoad(date(2024, 4, 1), pricing_rows=3, historical_rows=4)


def test_new_quarter_replaces_snapshot_and_retains_history(feed, feed_of, warehouse):
    refresh_all(feed, warehouse, FIRST_RUN)
    refresh_all(
        feed_of([make_feed_row("J0004", "July.2024", asp_override="11")]),
        warehouse,
        SECOND_RUN,
    )

    snapshot = warehouse.table(SNAPSHOT).read()
    assert collect_as_strings(snapshot, "month_year", "asp_prev_quarter") == [
        ("July.2024", "10.0000")
    ]
    assert set(HISTORY_ROWS) < set(collect_sorted_rows(values(warehouse, HISTORY)))


def test_rerun_recovers_from_failure_between_writes(feed, warehouse):
    with pytest.raises(Exception, match="bad block"):
        refresh_all(with_failing_column(feed, "j_code_desc"), warehouse, FIRST_RUN)
    assert collect_sorted_rows(values(warehouse, HISTORY)) == HISTORY_ROWS
    assert warehouse.table(SNAPSHOT).read().isEmpty()
    assert collect_log_statuses(warehouse) == ["STARTED", "IN_PROGRESS", "FAILED"]

    refresh_all(feed, warehouse, SECOND_RUN)
    assert_matches_worked_example(warehouse)
    outcomes = log_reports.run_outcomes(warehouse.table(LOG).read())
    assert collect_sorted_rows(outcomes.select("started_at", "outcome")) == [
        (FIRST_RUN, "unfinished"),
        (SECOND_RUN, "completed"),
    ]


def test_failed_month_refresh_is_logged_with_its_date(feed, warehouse):
    with pytest.raises(Exception, match="bad block"):
        refresh_month(
            with_failing_column(feed, "payment_limit"),
            warehouse,
            date(2024, 4, 1),
            FIRST_RUN,
        )
    (entry,) = warehouse.table(LOG).read().collect()
    assert entry.status == "FAILED"
    assert "2024-04-01" in entry.message


def test_corrupted_snapshot_is_rebuilt_without_being_read(spark, feed, tmp_path: Path):
    corrupted_path = tmp_path / "snapshot.parquet"
    corrupted_path.write_bytes(b"made unreadable for the test")
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), {SNAPSHOT.name: [str(corrupted_path)]}
    )

    report = rebuild_snapshot(feed, warehouse, FIRST_RUN)

    assert (report.summary["total_rows"], report.summary["latest_quarter"]) == (
        4,
        "Q22024",
    )
    assert [(month["month_year"], month["row_count"]) for month in report.months] == [
        ("May.2024", 1),
        ("April.2024", 3),
    ]


def test_refresh_checks_detect_injected_defects(sample):
    snapshot = sample.snapshot()
    history = sample.history()
    orphan_df = snapshot.withColumn("hcpcs_code", lit("stray"))
    checks = compute_refresh_checks(
        sample.feed(), snapshot.union(orphan_df), history.union(history)
    )
    assert {check.check_name for check in checks.collect() if not check.passed} == {
        "snapshot_quarters",
        "snapshot_duplicates",
        "history_duplicates",
        "feed_keys_missing",
        "snapshot_only_codes",
    }
