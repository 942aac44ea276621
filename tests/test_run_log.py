"""Test that the run log stays consistent under concurrent runs and reports each run's progress."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import isnotnull, raise_error

from tests.comparing import collect_sorted_rows
from tests.worked_example import FEED_ROWS, FIRST_RUN, SECOND_RUN
from vialmark.jobs.maintenance import compact
from vialmark.jobs.refresh import refresh_all
from vialmark.jobs.run_log import RunLog
from vialmark.monitoring.log_reports import run_progress
from vialmark.parallel import run_in_parallel
from vialmark.scratch import materialize
from vialmark.sources.warehouse import LOG


def log_entries(run, *statuses):
    for status in statuses:
        run.add(status, "note")
        run.save()


def test_interleaved_runs_get_increasing_ids_across_compaction(warehouse):
    first_run = RunLog(warehouse, FIRST_RUN)
    second_run = RunLog(warehouse, FIRST_RUN)
    log = warehouse.table(LOG)
    for run, status in [(first_run, "a"), (second_run, "b"), (first_run, "c")]:
        log_entries(run, status)
    compact(log)
    log_entries(second_run, "d")
    first_run.close()
    compact(log)
    assert collect_sorted_rows(
        log.read().select("id", "status", "message", isnotnull("completed_at"))
    ) == [
        (1, "a", "note", True),
        (2, "b", "note", False),
        (3, "c", "Run 1: note", False),
        (4, "d", "Run 2: note", False),
    ]


def test_concurrent_saves_preserve_all_entries(spark, warehouse):
    run_in_parallel(
        spark,
        *[partial(log_entries, RunLog(warehouse, FIRST_RUN), *"abc") for _ in range(3)]
    )
    assert collect_sorted_rows(warehouse.table(LOG).read().select("id")) == [
        (n,) for n in range(1, 10)
    ]


def test_failed_run_reports_date_range_and_current_quarter(feed_of, warehouse):
    feed = feed_of(FEED_ROWS)
    periods = (date(2023, 10, 1), date(2024, 5, 1), 3)
    failing_feed = materialize(feed).withColumn(
        "payment_limit", raise_error("bad block").cast("string")
    )
    with pytest.raises(Exception, match="bad block"):
        refresh_all(failing_feed, warehouse, FIRST_RUN)
    refresh_all(feed, warehouse, SECOND_RUN)

    log = warehouse.table(LOG).read()
    assert collect_sorted_rows(run_progress(log, 1)) == [
        (FIRST_RUN, "FAILED", *periods, 0, "Q42023", 0)
    ]
    assert collect_sorted_rows(run_progress(log)) == [
        (SECOND_RUN, "COMPLETED", *periods, 3, None, 0)
    ]
    with pytest.raises(LookupError):
        run_progress(log, 2)
