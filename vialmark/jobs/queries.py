"""Trial runs of the jobs against a data folder.

Each run starts from the folder's stored tables, writes to a new warehouse in the session's
checkpoint directory, then reads back and returns the output. The data folder is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialmark.defaults import CATCH_ALL_CODE, PREVIOUS_DAY, REPORT_DATE, RUN_TIME
from vialmark.jobs import ingest, maintenance, refresh, report_tables, run_log
from vialmark.monitoring import entries, log_reports
from vialmark.operators.merge import upsert
from vialmark.operators.summaries import union_with_label
from vialmark.parallel import run_in_parallel
from vialmark.plans import history, series
from vialmark.plans.both_tables import union_price_rows
from vialmark.plans.feed import filter_arrived_before
from vialmark.quality.reconciliation import compute_refresh_checks
from vialmark.quality.stored_tables import compute_table_sizes
from vialmark.reports import serving
from vialmark.reports.tables import StoredTables
from vialmark.schemas import QUARTER_KEY
from vialmark.scratch import materialize
from vialmark.sources import warehouse as tables
from vialmark.sources.inputs import DataFolder
from vialmark.sources.warehouse import Warehouse

_MID_YEAR_RUN = datetime(2024, 7, 1, 2)
_REPORTED_ROW_COUNTS = {
    "rows_consolidated": 1_000,
    "rows_asp": 300_000,
    "rows_wac": 280_000,
    "rows_awp": 290_000,
}


def nightly_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly refresh of both price tables and return the snapshot."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    refresh.refresh_all(feed, warehouse, run_time)
    return warehouse.table(tables.SNAPSHOT).read()


def refresh_audit_trail(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly refresh and return its log entries with their reported metrics."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report = refresh.refresh_all(feed, warehouse, run_time)
    return log_reports.audit_trail(
        warehouse.table(tables.LOG).read(), report.first_log_id
    )


def verify_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly refresh and return the reconciliation checks for its output tables."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    refresh.refresh_all(feed, warehouse, run_time)
    return compute_refresh_checks(feed, *_read_price_tables(warehouse))


def process_single_quarter(
    spark: SparkSession,
    data_dir: str,
    target: date = date(2024, 11, 1),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh one month and its quarter, and return the union of both price tables."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    refresh.refresh_month(feed, warehouse, target, run_time)
    return union_price_rows(*_read_price_tables(warehouse))


def refresh_history(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert every quarter in the feed into the history table and return the result."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    refresh.merge_history(feed, warehouse, run_time)
    return warehouse.table(tables.HISTORY).read()


def rebuild_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the snapshot after a full rebuild from all months of the feed's latest quarter."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    refresh.rebuild_snapshot(feed, warehouse, run_time)
    return warehouse.table(tables.SNAPSHOT).read()


def current_month_refresh(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 12, 20, 2),
    second_run: datetime = datetime(2024, 12, 31, 23),
) -> DataFrame:
    """Return the current-month table after two runs; timestamps show which rows changed."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    month = second_run.date()
    refresh.refresh_current_month(
        filter_arrived_before(feed, first_run.date()), warehouse, month, first_run
    )
    refresh.refresh_current_month(feed, warehouse, month, second_run)
    return warehouse.table(tables.CURRENT_MONTH).read()


def upsert_changed_only(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = _MID_YEAR_RUN,
    second_run: datetime = RUN_TIME,
) -> DataFrame:
    """Return the history table after two upserts that update timestamps only on changed rows."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    earlier_feed = filter_arrived_before(feed, first_run.date())
    refresh.merge_history(earlier_feed, warehouse, first_run, changed_only=True)
    refresh.merge_history(feed, warehouse, second_run, changed_only=True)
    return warehouse.table(tables.HISTORY).read()


def merge_counts(
    spark: SparkSession, data_dir: str, first_run: datetime = _MID_YEAR_RUN
) -> DataFrame:
    """Count the history rows that two successive runs would insert, update or leave unchanged.

    The first run uses the feed as of ``first_run``; the second uses the full feed.
    """
    data = DataFolder(spark, data_dir)
    feed, stored = data.feed(), data.history()
    first_batch, second_batch = run_in_parallel(
        spark,
        lambda: materialize(
            history.quarterly_history(filter_arrived_before(feed, first_run.date()))
        ),
        lambda: materialize(history.quarterly_history(feed)),
    )
    merged = upsert(stored, first_batch, QUARTER_KEY, first_run)
    counts = {
        1: history.merge_counts(stored, first_batch),
        2: history.merge_counts(merged, second_batch),
    }
    return union_with_label("run_no", counts)


def quarter_rollover(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 4, 1, 2)
) -> DataFrame:
    """Ingest the price files, run a refresh and return the snapshot."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    ingest.roll_over_quarter(
        DataFolder(spark, data_dir).feed_file_lines(), feed, warehouse, run_time
    )
    return warehouse.table(tables.SNAPSHOT).read()


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price files and return the loaded feed rows. Malformed lines are quarantined."""
    data = DataFolder(spark, data_dir)
    warehouse = data.trial_warehouse()
    ingest.ingest_feed_files(data.feed_file_lines(), warehouse)
    return warehouse.table(tables.LOADED_FEED).read()


def quarantined_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price files and return the quarantined lines with file, line number and reason."""
    data = DataFolder(spark, data_dir)
    warehouse = data.trial_warehouse()
    ingest.ingest_feed_files(data.feed_file_lines(), warehouse)
    return warehouse.table(tables.REJECTED_LINES).read()


def load_drug_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drug class lookup from its CSV export and return one row per code."""
    data = DataFolder(spark, data_dir)
    warehouse = data.trial_warehouse()
    ingest.load_drug_classes(data.drug_class_lines(), warehouse)
    return warehouse.table(tables.DRUG_CLASSES).read()


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return feed rows excluded from every price table, with rejection reasons."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    ingest.quarantine_feed_rows(feed, warehouse)
    rejected = warehouse.table(tables.REJECTED_FEED).read()
    return rejected.select("hcpcs_code", "ndc2", "month_year", "updateddate", "reason")


def rebuild_report_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each report table's row count, code count and latest month after the daily rebuild."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report_tables.rebuild_report_tables(feed, warehouse, run_time)
    return compute_table_sizes(warehouse.read(tables.REPORT_TABLES))


def consolidated_drugs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the consolidated table: latest prices, price change, ratios and attributes per code."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report_tables.replace_consolidated(feed, warehouse, run_time)
    return warehouse.table(tables.CONSOLIDATED).read()


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the listed ASP, WAC and AWP price series."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report_tables.replace_series(feed, warehouse)
    return StoredTables(warehouse).series()


def unified_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three series aligned by code and month, with ratios and availability flags."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report_tables.replace_unified_history(feed, warehouse)
    return warehouse.table(tables.UNIFIED).read()


def unified_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate unified history against its series: row counts, empty rows and missing ratios."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    prices = series.listed_prices(feed)
    unified = materialize(series.unified_history(prices))
    return report_tables.validate_unified_history(
        series.price_points(prices), unified, warehouse
    )


def refresh_changed_codes(
    spark: SparkSession,
    data_dir: str,
    since: date = PREVIOUS_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the consolidated table as of ``since``, then incrementally refresh changed codes."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    earlier_run = datetime.combine(since, run_time.time())
    report_tables.replace_consolidated(
        filter_arrived_before(feed, since), warehouse, earlier_run
    )
    report_tables.refresh_changed_codes(feed, warehouse, since, run_time)
    return warehouse.table(tables.CONSOLIDATED).read()


def serve_stored_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    code: str = CATCH_ALL_CODE,
) -> DataFrame:
    """Serve the six charts and three lookups using only the persisted report tables."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report_tables.rebuild_report_tables(feed, warehouse, run_time)
    serve = partial(serving.serve, warehouse, report_date=run_time.date(), code=code)
    return union_with_label("report", {name: serve(name) for name in serving.REPORTS})


def dashboard_extracts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Write and return all six dashboard chart extracts, one row per data point and metric."""
    feed, warehouse = _set_up_trial_run(spark, data_dir)
    report_tables.write_dashboard_extracts(feed, warehouse, report_date)
    specs = report_tables.CHART_EXTRACTS
    return union_with_label(
        "chart", {chart: warehouse.table(spec).read() for chart, spec in specs.items()}
    )


def retain_latest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all but the latest quarter from the stored snapshot and return the result."""
    warehouse = DataFolder(spark, data_dir).trial_warehouse()
    maintenance.clean_up_snapshot(warehouse)
    return warehouse.table(tables.SNAPSHOT).read()


def clustered_history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return clustered history. Filters on ``quarter_start`` use partition pruning."""
    data = DataFolder(spark, data_dir)
    warehouse = data.trial_warehouse()
    maintenance.write_clustered_history(data.history(), warehouse)
    return warehouse.table(tables.HISTORY).read_with_quarter_start()


def migrate_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh log after dropping its four obsolete row count columns."""
    warehouse = DataFolder(spark, data_dir).trial_warehouse()
    maintenance.migrate_log(warehouse)
    return warehouse.table(tables.MIGRATED_LOG).read()


def close_run(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None = None,
    completed_at: datetime = RUN_TIME,
    row_counts: Mapping[str, int] = _REPORTED_ROW_COUNTS,
) -> DataFrame:
    """Mark a rebuild run (by default the latest open run) as completed and return the log."""
    warehouse = DataFolder(spark, data_dir).trial_warehouse()
    log = warehouse.table(tables.LOG)
    if run_id is None:
        run_id = log_reports.open_runs(log.read()).agg(F.max("id")).first()[0]
    if run_id is not None:
        run_log.close_run(
            warehouse,
            run_id,
            entries.COMPLETED,
            entries.REBUILT_MESSAGE,
            completed_at,
            row_counts,
        )
    return log.read()


def _set_up_trial_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    data = DataFolder(spark, data_dir)
    return data.feed(), data.trial_warehouse()


def _read_price_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return (
        warehouse.table(tables.SNAPSHOT).read(),
        warehouse.table(tables.HISTORY).read(),
    )
