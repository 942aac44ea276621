"""The end-to-end daily pipeline, with backup and rollback for failed runs or bad input data."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from vialmark.jobs.refresh import RefreshReport, refresh_all
from vialmark.jobs.report_tables import rebuild_report_tables
from vialmark.jobs.run_log import logged_run
from vialmark.monitoring import entries
from vialmark.quality.reconciliation import ChecksFailed, count_missing_codes
from vialmark.sources.warehouse import (
    CONSOLIDATED,
    HISTORY,
    REPORT_TABLES,
    SNAPSHOT,
    Warehouse,
)

logger = logging.getLogger(__name__)

CYCLE_TABLES = (SNAPSHOT, HISTORY, *REPORT_TABLES)


@dataclass(frozen=True)
class CycleReport:
    backup: int
    refresh: RefreshReport
    report_rows: dict[str, int]


def daily_cycle(
    feed: DataFrame, warehouse: Warehouse, run_time: datetime
) -> CycleReport:
    """Back up, refresh and rebuild ``CYCLE_TABLES``, then check for missing drug codes.

    If any step or the check fails, roll all seven tables back to the backup and re-raise.
    """
    with logged_run(warehouse, run_time, entries.CYCLE, "Daily cycle") as log:
        backup = warehouse.back_up(CYCLE_TABLES)
        try:
            refresh_report = refresh_all(feed, warehouse, run_time)
            report_row_counts = rebuild_report_tables(feed, warehouse, run_time)
            _validate_code_coverage(feed, warehouse)
        except BaseException:
            warehouse.restore(backup)
            raise
        log.amend(
            message=f"Daily cycle done; backup {backup} holds the tables before it"
        )
    report = CycleReport(backup, refresh_report, report_row_counts)
    logger.info("Daily cycle finished: %s", report)
    return report


def restore(warehouse: Warehouse, run_time: datetime, backup: int | None = None) -> int:
    """Restore a backup (default: the latest) and return its number. The log is not rolled back."""
    with logged_run(warehouse, run_time, entries.RESTORE, "Restore") as log:
        backup = warehouse.last_backup() if backup is None else backup
        warehouse.restore(backup)
        log.amend(message=f"Tables restored from backup {backup}")
    return backup


def _validate_code_coverage(feed: DataFrame, warehouse: Warehouse) -> None:
    missing_counts = (
        count_missing_codes(feed, warehouse.read([HISTORY, CONSOLIDATED]))
        .first()
        .asDict()
    )
    if any(missing_counts.values()):
        raise ChecksFailed(missing_counts)
