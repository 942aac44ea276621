"""Table maintenance jobs: retention, schema migration, compaction and clustering."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from vialmark import schemas
from vialmark.operators.merge import conform_to_schema
from vialmark.plans.retention import retain_latest_quarter, retention_preview
from vialmark.sources.tables import Table
from vialmark.sources.warehouse import HISTORY, MIGRATED_LOG, SNAPSHOT, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanupReport:
    latest_quarter: str | None
    rows_before: int
    quarters_before: int
    rows_kept: int
    rows_deleted: int


@dataclass(frozen=True)
class MigrationReport:
    schema_before: str
    schema_after: str


def clean_up_snapshot(warehouse: Warehouse) -> CleanupReport:
    """Delete all but the latest quarter from the snapshot, then verify the written table."""
    snapshot = warehouse.table(SNAPSHOT)
    before = retention_preview(snapshot.read()).first()
    expected_rows = before.rows_to_keep + before.rows_without_period
    report = CleanupReport(
        latest_quarter=before.latest_quarter,
        rows_before=expected_rows + before.rows_to_delete,
        quarters_before=before.quarters_to_delete + (before.latest_quarter is not None),
        rows_kept=expected_rows,
        rows_deleted=before.rows_to_delete,
    )
    logger.info("Cleaning up the snapshot: %s", report)

    snapshot.rewrite(retain_latest_quarter)

    after = retention_preview(snapshot.read()).first()
    if (
        after.quarters_to_delete
        or after.rows_to_keep + after.rows_without_period != expected_rows
    ):
        raise RuntimeError(
            f"The cleanup should have left {expected_rows} rows of one quarter, not {after}"
        )
    return report


def migrate_log(warehouse: Warehouse) -> MigrationReport:
    """Drop the log's four obsolete row count columns. No-op if the log is already migrated."""
    log = warehouse.table(MIGRATED_LOG)
    locations = log.locations()
    # Infer the schema from the files, since some of the columns may already have been dropped.
    reader = warehouse.spark.read.option("mergeSchema", True)
    stored = reader.parquet(*locations) if locations else log.read()
    report = MigrationReport(stored.schema.simpleString(), schemas.LOG.simpleString())
    if report.schema_before != report.schema_after:
        log.replace(conform_to_schema(stored, schemas.LOG))
    logger.info("Refresh log migrated: %s", report)
    return report


def compact(table: Table) -> None:
    """Compact the small data directories created by appends into a single directory."""
    table.rewrite(lambda df: df.hint("rebalance"))


def write_clustered_history(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the history table, partitioned by quarter and sorted by code."""
    warehouse.table(HISTORY).replace(history)
