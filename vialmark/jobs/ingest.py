"""Ingestion jobs for the monthly price files and the drug class lookup."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from vialmark.jobs.refresh import RefreshReport, refresh_all
from vialmark.operators.joins import anti_join
from vialmark.operators.summaries import total, union_all
from vialmark.parallel import run_in_parallel
from vialmark.plans.feed import rejected_rows
from vialmark.scratch import materialize, scratch_scope
from vialmark.sources import csv_files
from vialmark.sources.inputs import union_loaded_feed
from vialmark.sources.tables import Table
from vialmark.sources.warehouse import (
    DRUG_CLASSES,
    LOADED_FEED,
    REJECTED_FEED,
    REJECTED_LINES,
    Warehouse,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    loaded_rows: int
    quarantined_lines: int
    files_already_loaded: int = 0


@dataclass(frozen=True)
class ClassLoadReport:
    codes: int
    repeated_lines: int
    rejected_lines: int


@scratch_scope()
def ingest_feed_files(lines: DataFrame, warehouse: Warehouse) -> IngestReport:
    """Append rows from new price files to the loaded feed and quarantine malformed lines.

    Each file is appended to each table atomically and at most once, so the load is idempotent
    and can be resumed after a failure.
    """
    feed_table = warehouse.table(LOADED_FEED)
    quarantine_table = warehouse.table(REJECTED_LINES)
    already_loaded_count = _count_already_loaded_files(
        lines, [feed_table, quarantine_table]
    )
    records = csv_files.parse_feed_records(_filter_new_files(feed_table, lines))
    malformed = csv_files.find_malformed_feed_lines(
        _filter_new_files(quarantine_table, lines)
    )
    loaded_rows, quarantined_lines = run_in_parallel(
        warehouse.spark,
        partial(_append_and_count, feed_table, records),
        partial(_append_and_count, quarantine_table, _gathered(malformed)),
    )
    report = IngestReport(loaded_rows, quarantined_lines, already_loaded_count)
    logger.info("Price files loaded: %s", report)
    return report


def roll_over_quarter(
    lines: DataFrame, feed: DataFrame, warehouse: Warehouse, run_time: datetime
) -> RefreshReport:
    """Ingest a new quarter's price files, then refresh to advance the snapshot to that quarter."""
    ingest_feed_files(lines, warehouse)
    return refresh_all(union_loaded_feed(feed, warehouse), warehouse, run_time)


def quarantine_feed_rows(feed: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the rejected feed table with the rows excluded from every price table.

    Each row is stored in full, along with its rejection reason.
    """
    warehouse.table(REJECTED_FEED).replace(_gathered(rejected_rows(feed)))


def load_drug_classes(lines: DataFrame, warehouse: Warehouse) -> ClassLoadReport:
    """Overwrite the drug class lookup from its CSV export, keeping the first line per code."""
    offered = csv_files.drop_header_lines(lines).count()
    return _replace_classes(csv_files.parse_class_records(lines), offered, warehouse)


def load_drug_classes_from_rows(
    rows: Iterable[Sequence[str | None]], warehouse: Warehouse
) -> ClassLoadReport:
    """Overwrite the drug class lookup from (code, general class, specialized class) rows."""
    records = csv_files.class_records_from_rows(warehouse.spark, rows)
    return _replace_classes(records, records.count(), warehouse)


@scratch_scope()
def _replace_classes(
    records: DataFrame, offered: int, warehouse: Warehouse
) -> ClassLoadReport:
    classes = materialize(csv_files.deduplicate_class_records(records))
    warehouse.table(DRUG_CLASSES).replace(classes)
    code_count, valid_count = classes.agg(count("*"), total(col("records"))).first()
    report = ClassLoadReport(
        code_count,
        repeated_lines=valid_count - code_count,
        rejected_lines=offered - valid_count,
    )
    logger.info("Drug classes loaded: %s", report)
    return report


def _count_already_loaded_files(lines: DataFrame, tables: Sequence[Table]) -> int:
    if not any(table.locations() for table in tables):
        return 0
    loaded_files = union_all(
        table.read().select("file_name") for table in tables
    ).distinct()
    return lines.select("file_name").distinct().join(loaded_files, "file_name").count()


def _filter_new_files(table: Table, lines: DataFrame) -> DataFrame:
    return anti_join(lines, table.read(), ["file_name"]) if table.locations() else lines


def _gathered(df: DataFrame) -> DataFrame:
    """Rebalance sparse output to avoid writing one small file per input partition."""
    return df.hint("rebalance")


def _append_and_count(table: Table, rows: DataFrame) -> int:
    existing_locations = set(table.locations())
    table.append(rows)
    new_locations = set(table.locations()) - existing_locations
    return table.spark.read.schema(table.spec.schema).parquet(*new_locations).count()
