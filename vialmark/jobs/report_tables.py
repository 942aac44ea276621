"""Jobs that build the reporting and dashboard tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from vialmark import schemas
from vialmark.jobs.run_log import logged_run
from vialmark.monitoring import entries
from vialmark.operators.merge import with_run_timestamp, upsert
from vialmark.parallel import run_in_parallel
from vialmark.plans.consolidated import changed_drugs, consolidated_drugs
from vialmark.plans.feed import filter_by_periods
from vialmark.plans.series import (
    listed_prices,
    price_points,
    select_price_series,
    unified_history,
)
from vialmark.plans.staging import dated_rows
from vialmark.quality.audit import audit_report_tables
from vialmark.quality.reconciliation import compute_unified_checks, unified_defects
from vialmark.quality.stored_tables import compute_table_sizes
from vialmark.reports import dashboard
from vialmark.schemas import CODE_KEY
from vialmark.scratch import materialize, scratch_scope
from vialmark.sources.tables import TableSpec
from vialmark.sources.warehouse import (
    CONSOLIDATED,
    REPORT_TABLES,
    SERIES,
    UNIFIED,
    UNIFIED_DEFECTS,
    Warehouse,
)

logger = logging.getLogger(__name__)

AUDIT_FINDINGS = TableSpec("audit_findings", schemas.AUDIT_FINDINGS)

CHART_EXTRACTS = {
    chart: TableSpec(f"chart_{chart}", schemas.CHART_POINTS)
    for chart in dashboard.CHARTS
}

_REFRESH_STAMP = "data_refresh_timestamp"


@dataclass(frozen=True)
class AuditReport:
    """Audit summary. The individual findings are written to `AUDIT_FINDINGS`.

    ``tables`` holds each table's row count, code count and latest period.
    """

    findings: int
    tables: list[dict]
    feed_codes: int
    consolidated_codes: int
    last_refresh: datetime | None


@scratch_scope()
def rebuild_report_tables(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    refresh_type: str = entries.SCHEDULED,
) -> dict[str, int]:
    """Rebuild the consolidated table, the three series and the unified history, and log the run.

    All five tables are staged before any is published. Returns the row counts recorded in the
    log entry. Failures are logged and re-raised.
    """
    with logged_run(warehouse, run_time, refresh_type, "Rebuild") as run_log:
        publish_consolidated, series_publishers = run_in_parallel(
            warehouse.spark,
            partial(_stage_consolidated, feed, warehouse, run_time),
            partial(_stage_series, feed, warehouse, and_unified=True),
        )
        for publish in (publish_consolidated, *series_publishers):
            publish()
        table_specs = {"consolidated": CONSOLIDATED, **SERIES}
        published_dfs = warehouse.read(table_specs.values()).values()
        counts = run_in_parallel(warehouse.spark, *[df.count for df in published_dfs])
        row_counts = {f"rows_{name}": count for name, count in zip(table_specs, counts)}
        run_log.amend(message=entries.REBUILT_MESSAGE, **row_counts)
    logger.info("Report tables rebuilt: %s", row_counts)
    return row_counts


@scratch_scope()
def replace_consolidated(
    feed: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Overwrite the consolidated table."""
    _stage_consolidated(feed, warehouse, run_time)()


@scratch_scope()
def replace_series(feed: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the three series tables, parsing the feed only once."""
    for publish in _stage_series(feed, warehouse):
        publish()


def replace_unified_history(feed: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite only the unified history table."""
    warehouse.table(UNIFIED).replace(unified_history(listed_prices(feed)))


@scratch_scope()
def audit(feed: DataFrame, warehouse: Warehouse) -> AuditReport:
    """Reconcile the report tables with the feed and write mismatched codes to `AUDIT_FINDINGS`.

    The audited tables are not modified, and findings do not raise an exception.
    """
    report_dfs = warehouse.read(REPORT_TABLES)
    findings_table = warehouse.table(AUDIT_FINDINGS)
    summary_df = report_dfs[CONSOLIDATED.name].agg(
        count_distinct("hcpcs_code"), F.max(_REFRESH_STAMP)
    )
    _, table_sizes, feed_code_count, drug_summary = run_in_parallel(
        warehouse.spark,
        lambda: findings_table.replace(audit_report_tables(feed, report_dfs)),
        compute_table_sizes(report_dfs).collect,
        dated_rows(feed).select("hcpcs_code").distinct().count,
        summary_df.first,
    )
    table_stats = [row.asDict() for row in table_sizes]
    report = AuditReport(
        findings_table.read().count(), table_stats, feed_code_count, *drug_summary
    )
    logger.info("Report tables audited: %s", report)
    return report


@scratch_scope()
def refresh_changed_codes(
    feed: DataFrame, warehouse: Warehouse, since: date, run_time: datetime
) -> None:
    """Upsert the consolidated rows for codes with feed rows sent on or after ``since``."""
    updates_df = changed_drugs(feed, since)
    warehouse.table(CONSOLIDATED).rewrite(
        lambda target_df: upsert(
            target_df, updates_df, CODE_KEY, run_time, stamp=_REFRESH_STAMP
        )
    )


def validate_unified_history(
    series: DataFrame, unified: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write invalid unified history rows to `UNIFIED_DEFECTS` and return reconciliation counts."""
    warehouse.table(UNIFIED_DEFECTS).replace(unified_defects(unified))
    return compute_unified_checks(series, unified)


@scratch_scope()
def write_dashboard_extracts(
    feed: DataFrame, warehouse: Warehouse, report_date: date
) -> None:
    """Write one table per dashboard chart, all from the files listed when ``feed`` was loaded."""
    trailing_year_df = price_points(
        listed_prices(
            filter_by_periods(feed, *dashboard.get_trailing_year_range(report_date))
        )
    )
    drugs_df, trends_df = run_in_parallel(
        warehouse.spark,
        partial(
            materialize, consolidated_drugs(feed).select(*dashboard.CHARTED_COLUMNS)
        ),
        partial(
            materialize, dashboard.compute_price_trends(trailing_year_df, report_date)
        ),
    )
    write_tasks = [
        partial(warehouse.table(CHART_EXTRACTS[chart]).replace, points_df)
        for chart, points_df in dashboard.build_chart_points(
            drugs_df, trends_df
        ).items()
    ]
    run_in_parallel(warehouse.spark, *write_tasks)


def _stage_consolidated(
    feed: DataFrame, warehouse: Warehouse, run_time: datetime
) -> Callable[[], None]:
    drugs_df = with_run_timestamp(consolidated_drugs(feed), run_time, _REFRESH_STAMP)
    return warehouse.table(CONSOLIDATED).draft(drugs_df)


def _stage_series(
    feed: DataFrame, warehouse: Warehouse, *, and_unified: bool = False
) -> list[Callable[[], None]]:
    prices_df = materialize(listed_prices(feed))
    tables = [
        (spec, select_price_series(prices_df, price_type))
        for price_type, spec in SERIES.items()
    ]
    if and_unified:
        tables.append((UNIFIED, unified_history(prices_df)))
    staging_tasks = [partial(warehouse.table(spec).draft, df) for spec, df in tables]
    return run_in_parallel(warehouse.spark, *staging_tasks)
