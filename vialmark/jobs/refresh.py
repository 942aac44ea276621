"""Jobs that refresh the monthly snapshot and the quarterly history from the feed.

History is always written first, because the snapshot looks up the previous ASP in it. Both writes
are idempotent upserts of values that depend only on the feed, so a run that fails at any point can
be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vialmark.functions.dates import quarter_month_bounds
from vialmark.jobs.run_log import RunLog
from vialmark.monitoring import entries
from vialmark.operators.joins import semi_join
from vialmark.operators.merge import with_run_timestamp, upsert
from vialmark.parallel import run_in_parallel
from vialmark.plans.census import FeedStats, FirstMonthStats
from vialmark.plans.feed import for_month, filter_by_periods, for_quarter
from vialmark.plans.history import quarterly_asp, quarterly_history
from vialmark.plans.retention import retain_quarter, latest_quarter
from vialmark.plans.snapshot import (
    ALL_MONTHS,
    FIRST_MONTH,
    current_month_snapshot,
    snapshot_rows,
    summarize_months,
)
from vialmark.quality.stored_tables import month_distribution, summarize_snapshot
from vialmark.schemas import CODE_KEY, MONTH_KEY, QUARTER_KEY
from vialmark.scratch import materialize, scratch_scope
from vialmark.sources.warehouse import CURRENT_MONTH, HISTORY, SNAPSHOT, Warehouse

logger = logging.getLogger(__name__)

_START_MESSAGE = "Refresh begun"


@dataclass(frozen=True, order=True)
class QuarterLoad:
    """Snapshot and history row counts for one quarter of the feed, before retention."""

    start: date
    pricing_rows: int
    historical_rows: int


@dataclass(frozen=True)
class RefreshReport:
    status: str
    quarters_processed: int
    total_pricing_rows: int
    total_historical_rows: int
    duration_seconds: float
    first_log_id: int


@dataclass(frozen=True)
class RebuildReport:
    refresh: RefreshReport
    summary: dict
    months: list[dict]


@scratch_scope()
def refresh_all(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    all_months: bool = False,
    discard_snapshot: bool = False,
) -> RefreshReport:
    """Run the nightly refresh: upsert every quarter into history and the latest into the snapshot.

    All quarters are processed in one Spark job, and snapshot rows that retention would drop are
    never computed. The snapshot loads the quarter's first calendar month, or all three if
    ``all_months`` is set. Failures are logged and re-raised.
    """
    log = RunLog(warehouse, run_time)
    log.add(entries.STARTED, _START_MESSAGE)
    log.save()
    with log.logging_failure_of("Refresh"):
        _ensure_tables(warehouse)
        census = FeedStats(feed)
        loads = plan_quarter_loads(census, ALL_MONTHS if all_months else FIRST_MONTH)
        stored = None if discard_snapshot else warehouse.table(SNAPSHOT).read()
        retained_quarter, _ = run_in_parallel(
            warehouse.spark,
            lambda: get_retained_quarter(loads, stored),
            lambda: _log_run_start(log, census),
        )
        filter_months = for_quarter if all_months else for_month
        upsert_price_tables(
            feed,
            (
                filter_months(feed, retained_quarter)
                if retained_quarter
                else _empty_like(feed)
            ),
            warehouse,
            run_time,
            quarters=[load.start for load in loads],
            kept_quarter=retained_quarter,
            discard_snapshot=discard_snapshot,
            census=census,
        )
    return _report_success(log, loads)


@scratch_scope()
def rebuild_snapshot(
    feed: DataFrame, warehouse: Warehouse, run_time: datetime
) -> RebuildReport:
    """Rebuild the snapshot from all months of the latest quarter without reading existing rows."""
    refresh = refresh_all(
        feed, warehouse, run_time, all_months=True, discard_snapshot=True
    )
    snapshot = warehouse.table(SNAPSHOT).read()
    # Safe to collect: the rebuilt table contains only the label variants of three months.
    months = [
        month.asDict() for month in sorted(month_distribution(snapshot).collect())
    ]
    report = RebuildReport(
        refresh, summarize_snapshot(snapshot).first().asDict(), months
    )
    logger.info("Snapshot rebuilt: %s; per month: %s", report.summary, report.months)
    return report


@scratch_scope()
def refresh_month(
    feed: DataFrame, warehouse: Warehouse, target: date, run_time: datetime
) -> QuarterLoad:
    """Upsert one month into the snapshot and only that month's quarter into history."""
    start, _ = quarter_month_bounds(target)
    with RunLog(warehouse, run_time).logging_failure_of(
        f"Refresh of {target.isoformat()}"
    ):
        _ensure_tables(warehouse)
        quarter_feed = for_quarter(feed, target)
        census = FeedStats(quarter_feed)
        loads = plan_quarter_loads(
            census, snapshot_months=[target.month - start.month + 1]
        )
        retained_quarter = get_retained_quarter(loads, warehouse.table(SNAPSHOT).read())
        month_feed = (
            for_month(feed, target) if retained_quarter == start else _empty_like(feed)
        )
        upsert_price_tables(
            quarter_feed,
            month_feed,
            warehouse,
            run_time,
            quarters=[start],
            kept_quarter=retained_quarter,
            census=census,
        )
    quarter_load = loads[0] if loads else QuarterLoad(start, 0, 0)
    logger.info("Refreshed %s: %s", target, quarter_load)
    return quarter_load


@scratch_scope()
def refresh_current_month(
    feed: DataFrame, warehouse: Warehouse, month: date, run_time: datetime
) -> None:
    """Refresh the current-month package price table, updating timestamps only on changed rows."""
    # Only earlier quarters can supply a previous ASP.
    day_before_quarter = quarter_month_bounds(month)[0] - timedelta(days=1)
    history = quarterly_asp(filter_by_periods(feed, None, day_before_quarter))
    incoming = current_month_snapshot(feed, history, month)
    warehouse.table(CURRENT_MONTH).rewrite(
        lambda stored: upsert(
            for_month(stored, month), incoming, MONTH_KEY, run_time, changed_only=True
        )
    )


@scratch_scope()
def merge_history(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    quarters: Collection[date] | None = None,
    changed_only: bool = False,
    census: FeedStats | FirstMonthStats | None = None,
) -> None:
    """Upsert the feed's quarters into history. Existing rows are never deleted.

    If the caller passes the feed's ``quarters``, only those partitions are rewritten.
    """
    incoming = quarterly_history(feed, census=census)
    warehouse.table(HISTORY).rewrite(
        lambda stored: upsert(
            stored, incoming, QUARTER_KEY, run_time, changed_only=changed_only
        ),
        quarters=quarters,
    )


def upsert_price_tables(
    history_feed: DataFrame,
    snapshot_feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    quarters: Collection[date],
    kept_quarter: date | None,
    discard_snapshot: bool = False,
    census: FeedStats | None = None,
    first_months: FirstMonthStats | None = None,
    prefilter_history: bool = False,
) -> None:
    """Upsert the given ``quarters`` into history, then one quarter's months into the snapshot.

    The existing snapshot is filtered to ``kept_quarter``, or dropped entirely if
    ``discard_snapshot`` is set. The ``census`` statistics must cover both feeds, while
    ``first_months`` describes a ``history_feed`` containing only the first month of each quarter.
    If ``prefilter_history`` is set, history is semi-joined to the incoming codes before the
    previous ASP lookup, which helps when there are few codes.
    """
    history_stats = first_months or census
    _, months = run_in_parallel(
        warehouse.spark,
        lambda: merge_history(
            history_feed, warehouse, run_time, quarters=quarters, census=history_stats
        ),
        lambda: materialize(summarize_months(snapshot_feed, census)),
    )
    history = warehouse.table(HISTORY).read_before(kept_quarter)
    incoming = snapshot_rows(
        months, semi_join(history, months, CODE_KEY) if prefilter_history else history
    )
    snapshot = warehouse.table(SNAPSHOT)
    if discard_snapshot:
        snapshot.replace(with_run_timestamp(incoming, run_time))
    else:
        snapshot.rewrite(
            lambda stored: upsert(
                retain_quarter(stored, kept_quarter), incoming, MONTH_KEY, run_time
            )
        )


def plan_quarter_loads(
    census: FeedStats, snapshot_months: Sequence[int] = FIRST_MONTH
) -> list[QuarterLoad]:
    """Return the planned row counts for each quarter in the feed, oldest first.

    ``snapshot_months`` lists the months to load into the snapshot, 1-based within each quarter.
    """
    return [
        QuarterLoad(
            stats.start, sum(stats.labels[n - 1] for n in snapshot_months), stats.codes
        )
        for stats in census.quarters
    ]


def get_retained_quarter(
    loads: Sequence[QuarterLoad], stored: DataFrame | None
) -> date | None:
    """Return the snapshot's latest quarter after ``loads`` are merged into the ``stored`` rows."""
    quarters = [load.start for load in loads if load.pricing_rows]
    if stored is not None:
        quarters.append(latest_quarter(stored))
    return max(filter(None, quarters), default=None)


def _empty_like(feed: DataFrame) -> DataFrame:
    return feed.filter(lit(False))


def _ensure_tables(warehouse: Warehouse) -> None:
    for spec in (HISTORY, SNAPSHOT):
        warehouse.table(spec).ensure()


def _log_run_start(log: RunLog, census: FeedStats) -> None:
    """Persist the run's date range and first quarter's log entry before any data is written."""
    quarters = census.quarters
    periods = (
        (quarters[0].first_period, quarters[-1].last_period)
        if quarters
        else (None, None)
    )
    log.amend(
        message=_START_MESSAGE + entries.format_range_suffix(len(quarters), *periods)
    )
    if quarters:
        _log_quarter_in_progress(log, 1, len(quarters), quarters[0].start)
    log.save()


def _log_quarter_in_progress(
    log: RunLog, position: int, total: int, start: date
) -> None:
    tag = entries.format_quarter_tag(start)
    log.add(entries.IN_PROGRESS, f"Working on quarter {position} of {total} {tag}")


def _report_success(log: RunLog, loads: Sequence[QuarterLoad]) -> RefreshReport:
    """Log per-quarter and total row counts, and return the refresh report.

    All quarters are written together, so they are marked as completed at the same time.
    """
    for position, load in enumerate(loads, 1):
        progress = f"{position} of {len(loads)}"
        tag = entries.format_quarter_tag(load.start)
        counts = entries.format_counts_suffix(load.pricing_rows, load.historical_rows)
        if position > 1:
            _log_quarter_in_progress(log, position, len(loads), load.start)
        log.add(
            entries.COMPLETED_QUARTER,
            f"Quarter {progress} done {tag}{counts}",
            ended=True,
        )
    report = RefreshReport(
        status=entries.COMPLETED,
        quarters_processed=len(loads),
        total_pricing_rows=sum(load.pricing_rows for load in loads),
        total_historical_rows=sum(load.historical_rows for load in loads),
        duration_seconds=round(log.elapsed_seconds(), 3),
        first_log_id=log.first_id,
    )
    totals = entries.format_counts_suffix(
        report.total_pricing_rows, report.total_historical_rows
    )
    log.add(entries.COMPLETED, f"All {len(loads)} quarters done{totals}", ended=True)
    log.close()
    logger.info("Refresh finished: %s", report)
    return report
