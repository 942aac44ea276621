"""Incrementally maintain the snapshot, history and consolidated tables to match a full refresh.

To migrate tables built in batch, pass their ``base_feed`` when the stream first starts. Its rows
are then treated as streamed input. Without it, the stream refuses to modify batch-built tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from vialmark import schemas
from vialmark.functions.dates import period_from_valid_label
from vialmark.jobs.refresh import (
    QuarterLoad,
    upsert_price_tables,
    merge_history,
    get_retained_quarter,
)
from vialmark.jobs.report_tables import replace_consolidated
from vialmark.operators.joins import semi_join, lookup_join
from vialmark.operators.summaries import union_with_label
from vialmark.parallel import run_in_parallel
from vialmark.plans.census import FeedStats, FirstMonthStats
from vialmark.plans.consolidated import get_latest_two_rows
from vialmark.plans.feed import for_month
from vialmark.plans.staging import to_feed_schema, dated_rows
from vialmark.schemas import CODE_KEY, HISTORY_INPUTS, PERIOD_KEY
from vialmark.scratch import materialize, scratch_scope
from vialmark.sources.tables import Table, TableSpec
from vialmark.sources.warehouse import CONSOLIDATED, HISTORY, SNAPSHOT, Warehouse
from vialmark.streaming.deliveries import append_once, start_foreach_batch, rewrite_once

# Medians can't be merged incrementally, so their input rows are kept as state. A row is skipped
# if an earlier month has already arrived for its code and quarter, as it can't affect the result.
FIRST_MONTHS = TableSpec("first_month_feed_rows", schemas.FIRST_MONTHS, by_quarter=True)

# The consolidated table needs only the latest two rows per code, which merge incrementally.
LATEST_FEED_ROWS = TableSpec("newest_feed_rows", schemas.FEED)


def keep_price_tables_current(
    feed: DataFrame,
    warehouse: Warehouse,
    *,
    base_feed: DataFrame | None = None,
    with_snapshot: bool = True,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh history, and optionally the snapshot, for each micro-batch of a streaming feed."""
    _bootstrap_state(
        warehouse.table(HISTORY),
        warehouse.table(FIRST_MONTHS),
        base_feed,
        lambda df: FeedStats(df).narrow_to_first_months(dated_rows(df)),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_micro_batch(
            batch_df, batch_id, warehouse, clock(), with_snapshot=with_snapshot
        )

    inputs = feed.select(schemas.REFRESH_INPUTS.names)
    return start_foreach_batch(
        inputs, write_batch, warehouse.checkpoint_of("price_tables"), every
    )


def process_micro_batch(
    batch_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    with_snapshot: bool = True,
) -> None:
    """Recompute the keys affected by a micro-batch from all rows received for them so far.

    In history, these are the (code, quarter) pairs whose first month gains rows. In the snapshot,
    all rows for those codes are recomputed, because a correction to any past quarter can change
    the current previous ASP. Nothing is written if no first month gains rows.
    """
    dated_df = dated_rows(batch_df)
    state_table = warehouse.table(FIRST_MONTHS)
    # Spark reads all of a micro-batch's columns on every use, so materialize its keys once.
    batch_months = materialize(
        _aggregate_earliest_periods(dated_df.withColumn("rows", lit(1)))
    )
    state_df = _select_history_inputs(
        state_table.read([load.start for load in _get_quarter_loads(batch_months)])
    )
    affected_months = materialize(_find_affected_first_months(batch_months, state_df))
    if not (loads := _get_quarter_loads(affected_months)):
        return
    quarters = [load.start for load in loads]
    first_month_stats = FirstMonthStats(affected_months)

    # Appended rows are read back directly, so only months with existing state need a join.
    revised_keys = affected_months.filter("is_revised").select(*PERIOD_KEY)
    new_folders, revised_df, retained_quarter = run_in_parallel(
        warehouse.spark,
        lambda: append_once(state_table, first_month_stats.pick(dated_df), batch_id),
        lambda: materialize(
            lookup_join(state_df, revised_keys, PERIOD_KEY, "left_semi")
        ),
        lambda: (
            get_retained_quarter(loads, warehouse.table(SNAPSHOT).read())
            if with_snapshot
            else None
        ),
    )
    affected_df = _select_history_inputs(
        state_table.read_appended(new_folders)
    ).unionByName(revised_df)
    if retained_quarter:
        upsert_price_tables(
            affected_df,
            semi_join(
                for_month(state_table.read([retained_quarter]), retained_quarter),
                affected_months,
                CODE_KEY,
            ),
            warehouse,
            run_time,
            quarters=quarters,
            kept_quarter=retained_quarter,
            first_months=first_month_stats,
        )
    else:
        merge_history(
            affected_df,
            warehouse,
            run_time,
            quarters=quarters,
            census=first_month_stats,
        )


def keep_consolidated_current(
    feed: DataFrame,
    warehouse: Warehouse,
    *,
    base_feed: DataFrame | None = None,
    clock: Callable[[], datetime] = datetime.now,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the consolidated table for each micro-batch, without rereading earlier batches."""
    state_table = warehouse.table(LATEST_FEED_ROWS)
    _bootstrap_state(
        warehouse.table(CONSOLIDATED),
        state_table,
        base_feed,
        lambda df: to_feed_schema(get_latest_two_rows(df)),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_state(state_df: DataFrame) -> DataFrame:
            return to_feed_schema(get_latest_two_rows(state_df.unionByName(batch_df)))

        rewrite_once(state_table, merge_state, batch_id)
        replace_consolidated(state_table.read(), warehouse, clock())

    return start_foreach_batch(
        feed, write_batch, warehouse.checkpoint_of("consolidated"), every
    )


@scratch_scope()
def _bootstrap_state(
    built: Table,
    state: Table,
    base_feed: DataFrame | None,
    needed: Callable[[DataFrame], DataFrame],
) -> None:
    """Initialize the state table from ``needed(base_feed)`` when a stream first starts."""
    if state.exists():
        return
    if base_feed is not None:
        state.replace(needed(base_feed))
    elif built.version().folders:
        raise ValueError(
            f"{built.spec.name} was built in batch; name the feed it was built from"
        )


def _get_quarter_loads(code_months: DataFrame) -> list[QuarterLoad]:
    """Count each quarter's (code, month) pairs, both in its first calendar month and in total."""
    quarter_start = trunc("period_date", "quarter")
    counts = code_months.groupBy(quarter_start).agg(
        count_if(quarter_start == col("period_date")), count("*")
    )
    return [QuarterLoad(*row) for row in counts.collect()]


def _select_history_inputs(state_df: DataFrame) -> DataFrame:
    period = period_from_valid_label(col("month_year"))
    return state_df.select(*HISTORY_INPUTS.names, period.alias("period_date"))


def _aggregate_earliest_periods(
    code_months: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the earliest period per code and quarter, its summed ``rows``, and ``aggregates``."""
    period = col("period_date")
    monthly_counts = [
        F.sum(when(F.month(period) % 3 == month, col("rows"))) for month in (1, 2, 0)
    ]
    return (
        code_months.groupBy(*CODE_KEY, trunc(period, "quarter").alias("quarter"))
        .agg(
            F.min(period).alias("period_date"),
            coalesce(*monthly_counts).alias("rows"),
            *aggregates,
        )
        .drop("quarter")
    )


def _find_affected_first_months(
    batch_months: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Return the micro-batch's months that are the earliest so far for their code and quarter.

    ``is_revised`` marks months that already have state rows, as all do when a batch is replayed.
    """
    state_months = state_df.select(*PERIOD_KEY, lit(1).alias("rows"))
    period = col("period_date")
    is_new = col("is_new")
    first_months = _aggregate_earliest_periods(
        union_with_label("is_new", {True: batch_months, False: state_months}),
        F.min(when(is_new, period)).alias("first_delivered"),
        F.min(when(~is_new, period)).alias("first_kept"),
    )
    return first_months.filter(col("first_delivered") == period).select(
        *PERIOD_KEY, "rows", period.eqNullSafe(col("first_kept")).alias("is_revised")
    )
