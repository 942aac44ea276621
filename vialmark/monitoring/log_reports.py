"""Refresh log reports. Statuses are matched exactly, so manually edited entries may be missed."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract,
    row_number,
    struct,
    when,
)

from vialmark import schemas
from vialmark.functions.dates import (
    elapsed_seconds,
    quarter_start,
    timestamp_ntz_literal,
)
from vialmark.monitoring.entries import (
    COMPLETED,
    COMPLETED_QUARTER,
    COUNTS_SUFFIX_PATTERN,
    ERROR,
    FAILURE_STATUSES,
    IN_PROGRESS,
    MANUAL,
    QUARTER_TAG_PATTERN,
    RANGE_PATTERN,
    STARTED,
    format_run_tag,
)
from vialmark.operators.ordering import top_rows
from vialmark.operators.summaries import combine_summaries


def recent_entries(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent entries by start time."""
    return top_rows(log.select(schemas.LOG.names), _newest_first(), limit)


def failures(log: DataFrame) -> DataFrame:
    """Return all errors and failures, newest first."""
    return (
        log.filter(_status_is(*FAILURE_STATUSES))
        .select(schemas.LOG.names)
        .orderBy(_newest_first())
    )


def last_success(log: DataFrame) -> DataFrame:
    """Return the most recently completed entry, if any."""
    completed = log.filter(_status_is(COMPLETED)).select(schemas.LOG.names)
    return completed.orderBy(desc_nulls_last("completed_at"), desc("id")).limit(1)


def open_runs(log: DataFrame) -> DataFrame:
    """Return started entries with no completion time, newest first."""
    open_entries = log.filter(_status_is(STARTED) & isnull("completed_at"))
    return (
        open_entries.select(schemas.LOG.names)
        .drop("completed_at")
        .orderBy(_newest_first())
    )


def runs_on_day(log: DataFrame, day: date) -> DataFrame:
    """Return entries started on ``day``, newest first, with duration and any row counts."""
    bounds = [
        timestamp_ntz_literal(datetime.combine(day, time_of_day))
        for time_of_day in (time.min, time.max)
    ]
    row_count_cols = [
        name for name in schemas.LOG_ROW_COUNTS.names if name in log.columns
    ]
    return (
        log.filter(col("started_at").between(*bounds))
        .select(
            *schemas.LOG.names, _duration().alias("duration_seconds"), *row_count_cols
        )
        .drop("message")
        .orderBy(_newest_first())
    )


def quarters_done(log: DataFrame) -> DataFrame:
    """Return each quarter's completion count and latest reported row counts.

    Entries whose message can't be parsed are counted under a null quarter.
    """
    suffix_pattern = QUARTER_TAG_PATTERN + COUNTS_SUFFIX_PATTERN
    report = struct(
        "completed_at",
        "id",
        _extract_number(suffix_pattern, 3).alias("last_pricing_rows"),
        _extract_number(suffix_pattern, 4).alias("last_historical_rows"),
    )
    return (
        log.filter(_status_is(COMPLETED_QUARTER))
        .select(
            _extract_quarter_label(suffix_pattern).alias("quarter_label"),
            report.alias("report"),
        )
        .groupBy("quarter_label")
        .agg(count("*").alias("times_done"), F.max("report").alias("last"))
        .select("quarter_label", "times_done", "last.*")
        .drop("completed_at", "id")
    )


def run_outcomes(log: DataFrame) -> DataFrame:
    """Classify each snapshot and history refresh as completed, completed with errors or unfinished.

    Entries are grouped into runs by their shared start time.
    """
    outcome = (
        when(~col("finished"), "unfinished")
        .when(col("errors") > 0, "completed_with_errors")
        .otherwise("completed")
    )
    is_refresh_entry = (
        (col("refresh_type") == MANUAL)
        & isnotnull("started_at")
        & _status_is(STARTED, COMPLETED_QUARTER, ERROR, COMPLETED)
    )
    runs = (
        log.filter(is_refresh_entry)
        .groupBy("started_at")
        .agg(
            bool_or(_status_is(STARTED)).alias("begun"),
            bool_or(_status_is(COMPLETED)).alias("finished"),
            count_if(_status_is(COMPLETED_QUARTER)).alias("quarters_done"),
            count_if(_status_is(ERROR)).alias("errors"),
            F.max("completed_at").alias("last_activity"),
        )
    )
    return runs.filter("begun").select(
        "started_at",
        "quarters_done",
        "errors",
        outcome.alias("outcome"),
        "last_activity",
        elapsed_seconds(col("started_at"), col("last_activity")).alias(
            "duration_seconds"
        ),
    )


def daily_activity(log: DataFrame) -> DataFrame:
    """Summarize entries, completions, failures and max duration by day and type (batch or stream)."""
    return log.groupBy(
        col("started_at").cast("date").alias("run_day"), "refresh_type"
    ).agg(
        count("*").alias("entries"),
        count_if(_status_is(COMPLETED)).alias("completed"),
        count_if(_status_is(*FAILURE_STATUSES)).alias("faults"),
        F.max(when(_status_is(COMPLETED), _duration())).alias("longest_seconds"),
    )


def audit_trail(log: DataFrame, first_id: int) -> DataFrame:
    """Return the entries of the refresh starting at ``first_id``, with parsed quarters and counts."""
    run_entries = _get_run_entries(log, first_id)
    run_window = Window.partitionBy("started_at").orderBy("id")
    total_quarters = run_entries.filter(_status_is(COMPLETED_QUARTER)).count()
    return run_entries.select(
        row_number().over(run_window).cast("long").alias("entry_no"),
        "id",
        "refresh_type",
        "status",
        quarter_start(_extract_quarter_label(QUARTER_TAG_PATTERN)).alias(
            "quarter_start"
        ),
        lit(total_quarters).cast("long").alias("total_quarters"),
        _extract_number(COUNTS_SUFFIX_PATTERN, 1).alias("pricing_rows"),
        _extract_number(COUNTS_SUFFIX_PATTERN, 2).alias("historical_rows"),
        "message",
    )


def run_progress(log: DataFrame, first_id: int | None = None) -> DataFrame:
    """Return a one-row progress summary of the refresh starting at ``first_id`` (default: latest).

    ``duplicate_ids`` is computed over the whole log and should be 0.
    """
    start_entries = log.filter(_status_is(STARTED) & (col("refresh_type") == MANUAL))
    candidates = (
        start_entries
        if first_id is None
        else start_entries.filter(col("id") == first_id)
    )
    if (run_id := candidates.agg(F.max("id")).first()[0]) is None:
        raise LookupError("The log has no such refresh")
    is_start = _status_is(STARTED)
    is_quarter_done = _status_is(COMPLETED_QUARTER)

    def extract_range_field(group: int, data_type: str) -> Column:
        value = regexp_extract("message", RANGE_PATTERN, group).try_cast(data_type)
        return F.max(when(is_start, value))

    unfinished_quarter = when(
        ~is_quarter_done, _extract_quarter_label(QUARTER_TAG_PATTERN)
    )
    quarter_entry_id = when(is_quarter_done | _status_is(IN_PROGRESS), col("id"))
    progress = _get_run_entries(log, run_id).agg(
        F.max("started_at").alias("started_at"),
        max_by("status", "id").alias("status"),
        extract_range_field(2, "date").alias("first_period"),
        extract_range_field(3, "date").alias("last_period"),
        extract_range_field(1, "long").alias("total_quarters"),
        count_if(is_quarter_done).alias("quarters_done"),
        max_by(unfinished_quarter, quarter_entry_id).alias("current_quarter"),
    )
    duplicates = log.agg((count("*") - count_distinct("id")).alias("duplicate_ids"))
    return combine_summaries(progress, duplicates)


def _get_run_entries(log: DataFrame, first_id: int) -> DataFrame:
    """Return a run's entries (two per quarter plus a few), which may interleave with other runs."""
    belongs_to_run = (col("id") == first_id) | col("message").startswith(
        format_run_tag(first_id)
    )
    return log.filter((col("id") >= first_id) & belongs_to_run)


def _status_is(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def _newest_first() -> list[Column]:
    return [desc_nulls_last("started_at"), desc("id")]


def _duration() -> Column:
    return elapsed_seconds(col("started_at"), col("completed_at"))


def _extract_number(pattern: str, group: int) -> Column:
    return regexp_extract("message", pattern, group).try_cast("long")


def _extract_quarter_label(pattern: str) -> Column:
    """Build a quarter label from the pattern's first two capture groups (quarter and year)."""
    quarter, year = (regexp_extract("message", pattern, group) for group in (1, 2))
    return when(quarter != "", concat(lit("Q"), quarter, year))
