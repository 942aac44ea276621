"""Refresh log constants and message formats, shared by log writers and reports."""

from __future__ import annotations

from datetime import date

# Log entry statuses.
STARTED = "STARTED"
IN_PROGRESS = "IN_PROGRESS"
COMPLETED_QUARTER = "COMPLETED_QUARTER"
COMPLETED = "COMPLETED"
ERROR = "ERROR"
FAILED = "FAILED"
FAILURE_STATUSES = (ERROR, FAILED)

# Run types: a snapshot and history refresh, a scheduled or manual report rebuild, the daily
# cycle that runs both, and a restore from backup.
MANUAL = "manual"
SCHEDULED = "daily_auto"
MANUAL_REBUILD = "manual_refresh"
CYCLE = "daily_cycle"
RESTORE = "restore"

REBUILT_MESSAGE = "Report tables rebuilt"

QUARTER_TAG_PATTERN = r"\(Q([1-4])-([0-9]{4})\)"
COUNTS_SUFFIX_PATTERN = r" - Pricing: ([0-9]{1,18}), Historical: ([0-9]{1,18})\z"
RANGE_PATTERN = r": ([0-9]{1,5}) quarters(?:, from ([0-9-]{10}) to ([0-9-]{10}))?\z"


def format_run_tag(first_id: int) -> str:
    """Format the message prefix that identifies a run, since runs can share a start time."""
    return f"Run {first_id}: "


def format_range_suffix(
    n_quarters: int, first_period: date | None, last_period: date | None
) -> str:
    """Format the feed's quarter count and date range as a suffix for a run's first message."""
    date_range = f", from {first_period} to {last_period}" if n_quarters else ""
    return f": {n_quarters} quarters{date_range}"


def format_quarter_tag(day: date) -> str:
    """Format a date's quarter as a message tag, such as ``(Q3-2019)``."""
    return f"(Q{(day.month + 2) // 3}-{day.year})"


def format_counts_suffix(pricing_rows: int, historical_rows: int) -> str:
    """Format the message suffix that reports incoming row counts for snapshot and history."""
    return f" - Pricing: {pricing_rows}, Historical: {historical_rows}"
