"""Column expressions for month and quarter labels, effective dates and timezone-naive timestamps.

A *period* is the first day of the month identified by a label such as ``July.2024``. Labels don't
sort chronologically, so always order by the period or the quarter's start date.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    find_in_set,
    greatest,
    length,
    lit,
    lower,
    make_date,
    quarter,
    replace,
    substring,
    substring_index,
    when,
)

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# The only misspelling common enough in the feed to be accepted.
MISSPELT_FEBRUARY = "Feburary"

# Two-digit years at or above the pivot map to the 1900s, the rest to the 2000s.
_CENTURY_PIVOT = "70"

_YEAR_PATTERN = "[1-9][0-9]{3}"
_MONTH_NAME_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)
_MONTH_LABEL_PATTERN = (
    rf"\A(?:(?i:{_MONTH_NAME_PATTERN})|{MISSPELT_FEBRUARY})[.-]{_YEAR_PATTERN}\z"
)
_QUARTER_LABEL_PATTERN = rf"\AQ[1-4]{_YEAR_PATTERN}\z"
_EFFECTIVE_DATE_PATTERN = rf"\A[0-9][0-9]?/[0-9][0-9]?/(?:[0-9][0-9]|{_YEAR_PATTERN})\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]\z"


def is_valid_month_label(label: Column) -> Column:
    """Check that the label is an English month name, ``.`` or ``-``, and a four-digit year."""
    return label.rlike(_MONTH_LABEL_PATTERN)


def period_from_valid_label(label: Column) -> Column:
    """Parse the period from a label already validated by `is_valid_month_label`."""
    return make_date(
        substring(label, -4, 4).try_cast("int"), _month_number(label), lit(1)
    )


def quarter_from_valid_label(label: Column) -> Column:
    """Convert a validated month label to a quarter label, without an intermediate date."""
    return concat(lit("Q"), ceil(_month_number(label) / 3), substring(label, -4, 4))


def period_of(label: Column) -> Column:
    """Parse the period from a month label, or return null if the label is invalid."""
    return when(is_valid_month_label(label), period_from_valid_label(label))


def quarter_label(date_col: Column) -> Column:
    """Format a date as a calendar quarter label, such as ``Q32024``."""
    return concat(lit("Q"), quarter(date_col), F.year(date_col))


def quarter_start(label: Column) -> Column:
    """Return the start date for a quarter label such as ``Q32024``, or null if it is invalid."""
    first_month = substring(label, 2, 1).try_cast("int") * 3 - 2
    start = concat(substring(label, 3, 4), lit("-"), first_month).try_cast("date")
    return when(label.rlike(_QUARTER_LABEL_PATTERN), start)


def quarter_ordinal(date_col: Column) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by one."""
    return F.year(date_col) * 4 + quarter(date_col) - 1


def quarter_month_bounds(day: date) -> tuple[date, date]:
    """Return the periods of the first and last months in the date's quarter."""
    first_month = (day.month - 1) // 3 * 3 + 1
    return date(day.year, first_month, 1), date(day.year, first_month + 2, 1)


def is_in_date_range(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check that the date is non-null and in the inclusive range; either bound may be ``None``."""
    # A filter re-evaluates the date expression at every reference, so each branch minimizes them.
    if start and end:
        return date_col == start if start == end else date_col.between(start, end)
    if start or end:
        return date_col >= start if start else date_col <= end
    return date_col.isNotNull()


def read_effective_date(text: Column) -> Column:
    """Parse ``M/D/YY`` or ``M/D/YYYY``; return null for other formats and invalid dates."""
    year = substring_index(text, "/", -1)
    century = (
        when(length(year) == 4, "").when(year < _CENTURY_PIVOT, "20").otherwise("19")
    )
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    parsed_date = concat(century, year, lit("-"), month_and_day).try_cast("date")
    return when(text.rlike(_EFFECTIVE_DATE_PATTERN), parsed_date)


def parse_iso_date(text: Column) -> Column:
    """Parse strict ``YYYY-MM-DD``; return null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, truncated toward zero."""
    return (end - start).cast("long")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the minutes between two ``timestamp_ntz`` values, truncated toward zero."""
    return (end - start).cast("interval minute").cast("long")


def _month_number(label: Column) -> Column:
    short_names = ",".join(name[:3].lower() for name in MONTH_NAMES)
    position = find_in_set(lower(substring(label, 1, 3)), lit(short_names))
    # Spark may evaluate this before invalid labels are filtered out, and month 0 would raise.
    return greatest(position, lit(1))
