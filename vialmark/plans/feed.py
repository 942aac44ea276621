"""Predicates and filters for the raw feed. The filters leave raw string values unchanged.

A *valid* row has a code and a month label that passes basic format checks. A *dated* row is a valid
row whose label parses to a month; only dated rows are loaded into the price tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, octet_length, when

from vialmark.functions.dates import (
    is_valid_month_label,
    period_from_valid_label,
    quarter_month_bounds,
    is_in_date_range,
)
from vialmark.functions.text import cut

CODE_WIDTH = 100

# The label column's value in a header row, and the byte length of the shortest label, "May.2024".
HEADER_LABEL = "month_year"
MIN_LABEL_BYTES = 8

# Beyond this many years, pushing down one predicate per year costs more than it saves in reads.
_MAX_PUSHED_YEARS = 10


def billing_code() -> Column:
    """Return the HCPCS code, truncated to the width used in the price tables."""
    return cut(col("hcpcs_code"), CODE_WIDTH)


def has_code_and_label() -> Column:
    """Check only that a row has a code and a label and is not a header row."""
    return isnotnull("hcpcs_code") & (col("month_year") != HEADER_LABEL)


def is_valid() -> Column:
    """Check that a row has a code and a label that contains a dot and meets the minimum length."""
    label = col("month_year")
    has_min_length = octet_length(label) >= MIN_LABEL_BYTES
    return isnotnull("hcpcs_code") & label.contains(".") & has_min_length


def has_valid_period() -> Column:
    """Check that a row is valid and its label parses to a period."""
    return is_valid() & is_valid_month_label(col("month_year"))


def rejection_reason() -> Column:
    """Return the reason a row is excluded from the price tables, or null for a dated row."""
    label = col("month_year")
    return (
        when(isnull("hcpcs_code"), "no_code")
        .when(label.isNull(), "no_label")
        .when(label == HEADER_LABEL, "header")
        .when(~label.contains("."), "no_dot")
        .when(octet_length(label) < MIN_LABEL_BYTES, "too_short")
        .when(~is_valid_month_label(label), "no_period")
    )


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the rejected rows with all their columns and a rejection ``reason``."""
    return feed.withColumn("reason", rejection_reason()).filter(isnotnull("reason"))


def filter_arrived_before(feed: DataFrame, day: date) -> DataFrame:
    """Return the feed as of the start of ``day``. Rows with a null arrival date are always kept."""
    return feed.filter(isnull("updateddate") | (col("updateddate") < day))


def filter_by_periods(
    rows: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to month labels from ``start`` to ``end``, inclusive. None leaves a bound open."""
    label = col("month_year")
    if start and end and 0 <= end.year - start.year < _MAX_PUSHED_YEARS:
        # Suffix predicates are pushed down to Parquet, where dictionary filtering skips row groups.
        years = range(start.year, end.year + 1)
        rows = rows.filter(reduce(or_, [label.endswith(str(year)) for year in years]))
    return rows.filter(
        is_valid_month_label(label)
        & is_in_date_range(period_from_valid_label(label), start, end)
    )


def for_month(rows: DataFrame, day: date) -> DataFrame:
    """Filter to the month that contains ``day``, regardless of how its label is spelled."""
    period = day.replace(day=1)
    return filter_by_periods(rows, period, period)


def for_quarter(rows: DataFrame, day: date) -> DataFrame:
    """Filter to the quarter that contains ``day``."""
    return filter_by_periods(rows, *quarter_month_bounds(day))


def filter_by_codes(feed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Filter to exactly these billing codes, using the raw column to allow predicate pushdown."""
    raw_code = col("hcpcs_code")
    exact_match = raw_code.isin([code for code in codes if len(code) < CODE_WIDTH])
    prefix_matches = [
        raw_code.startswith(code) for code in codes if len(code) == CODE_WIDTH
    ]
    return feed.filter(reduce(or_, prefix_matches, exact_match))
