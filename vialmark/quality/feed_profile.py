"""Profile the coverage and completeness of the raw feed."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    max_by,
    month,
    struct,
    trim,
    trunc,
    when,
)

from vialmark.functions.dates import (
    is_valid_month_label,
    period_of,
    quarter_start,
    read_effective_date,
)
from vialmark.functions.numbers import read_number
from vialmark.operators.summaries import combine_summaries, total
from vialmark.plans.feed import billing_code, has_code_and_label, is_valid
from vialmark.plans.snapshot import FIRST_MONTH
from vialmark.plans.staging import (
    EFFECTIVE_DATES,
    STAGED_NUMBERS,
    add_listed_prices,
    add_period,
    dated_rows,
    parse_and_price_rows,
)
from vialmark.quality.labels import earliest_label, latest_label
from vialmark.schemas import QUARTER_KEY

_NUMBER_COLUMNS = (
    *STAGED_NUMBERS,
    "asp",
    "current_wac_unit_price",
    "current_awp_unit_price",
)


def summarize_feed_quarters(
    feed: DataFrame, snapshot_months: Sequence[int] = FIRST_MONTH
) -> DataFrame:
    """Count the snapshot and history rows that a refresh would produce for each quarter.

    ``snapshot_months`` specifies which months of a quarter (1 to 3) are loaded into the snapshot.
    """
    period = col("period_date")
    in_snapshot = ((month(period) - 1) % 3 + 1).isin(*snapshot_months)
    snapshot_label = when(in_snapshot, col("month_year"))
    return (
        dated_rows(feed)
        .groupBy(trunc(period, "quarter").alias("quarter_start"))
        .agg(
            count_distinct("hcpcs_code", snapshot_label).alias("pricing_rows"),
            count_distinct("hcpcs_code").alias("historical_rows"),
        )
    )


def feed_extent(feed: DataFrame) -> DataFrame:
    """Return one row with the date range a refresh would cover and the source's code counts.

    Source metrics include every row with a code and a label, even if the label is hyphenated.
    """
    labelled_df = feed.filter(has_code_and_label())

    labels = add_period(
        labelled_df.select("month_year", is_valid().alias("valid")).distinct()
    )
    valid_period = when(col("valid"), col("period_date"))
    date_range = labels.agg(
        F.min(valid_period).alias("earliest_period"),
        F.max(valid_period).alias("latest_period"),
        count_distinct(trunc(valid_period, "quarter")).alias("total_quarters"),
        latest_label().alias("latest_source_month"),
    )

    code_counts = (
        labelled_df.groupBy("hcpcs_code")
        .agg(F.max(period_of(col("month_year"))).alias("last_seen"))
        .groupBy("last_seen")
        .count()
        .agg(
            total(col("count")).alias("unique_drugs"),
            coalesce(max_by("count", "last_seen"), lit(0)).alias(
                "drugs_in_latest_month"
            ),
        )
    )
    return combine_summaries(date_range, code_counts)


def summarize_source_coverage(feed: DataFrame) -> DataFrame:
    """Count valid rows, codes and months per feed quarter, along with the invalid rows."""
    parseable_df = feed.filter(
        isnotnull("hcpcs_code") & is_valid_month_label(col("month_year"))
    )
    code_month_counts = add_period(
        parseable_df.groupBy("hcpcs_code", "month_year").count()
    ).withColumns(
        {
            "valid_code": when(is_valid(), billing_code()),
            "valid_label": when(is_valid(), col("month_year")),
        }
    )
    is_valid_row = isnotnull("valid_label")
    row_count = col("count")
    return code_month_counts.groupBy("quarter_label").agg(
        quarter_start(col("quarter_label")).alias("quarter_start"),
        total(when(is_valid_row, row_count)).alias("total_rows"),
        count_distinct("valid_code").alias("unique_drugs"),
        count_distinct("valid_label").alias("distinct_months"),
        earliest_label("valid_label").alias("first_month"),
        latest_label("valid_label").alias("last_month"),
        total(when(~is_valid_row, row_count)).alias("filtered_rows"),
    )


def feed_completeness(feed: DataFrame) -> DataFrame:
    """Count missing, parseable and malformed values per quarter for each numeric or date column."""
    parsers = {
        **dict.fromkeys(_NUMBER_COLUMNS, read_number),
        **dict.fromkeys(EFFECTIVE_DATES, read_effective_date),
    }

    def count_values(name: str) -> Column:
        non_blank_count = count_if(trim(name) != "")
        parsed_count = count(parsers[name](col(name)))
        return struct(
            (count("*") - non_blank_count).alias("missing_rows"),
            parsed_count.alias("readable_rows"),
            (non_blank_count - parsed_count).alias("unreadable_rows"),
        ).alias(name)

    quarterly_counts = (
        dated_rows(feed).groupBy("quarter_label").agg(*map(count_values, parsers))
    )
    column_counts = quarterly_counts.unpivot(
        "quarter_label", list(parsers), "column_name", "tally"
    )
    return column_counts.select("quarter_label", "column_name", "tally.*")


def find_asp_mismatches(
    feed: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find codes and quarters where the derived and listed ASP differ by more than ``tolerance``."""
    priced_df = parse_and_price_rows(add_listed_prices(dated_rows(feed)))
    asp_diffs = priced_df.select(
        *QUARTER_KEY, F.abs(col("asp") - col("listed_asp")).alias("gap")
    )
    quarterly_stats = asp_diffs.groupBy(*QUARTER_KEY).agg(
        count("gap").alias("compared_rows"),
        count_if(col("gap") > tolerance).alias("mismatched_rows"),
        F.max("gap").alias("max_gap"),
    )
    return quarterly_stats.filter(col("mismatched_rows") > 0)
