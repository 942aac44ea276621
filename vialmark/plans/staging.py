"""Parse raw strings into typed rows. Every step is a narrow transformation, so nothing shuffles.

Each step passes other columns through unchanged. Spark's column pruning skips reading and parsing
unused columns, so callers don't need to select them up front.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vialmark import schemas
from vialmark.functions.dates import (
    period_from_valid_label,
    quarter_from_valid_label,
    period_of,
    quarter_label,
    read_effective_date,
)
from vialmark.functions.numbers import PRICE, null_if_zero, divide_half_up, read_number
from vialmark.functions.text import cut
from vialmark.plans.feed import billing_code, has_valid_period, is_valid

# The payment limit is the average sales price plus six percent.
PAYMENT_MARKUP = Decimal("1.06")

# Maximum lengths of the staged string columns, in code points.
STAGED_WIDTHS = {
    "manufacturer": 255,
    "ndc2": 50,
    "drug_name": 500,
    "hcpcs_code_dosage": 100,
    "j_code_desc": 500,
    "month_name": 20,
    "year_name": 10,
}
LABEL_WIDTH = 20

STAGED_NUMBERS = (
    "billunitspkg",
    "payment_limit",
    "apc_payment_limit",
    "asp_override",
    "current_wac_package_price",
    "current_awp_package_price",
)
EFFECTIVE_DATES = ("current_wac_effect_date", "current_awp_effect_date")

# Maps each median column in the snapshot and history to its source unit price column.
UNIT_PRICE_MEDIANS = {"median_wac": "wac_per_unit", "median_awp": "awp_per_unit"}


def stage(feed: DataFrame) -> DataFrame:
    """Build the staging table: one typed row per valid feed row, even if its period is null."""
    label = col("month_year")
    valid_df = feed.filter(is_valid()).withColumns(
        {
            "hcpcs_code": billing_code(),
            "month_year": cut(label, LABEL_WIDTH),
            "period_date": period_of(label),
        }
    )
    return parse_and_price_rows(add_quarter(valid_df)).select(schemas.STAGED.names)


def dated_rows(feed: DataFrame) -> DataFrame:
    """Keep rows with a valid period and derive the code, ``period_date`` and ``quarter_label``.

    Other columns are left unparsed. ``raw_code`` preserves the original source code value.
    """
    return feed.filter(has_valid_period()).withColumns(
        {
            "raw_code": col("hcpcs_code"),
            "hcpcs_code": billing_code(),
            "period_date": period_from_valid_label(col("month_year")),
            "quarter_label": quarter_from_valid_label(col("month_year")),
        }
    )


def to_feed_schema(dated_df: DataFrame) -> DataFrame:
    """Convert `dated_rows` output back to the raw feed schema."""
    return dated_df.withColumn("hcpcs_code", col("raw_code")).select(schemas.FEED.names)


def stage_dated_rows(feed: DataFrame) -> DataFrame:
    """Parse the feed rows that have a valid period and derive their prices."""
    return parse_and_price_rows(dated_rows(feed))


def add_quarter(df: DataFrame) -> DataFrame:
    """Add ``quarter_label``, derived from ``period_date``."""
    return df.withColumn("quarter_label", quarter_label(col("period_date")))


def add_period(df: DataFrame) -> DataFrame:
    """Add ``period_date`` and ``quarter_label`` from the month label; null if it is unparseable."""
    return add_quarter(df.withColumn("period_date", period_of(col("month_year"))))


def parse_and_price_rows(df: DataFrame) -> DataFrame:
    """Parse the raw feed columns and derive unit prices and ASP."""
    return add_asp(add_unit_prices(parse_columns(df)))


def parse_columns(df: DataFrame) -> DataFrame:
    """Truncate strings and parse the numeric and date columns present. Invalid values become null."""
    parsers = {
        **{name: partial(cut, width=width) for name, width in STAGED_WIDTHS.items()},
        **dict.fromkeys(STAGED_NUMBERS, read_number),
        **dict.fromkeys(EFFECTIVE_DATES, read_effective_date),
    }
    renamed_df = df.withColumnRenamed("labeler_name", "manufacturer")
    return renamed_df.withColumns(
        {
            name: parse(col(name))
            for name, parse in parsers.items()
            if name in renamed_df.columns
        }
    )


def add_unit_prices(df: DataFrame) -> DataFrame:
    """Add WAC and AWP per billing unit. Zero and negative prices are kept; zero units yield null."""
    units = col("billunitspkg")
    return df.withColumns(
        {
            "wac_per_unit": divide_half_up(
                col("current_wac_package_price"), units, PRICE
            ),
            "awp_per_unit": divide_half_up(
                col("current_awp_package_price"), units, PRICE
            ),
        }
    )


def add_asp(df: DataFrame, markup: Decimal = PAYMENT_MARKUP) -> DataFrame:
    """Set ``asp`` to the manual override, falling back to the payment limit divided by ``markup``."""
    derived_asp = divide_half_up(null_if_zero(col("payment_limit")), lit(markup), PRICE)
    return df.withColumn(
        "asp", coalesce(null_if_zero(col("asp_override")), derived_asp)
    )


def add_listed_prices(df: DataFrame) -> DataFrame:
    """Add the source-provided unit prices to unparsed feed rows.

    The report tables use these prices, whereas the snapshot and history derive their own.
    """
    override = null_if_zero(read_number(col("asp_override")))
    return df.withColumns(
        {
            "listed_asp": coalesce(override, read_number(col("asp"))),
            "listed_wac": read_number(col("current_wac_unit_price")),
            "listed_awp": read_number(col("current_awp_unit_price")),
        }
    )
