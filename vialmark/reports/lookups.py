"""Drug lookups by code, report filter or label keyword."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from vialmark.functions.numbers import PRICE, mean
from vialmark.functions.text import has_any_word
from vialmark.plans.both_tables import union_price_rows
from vialmark.plans.feed import filter_by_codes, filter_by_periods
from vialmark.plans.series import count_known_prices
from vialmark.plans.staging import add_listed_prices, dated_rows
from vialmark.schemas import PRICE_TYPES


@dataclass(frozen=True)
class ReportFilter:
    """Filters for the drug report. Values must match exactly; unset filters are ignored."""

    codes: Sequence[str] | None = None
    manufacturers: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    first_period: date | None = None
    last_period: date | None = None


def optional_isin(column: str, values: Sequence[str] | None) -> Column:
    """Return an ``isin`` predicate on the column, or a true literal if ``values`` is None."""
    return lit(True) if values is None else col(column).isin(list(values))


def filter_prices(feed: DataFrame, filters: ReportFilter) -> DataFrame:
    """Return the listed prices of matching packages. All filters are pushed down to the scan."""
    filtered_df = feed.filter(
        optional_isin("labeler_name", filters.manufacturers)
        & optional_isin("product_category", filters.categories)
    )
    if filters.codes is not None:
        filtered_df = filter_by_codes(filtered_df, filters.codes)
    filtered_df = filter_by_periods(
        filtered_df, filters.first_period, filters.last_period
    )
    return add_listed_prices(dated_rows(filtered_df)).select(
        "hcpcs_code",
        "ndc2",
        col("labeler_name").alias("manufacturer"),
        "product_category",
        "period_date",
        *[col(f"listed_{name}").alias(name) for name in PRICE_TYPES],
    )


def drug_history(unified: DataFrame, code: str) -> DataFrame:
    """Return all monthly records for a code, numbered newest first."""
    return _add_row_number(
        unified.filter(col("hcpcs_code") == code), desc("period_date")
    )


def quarterly_trend(unified: DataFrame, code: str) -> DataFrame:
    """Return a code's mean ASP and WAC per quarter, numbered oldest first.

    Months are weighted equally.
    """
    quarterly_df = (
        unified.filter(col("hcpcs_code") == code)
        .groupBy("hcpcs_code", "quarter_label")
        .agg(
            F.min("period_date").alias("first_period"),
            mean(col("asp"), PRICE).alias("avg_asp"),
            mean(col("wac"), PRICE).alias("avg_wac"),
        )
    )
    return _add_row_number(quarterly_df, asc("first_period")).drop(
        "hcpcs_code", "first_period"
    )


def filter_complete_records(unified: DataFrame) -> DataFrame:
    """Return the monthly records where ASP, WAC and AWP are all present."""
    return unified.filter(count_known_prices() == len(PRICE_TYPES))


def search_drugs(
    snapshot: DataFrame, history: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return rows from either table whose drug label contains any keyword (case-insensitive)."""
    matched_df = union_price_rows(snapshot, history).filter(
        has_any_word(col("hcpcs_drug"), keywords)
    )
    return matched_df.select(
        "table_name", "hcpcs_code", "period_label", "hcpcs_drug", "manufacturer"
    )


def _add_row_number(df: DataFrame, order_by: Column) -> DataFrame:
    """Number a single code's rows. One row per month or quarter keeps the partition small."""
    row_number = F.row_number().over(Window.partitionBy("hcpcs_code").orderBy(order_by))
    return df.select(row_number.cast("long").alias("row_no"), "*")
