"""Report queries over a data folder, using its report tables if built and its feed otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialmark.defaults import CATCH_ALL_CODE, REPORT_DATE
from vialmark.reports import dashboard, drug_report, lookups
from vialmark.reports.lookups import ReportFilter
from vialmark.reports.tables import DerivedTables, StoredTables, get_report_tables
from vialmark.sources.inputs import DataFolder

_LEADING_MANUFACTURERS = ReportFilter(
    manufacturers=("Quovrel Pharma", "Thulmex Labs, Inc.", "Oskwyn Biologics"),
    categories=("Biologic", "Small molecule"),
    first_period=date(2023, 1, 1),
    last_period=date(2024, 12, 1),
)
_LAST_TWO_YEARS = ReportFilter(
    first_period=date(2023, 1, 1), last_period=date(2024, 12, 1)
)


def pricing_table(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the dashboard table of current ASP, previous ASP and change for the first codes."""
    return dashboard.build_pricing_table(
        _get_report_tables(spark, data_dir).consolidated(), limit
    )


def top_asp_changes(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return bar chart data for the brands with the highest mean ASP change."""
    return dashboard.get_top_asp_changes(
        _get_report_tables(spark, data_dir).consolidated(), limit
    )


def ratios_by_brand(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return bar chart data for mean ASP/WAC and ASP/AWP ratios by brand."""
    return dashboard.compute_ratios_by_brand(
        _get_report_tables(spark, data_dir).consolidated(), limit
    )


def price_trends_last_year(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return line chart data: mean ASP, WAC and AWP per code and month over the trailing year."""
    series = _get_report_tables(spark, data_dir).series(
        dashboard.get_trailing_year_range(report_date)
    )
    return dashboard.compute_price_trends(series, report_date)


def drug_history(
    spark: SparkSession, data_dir: str, code: str = CATCH_ALL_CODE
) -> DataFrame:
    """Return all monthly prices for a code, newest first."""
    return lookups.drug_history(
        _get_report_tables(spark, data_dir).unified([code]), code
    )


def quarterly_trend(
    spark: SparkSession, data_dir: str, code: str = CATCH_ALL_CODE
) -> DataFrame:
    """Return a code's mean ASP and WAC per quarter, in chronological order."""
    return lookups.quarterly_trend(
        _get_report_tables(spark, data_dir).unified([code]), code
    )


def complete_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly records where ASP, WAC and AWP are all present."""
    return lookups.filter_complete_records(
        _get_report_tables(spark, data_dir).unified()
    )


def slice_prices(
    spark: SparkSession, data_dir: str, filters: ReportFilter = _LEADING_MANUFACTURERS
) -> DataFrame:
    """Return package prices filtered by code, manufacturer, category and date range."""
    return lookups.filter_prices(DataFolder(spark, data_dir).feed(), filters)


def search_drugs(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = ("depot", "kit")
) -> DataFrame:
    """Return the stored snapshot and history rows whose drug label contains any keyword."""
    data_folder = DataFolder(spark, data_dir)
    return lookups.search_drugs(data_folder.snapshot(), data_folder.history(), keywords)


def drug_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report model: each price point with its drug's latest attributes and classes."""
    data_folder = DataFolder(spark, data_dir)
    tables = get_report_tables(data_folder)
    return drug_report.build_star_view(
        tables.prices(), tables.consolidated(), data_folder.drug_classes()
    )


def filter_report_measures(
    spark: SparkSession, data_dir: str, filters: ReportFilter = _LAST_TWO_YEARS
) -> DataFrame:
    """Return the interactive report's per-drug measures for the given filters and date range."""
    data_folder = DataFolder(spark, data_dir)
    tables = get_report_tables(data_folder)
    unified = tables.unified(filters.codes, (filters.first_period, filters.last_period))
    return drug_report.compute_report_measures(
        tables.consolidated(), unified, data_folder.drug_classes(), filters
    )


def _get_report_tables(
    spark: SparkSession, data_dir: str
) -> StoredTables | DerivedTables:
    return get_report_tables(DataFolder(spark, data_dir))
