"""Queries that compute the price tables from a data folder without writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialmark import schemas
from vialmark.plans import (
    consolidated,
    history,
    packages,
    retention,
    series,
    snapshot,
    staging,
)
from vialmark.reports.tables import get_report_tables
from vialmark.sources.inputs import DataFolder


def stage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows with typed columns, unit prices, ASP, period and quarter."""
    return staging.stage(DataFolder(spark, data_dir).feed())


def quarterly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ASP and median WAC and AWP for each code and quarter in the feed."""
    return history.quarterly_history(DataFolder(spark, data_dir).feed())


def monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ASP, its change since the last priced quarter, and its ratios per code and month."""
    return snapshot.monthly_snapshot(DataFolder(spark, data_dir).feed())


def first_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's staged source rows, to trace a quarterly price to its packages."""
    rows = history.first_month_rows(DataFolder(spark, data_dir).feed())
    return rows.select(schemas.STAGED.names)


def quarterly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded quarterly medians, with their source month and price counts."""
    return history.quarterly_medians(DataFolder(spark, data_dir).feed())


def manufacturer_quarter_asp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly ASP per code, manufacturer and drug label."""
    return history.manufacturer_quarter_asp(DataFolder(spark, data_dir).feed())


def previous_quarter_asp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored quarter with the code's last earlier price and the percent change."""
    return history.previous_quarter_asp(DataFolder(spark, data_dir).history())


def snapshot_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot keys with conflicting rows, and the row that deduplication keeps."""
    return snapshot.find_conflicting_keys(DataFolder(spark, data_dir).feed())


def retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the snapshot retention cleanup would keep and delete."""
    return retention.retention_preview(DataFolder(spark, data_dir).snapshot())


def monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median WAC and AWP per billing unit by code and month label."""
    return packages.monthly_medians(DataFolder(spark, data_dir).feed())


def package_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unit prices within each code and month, and flag those that determine the median."""
    return packages.package_price_ranks(DataFolder(spark, data_dir).feed())


def median_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages whose unit prices determine each monthly median."""
    return packages.median_packages(DataFolder(spark, data_dir).feed())


def package_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Return packages whose unit WAC is an outlier relative to their code's monthly median."""
    return packages.package_price_outliers(DataFolder(spark, data_dir).feed(), factor)


def recency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each code's feed rows from newest to oldest."""
    return consolidated.recency_ranks(DataFolder(spark, data_dir).feed())


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports' date spine: every code and month with a listed price of any type."""
    prices = get_report_tables(DataFolder(spark, data_dir)).prices()
    return series.period_spine(series.price_points(prices))


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unified history from the stored series, falling back to the feed if absent."""
    return series.unified_history(
        get_report_tables(DataFolder(spark, data_dir)).prices()
    )
