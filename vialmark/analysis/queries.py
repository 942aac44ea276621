"""Query entry points that run each analysis on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialmark.analysis import changes, estimates, lineage, manufacturers
from vialmark.plans.history import manufacturer_quarter_asp
from vialmark.sources.inputs import DataFolder


def new_and_dropped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which each code first appeared in the feed, dropped out or returned."""
    return changes.detect_presence_changes(DataFolder(spark, data_dir).feed())


def package_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change in a package's WAC relative to its previous priced month."""
    return changes.detect_package_price_changes(DataFolder(spark, data_dir).feed())


def late_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly prices added or restated by data that arrived after quarter end."""
    return changes.late_correction_impact(DataFolder(spark, data_dir).feed())


def class_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained quarterly ASP index per drug class from the stored history."""
    inputs = DataFolder(spark, data_dir)
    return changes.class_price_index(inputs.history(), inputs.drug_classes())


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that are linked by shared packages, directly or transitively."""
    return lineage.code_families(DataFolder(spark, data_dir).feed())


def code_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired code's successor chain to its final code."""
    return lineage.code_succession(DataFolder(spark, data_dir).feed())


def merge_manufacturer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manufacturer name variant to its canonical name."""
    return manufacturers.merge_manufacturer_names(DataFolder(spark, data_dir).feed())


def merged_manufacturer_asp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly ASP per canonical manufacturer name and drug label."""
    feed = DataFolder(spark, data_dir).feed()
    name_mapping = manufacturers.merge_manufacturer_names(feed)
    return manufacturer_quarter_asp(
        manufacturers.with_canonical_names(feed, name_mapping)
    )


def approx_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median WAC and AWP per code and month label."""
    return estimates.approx_monthly_medians(DataFolder(spark, data_dir).feed())


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of codes, packages and manufacturers, per quarter and overall."""
    return estimates.approx_source_coverage(DataFolder(spark, data_dir).feed())


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ASP/WAC ratio quantiles across packages, per drug class and quarter."""
    inputs = DataFolder(spark, data_dir)
    return estimates.approx_ratio_quantiles(inputs.feed(), inputs.drug_classes())
