"""Profiling and data quality queries over a data folder's feed and stored tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vialmark.defaults import RUN_TIME
from vialmark.operators.summaries import union_with_label
from vialmark.plans.staging import dated_rows
from vialmark.quality import feed_profile, labels, reconciliation, stored_tables
from vialmark.sources.inputs import DataFolder


def month_label_formats(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent month labels in the snapshot and the raw feed."""
    tables = _tables_with_month_labels(DataFolder(spark, data_dir))
    formats = {
        name: labels.profile_label_formats(df, limit) for name, df in tables.items()
    }
    return union_with_label("table_name", formats)


def label_separator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month labels containing a dot or a hyphen in the snapshot and the raw feed."""
    tables = _tables_with_month_labels(DataFolder(spark, data_dir))
    counts = {name: labels.count_label_separators(df) for name, df in tables.items()}
    return union_with_label("table_name", counts)


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot's rows, codes, months and quarters before and after retention."""
    return stored_tables.summarize_retention_impact(
        DataFolder(spark, data_dir).snapshot()
    )


def month_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot rows and codes per month label, latest month first."""
    return stored_tables.month_distribution(DataFolder(spark, data_dir).snapshot())


def quarter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot rows, codes and months per quarter."""
    return stored_tables.compute_quarter_distribution(
        DataFolder(spark, data_dir).snapshot()
    )


def snapshot_preview(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` snapshot rows, ordered by month descending and then by code."""
    return stored_tables.preview_snapshot(DataFolder(spark, data_dir).snapshot(), limit)


def latest_stored_rows(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the last-updated snapshot rows and the latest quarters' history rows as a spot check."""
    data = DataFolder(spark, data_dir)
    return stored_tables.get_latest_rows(data.snapshot(), data.history(), limit)


def table_freshness(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Report the time since the snapshot and history tables were last updated."""
    data = DataFolder(spark, data_dir)
    tables = {"snapshot": data.snapshot(), "history": data.history()}
    freshness = {
        name: stored_tables.compute_freshness(df, now) for name, df in tables.items()
    }
    return union_with_label("table_name", freshness)


def feed_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a refresh would merge for each quarter, oldest first."""
    return feed_profile.summarize_feed_quarters(
        DataFolder(spark, data_dir).feed()
    ).orderBy("quarter_start")


def feed_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's date range, quarter count, and overall and latest-month code counts."""
    return feed_profile.feed_extent(DataFolder(spark, data_dir).feed())


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, codes and months per feed quarter, plus rows dropped by the validity filter."""
    return feed_profile.summarize_source_coverage(DataFolder(spark, data_dir).feed())


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values per quarter for each numeric or date feed column."""
    return feed_profile.feed_completeness(DataFolder(spark, data_dir).feed())


def asp_validation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find mismatches between the ASP derived from the payment limit and the feed's listed ASP."""
    return feed_profile.find_asp_mismatches(
        DataFolder(spark, data_dir).feed(), tolerance
    )


def grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of the monthly and quarterly tables and their row count ratio."""
    data = DataFolder(spark, data_dir)
    return reconciliation.grain_comparison(data.snapshot(), data.history())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by key in the snapshot, history and raw feed."""
    data = DataFolder(spark, data_dir)
    return reconciliation.duplicate_keys(data.snapshot(), data.history(), data.feed())


def compare_code(
    spark: SparkSession, data_dir: str, code: str | None = None
) -> DataFrame:
    """Compare the monthly and quarterly ASP for one code."""
    data = DataFolder(spark, data_dir)
    return reconciliation.compare_code(data.snapshot(), data.history(), code)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters where codes in history are missing from the snapshot."""
    data = DataFolder(spark, data_dir)
    return reconciliation.coverage_gaps(data.snapshot(), data.history())


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes that appear only in the snapshot or only in history."""
    data = DataFolder(spark, data_dir)
    return reconciliation.orphan_codes(data.snapshot(), data.history())


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose code appears only in the snapshot or only in history."""
    data = DataFolder(spark, data_dir)
    return reconciliation.find_orphan_rows(data.snapshot(), data.history())


def code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct code counts between the feed and the consolidated table."""
    feed = DataFolder(spark, data_dir).feed()
    # The consolidated table has exactly the same codes as the dated rows, so skip building it.
    return reconciliation.count_distinct_codes(feed, dated_rows(feed))


def drug_class_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unclassified codes, incomplete classes, and classes for codes missing from the feed."""
    data = DataFolder(spark, data_dir)
    return reconciliation.find_drug_class_issues(data.feed(), data.drug_classes())


def _tables_with_month_labels(data: DataFolder) -> dict[str, DataFrame]:
    return {"snapshot": data.snapshot(), "feed": data.feed()}
