"""Reports on a data folder's refresh log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialmark.defaults import PREVIOUS_DAY
from vialmark.monitoring import log_reports
from vialmark.sources.inputs import DataFolder


def recent_log_entries(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most recent log entries."""
    return log_reports.recent_entries(DataFolder(spark, data_dir).log(), limit)


def quarters_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's completion count and latest reported row counts."""
    return log_reports.quarters_done(DataFolder(spark, data_dir).log())


def refresh_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all errors and failures, newest first."""
    return log_reports.failures(DataFolder(spark, data_dir).log())


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently completed run."""
    return log_reports.last_success(DataFolder(spark, data_dir).log())


def runs_on_day(
    spark: SparkSession, data_dir: str, day: date = PREVIOUS_DAY
) -> DataFrame:
    """Return entries started on ``day`` with their duration and row counts."""
    return log_reports.runs_on_day(DataFolder(spark, data_dir).log(), day)


def open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started runs with no completion time. Check these before starting another run."""
    return log_reports.open_runs(DataFolder(spark, data_dir).log())


def refresh_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each refresh as completed, completed with errors or unfinished."""
    return log_reports.run_outcomes(DataFolder(spark, data_dir).log())
