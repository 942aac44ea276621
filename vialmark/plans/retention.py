"""Snapshot retention: keep only the latest quarter and rows with an unparseable month label."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    trunc,
    when,
)

from vialmark.functions.dates import period_of, quarter_label
from vialmark.operators.summaries import total


def latest_quarter(snapshot: DataFrame) -> date | None:
    """Return the start date of the latest quarter, or None if no month label can be parsed."""
    return snapshot.agg(F.max(_quarter_of_label())).first()[0]


def retain_quarter(snapshot: DataFrame, quarter: date | None) -> DataFrame:
    """Keep rows in the quarter starting on the given date, plus rows with a null period."""
    return snapshot.filter(coalesce(_quarter_of_label() == lit(quarter), lit(True)))


def retain_latest_quarter(snapshot: DataFrame) -> DataFrame:
    """Keep rows in the latest quarter, plus rows with a null period."""
    return retain_quarter(snapshot, latest_quarter(snapshot))


def retention_preview(snapshot: DataFrame) -> DataFrame:
    """Return a one-row dry-run summary of what retention would keep and delete."""
    quarter = col("quarter")
    row_count = col("count")
    latest_row_count = coalesce(max_by(row_count, quarter), lit(0))
    return (
        snapshot.groupBy(_quarter_of_label().alias("quarter"))
        .count()
        .agg(
            quarter_label(F.max(quarter)).alias("latest_quarter"),
            latest_row_count.alias("rows_to_keep"),
            (total(when(quarter.isNotNull(), row_count)) - latest_row_count).alias(
                "rows_to_delete"
            ),
            greatest(count(quarter) - 1, lit(0)).alias("quarters_to_delete"),
            total(when(quarter.isNull(), row_count)).alias("rows_without_period"),
        )
    )


def _quarter_of_label() -> Column:
    return trunc(period_of(col("month_year")), "quarter")
