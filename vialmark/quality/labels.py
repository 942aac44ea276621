"""Profile the month labels of any table with a ``month_year`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    octet_length,
    struct,
    when,
)

from vialmark.operators.ordering import top_groups

_SEPARATORS = {"dot": ".", "hyphen": "-"}


def profile_label_formats(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent month labels, with their length in bytes."""
    top_labels = top_groups(df, "month_year", limit, row_count=count("*"))
    byte_length = octet_length("month_year").alias("byte_length")
    return top_labels.select("row_no", "month_year", byte_length, "row_count")


def count_label_separators(df: DataFrame) -> DataFrame:
    """Count the rows whose month label contains each separator (dot or hyphen)."""
    counts = [
        count_if(col("month_year").contains(separator)).alias(name)
        for name, separator in _SEPARATORS.items()
    ]
    return df.agg(*counts).unpivot([], list(_SEPARATORS), "pattern", "row_count")


def earliest_label(label_col: str = "month_year") -> Column:
    """Aggregate to the label of the earliest ``period_date``, breaking ties by smallest label."""
    return F.min(_chronological_sort_key(label_col))["label"]


def latest_label(label_col: str = "month_year") -> Column:
    """Aggregate to the label of the latest ``period_date``, breaking ties by largest label."""
    return F.max(_chronological_sort_key(label_col))["label"]


def _chronological_sort_key(label_col: str) -> Column:
    has_period_and_label = isnotnull("period_date") & isnotnull(label_col)
    return when(
        has_period_and_label, struct("period_date", col(label_col).alias("label"))
    )
