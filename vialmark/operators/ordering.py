"""Top-k reports and row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from vialmark.operators.groups import HotGroups, SmallGroups, apply_per_group
from vialmark.settings import get_skew_threshold_rows


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order, with a leading 1-based ``row_no``.

    Each task computes a local top-k, so only those rows are sorted globally.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")


def top_groups(df: DataFrame, key: str, limit: int, **metrics: Column) -> DataFrame:
    """Return the top groups by the first metric, breaking ties by key. Nulls sort last in both."""
    summary = df.groupBy(key).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    sort_metric = next(iter(metrics))
    return top_rows(summary, [desc_nulls_last(sort_metric), asc_nulls_last(key)], limit)


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``."""
    return apply_per_group(
        df, keys, lambda subset, groups: groups.number(subset, order_by)
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a global 1-based ``row_no`` column to a DataFrame of any size."""
    is_small = df.count() <= get_skew_threshold_rows(df.sparkSession)
    global_group = SmallGroups(keys=[]) if is_small else HotGroups(keys=[])
    return global_group.number(df, order_by).select(
        col("position").alias("row_no"), *df.columns
    )
