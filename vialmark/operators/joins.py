"""Skew-aware lookup joins and an as-of join, which Spark doesn't provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    desc_nulls_first,
    isnotnull,
    isnull,
    last,
    struct,
)

from vialmark.operators.groups import find_hot_keys
from vialmark.operators.spread import fits_broadcast, broadcast_or_replicate_join
from vialmark.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. Null keys never match.

    ``lookup_df`` is sized first, so it should be materialized or cheap to compute. It is broadcast
    if it fits. Otherwise non-skewed keys are shuffled and only the hot keys' entries are broadcast.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    hot_lookup_df = materialize(lookup_df.join(hot_keys, keys, "left_semi"))
    hot_df = broadcast_or_replicate_join(
        broadcast_or_replicate_join(df, hot_keys, keys, "left_semi"),
        hot_lookup_df,
        keys,
        how,
    )
    non_skewed_df = broadcast_or_replicate_join(df, hot_keys, keys, "left_anti").join(
        lookup_df, keys, how
    )
    return non_skewed_df.unionByName(hot_df)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key doesn't exist in ``other``."""
    return _filter_by_keys(df, other, keys, "left_anti")


def as_of_join(
    df: DataFrame, facts: DataFrame, key: str, time_col: str, *, forward: bool = False
) -> DataFrame:
    """Left join each row to the latest strictly earlier fact with the same key.

    With ``forward``, match the earliest strictly later fact. Both sides are unioned and sorted
    once, so matching is linear where an inequality join would be quadratic. Both must already be
    aggregated to months or quarters, which bounds the number of rows per key.
    """
    value_cols = [name for name in facts.columns if name not in (key, time_col)]
    valid_facts = facts.filter(isnotnull(key) & isnotnull(time_col))
    timeline = df.unionByName(
        valid_facts.select(key, time_col, struct(*value_cols).alias("_fact")),
        allowMissingColumns=True,
    )
    time_order = desc_nulls_first(time_col) if forward else asc_nulls_first(time_col)
    # Left rows sort before facts with the same time, which excludes exact matches.
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(time_order, isnotnull("_fact"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "_match", last("_fact", ignorenulls=True).over(preceding_window)
    )
    return matched.filter(isnull("_fact")).select(*df.columns, "_match.*")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = materialize(other.select(*keys).distinct())
    return lookup_join(df, distinct_keys, keys, how).select(df.columns)
