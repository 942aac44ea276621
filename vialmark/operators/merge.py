"""Upserts as pure functions that merge source rows into a target DataFrame.

Both sides must have one row per key, so the join can't be skewed. The source, which is usually
expensive to compute, appears only once in each query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from vialmark.functions.dates import timestamp_ntz_literal

ACTIONS = ("inserted", "changed", "unchanged")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
    *,
    stamp: str = "updated_date",
    changed_only: bool = False,
) -> DataFrame:
    """Insert new keys and fully overwrite matched rows, even with nulls; keep other rows as is.

    Inserted and updated rows get ``run_time`` in the ``stamp`` column. With ``changed_only``, a
    matched row whose values are unchanged keeps its existing timestamp.
    """
    value_cols = [name for name in target_df.columns if name not in (*keys, stamp)]
    target_values = target_df.select(*keys, struct(*value_cols).alias("_stored"), stamp)
    source_values = source_df.select(*keys, struct(*value_cols).alias("_incoming"))
    should_update_timestamp = isnotnull("_incoming")
    if changed_only:
        should_update_timestamp &= ~_is_unchanged()
    merged = target_values.join(source_values, list(keys), "full").select(
        *keys,
        coalesce("_incoming", "_stored").alias("_values"),
        when(should_update_timestamp, timestamp_ntz_literal(run_time))
        .otherwise(col(stamp))
        .alias(stamp),
    )
    return merged.select(*keys, "_values.*", stamp).select(target_df.columns)


def upsert_actions(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Dry-run `upsert`, returning each source key with its ``action``, one of `ACTIONS`."""
    value_struct = struct(*[name for name in source_df.columns if name not in keys])
    target_values = target_df.select(*keys, value_struct.alias("_stored"))
    source_values = source_df.select(*keys, value_struct.alias("_incoming"))
    action = (
        when(isnull("_stored"), "inserted")
        .when(_is_unchanged(), "unchanged")
        .otherwise("changed")
    )
    return source_values.join(target_values, list(keys), "left").select(
        *keys, action.alias("action")
    )


def with_run_timestamp(
    df: DataFrame, run_time: datetime, stamp: str = "updated_date"
) -> DataFrame:
    """Set the ``stamp`` column to ``run_time`` on every row."""
    return df.withColumn(stamp, timestamp_ntz_literal(run_time))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, dropping any others."""
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def _is_unchanged() -> Column:
    return col("_incoming").eqNullSafe(col("_stored"))
