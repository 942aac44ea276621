"""Primary key validation and deduplication, since Parquet doesn't enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, struct, when

from vialmark.operators.summaries import union_with_label, total


class KeyViolation(ValueError):
    """Raised when rows to be published have a null or duplicate primary key."""


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row: ``total_rows``, ``distinct_keys``, ``null_key_rows``, ``duplicate_count``.

    A key containing a null is invalid, so all its rows count toward ``duplicate_count``.
    """
    has_null = reduce(or_, [isnull(key) for key in keys])
    row_count = col("count")
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            total(row_count).alias("total_rows"),
            count_if(~has_null).alias("distinct_keys"),
            total(when(has_null, row_count)).alias("null_key_rows"),
        )
        .withColumn("duplicate_count", col("total_rows") - col("distinct_keys"))
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `KeyViolation` unless every key is non-null and unique."""
    profile = profile_keys(df, keys).first()
    if profile.duplicate_count:
        raise KeyViolation(
            f"{table_name} has {profile.duplicate_count} surplus rows on ({', '.join(keys)}), "
            f"{profile.null_key_rows} of them with a null in the key"
        )


def key_presence(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with an ``in_<name>`` flag per table, using a single shuffle."""
    combined = union_with_label(
        "_table", {name: df.select(*keys) for name, df in tables.items()}
    )
    flags = [bool_or(col("_table") == name).alias(f"in_{name}") for name in tables]
    return combined.groupBy(*keys).agg(*flags)


def max_row_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate to the max row per key, comparing ``by`` then the other columns, nulls lowest.

    The result is independent of row order, and each task shuffles only one row per key.
    """
    sort_cols = [*by, *[name for name in df.columns if name not in (*keys, *by)]]
    deduplicated = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_survivor"))
    return deduplicated.select(*keys, "_survivor.*").select(df.columns)
