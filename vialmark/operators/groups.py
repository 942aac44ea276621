"""Skew-aware exact medians, ranks and window aggregates over groups of any size.

Most codes have a few packages, while a catch-all code can account for a third of the feed. A window
or sorted list per group is cheapest for small groups, but would send a hot group to a single
task. `apply_per_group` therefore computes group sizes first, reading only the key columns, and runs
the caller's transform once on the small groups and once on the hot ones. `SmallGroups` and
`HotGroups` implement the same operations, with identical results but different query plans.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    when,
)

from vialmark.functions.numbers import median_positions, midpoint
from vialmark.operators.spread import (
    broadcast_or_replicate_join,
    range_partition_groups,
)
from vialmark.operators.summaries import union_all
from vialmark.scratch import materialize
from vialmark.settings import get_skew_threshold_rows


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    max_group_size: int | None = None,
) -> DataFrame:
    """Apply ``transform(df, groups)`` to small and hot groups separately and union the results.

    Hot key detection is skipped if ``max_group_size`` is given and within the skew threshold.
    """
    all_small = (
        max_group_size is not None
        and max_group_size <= get_skew_threshold_rows(df.sparkSession)
    )
    return apply_per_group_with_hot_keys(
        df, keys, transform, None if all_small else find_hot_keys(df, keys)
    )


def apply_per_group_with_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Like `apply_per_group`, but with precomputed ``hot_keys`` (None if there are none).

    Any non-key column of ``hot_keys`` must hold the group's minimum for the column of that name.
    """
    if hot_keys is None:
        return transform(df, SmallGroups(keys))
    small_df = transform(
        broadcast_or_replicate_join(df, hot_keys, keys, "left_anti"), SmallGroups(keys)
    )
    hot_df = transform(
        broadcast_or_replicate_join(df, hot_keys, keys, "left_semi"),
        HotGroups(keys, hot_keys),
    )
    return small_df.unionByName(hot_df)


def attach_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    max_group_size: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregate columns to every row."""
    return apply_per_group(
        df,
        keys,
        lambda subset, groups: groups.attach(subset, **aggregates),
        max_group_size,
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys whose row count exceeds the skew threshold, or None if there are none."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_rows"))
    is_hot = col("_rows") > get_skew_threshold_rows(df.sparkSession)
    hot_keys = materialize(group_sizes.filter(is_hot).select(*keys))
    return None if hot_keys.isEmpty() else hot_keys


class Groups(ABC):
    """Interface for operations on rows grouped by ``keys``."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def subdivided(self, column: str) -> Groups:
        """Return a grouping of the same type with ``column`` as an additional key."""
        return type(self)([*self.keys, column])

    @abstractmethod
    def share(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for reuse across several operations. Pass only the required columns."""

    @abstractmethod
    def aggregate(
        self, df: DataFrame, medians: Mapping[str, str], **aggregates: Column
    ) -> DataFrame:
        """Compute at least one aggregate per group, plus ``medians`` (output name to price column).

        Medians are exact, ignore nulls, count duplicates, and average a middle pair unrounded.
        """

    @abstractmethod
    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregate columns to every row."""

    @abstractmethod
    def keep_least(self, df: DataFrame, column: str) -> DataFrame:
        """Keep all rows with their group's minimum of ``column``, which must not contain nulls."""

    @abstractmethod
    def number(self, df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        """Add each row's 1-based ``position`` within its group and the ``group_size``."""


class SmallGroups(Groups):
    """Operations on groups known to fit in a single task. All steps share one shuffle."""

    def share(self, df: DataFrame) -> DataFrame:
        return df

    def aggregate(
        self, df: DataFrame, medians: Mapping[str, str], **aggregates: Column
    ) -> DataFrame:
        sorted_prices = {
            name: sort_array(collect_list(column)) for name, column in medians.items()
        }
        summary = df.groupBy(*self.keys).agg(
            *_alias_columns(aggregates), *_alias_columns(sorted_prices)
        )
        return summary.withColumns(
            {name: _median_of_sorted(col(name)) for name in medians}
        )

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        group_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )

    def keep_least(self, df: DataFrame, column: str) -> DataFrame:
        # Spark applies the rank filter both before and after the shuffle.
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(column))
        return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")

    def number(self, df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        ordered_window = Window.partitionBy(*self.keys).orderBy(*order_by)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "position": row_number().over(ordered_window).cast("long"),
                "group_size": count("*").over(unbounded_window),
            }
        )


class HotGroups(Groups):
    """Operations on skewed groups. Rows stay distributed; only aggregates are co-located by key."""

    def __init__(self, keys: Sequence[str], known_minimums: DataFrame | None = None):
        super().__init__(keys)
        self._known_least = known_minimums

    def share(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def aggregate(
        self, df: DataFrame, medians: Mapping[str, str], **aggregates: Column
    ) -> DataFrame:
        summary = self._summarize(df, aggregates)
        if not medians:
            return summary
        # Both inputs have one row per group, so a regular aggregation can merge them.
        combined = union_all([summary, self._medians(df, medians)])
        return self._summarize(
            combined, {name: F.max(name) for name in (*aggregates, *medians)}
        )

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return broadcast_or_replicate_join(
            df, materialize(self._summarize(df, aggregates)), self.keys
        )

    def keep_least(self, df: DataFrame, column: str) -> DataFrame:
        minimums = self._known_least
        if minimums is None or column not in minimums.columns:
            minimums = materialize(self._summarize(df, {column: F.min(column)}))
        return broadcast_or_replicate_join(
            df, minimums, [*self.keys, column], "left_semi"
        )

    def number(self, df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        return range_partition_groups(df, self.keys, order_by, weight=lit(1)).select(
            *df.columns,
            (col("_before") + col("_in_slice")).alias("position"),
            col("_total").alias("group_size"),
        )

    def _summarize(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return df.groupBy(*self.keys).agg(*_alias_columns(aggregates))

    def _medians(self, df: DataFrame, medians: Mapping[str, str]) -> DataFrame:
        """Range-partition the counts per distinct price and search the slices holding the median."""
        measure_keys = [*self.keys, "_measure"]
        price_counts = (
            df.unpivot(self.keys, list(medians.values()), "_measure", "_price")
            .filter(isnotnull("_price"))
            .groupBy(*measure_keys, "_price")
            .agg(count("*").alias("_copies"))
        )
        slice_offset = col("_before")
        frequency = col("_copies")
        lower, upper = median_positions(col("_total"))
        slice_window = Window.partitionBy(*measure_keys, "_slice").orderBy("_price")
        middle_prices = (
            range_partition_groups(
                price_counts, measure_keys, ["_price"], weight=frequency
            )
            .filter((slice_offset < upper) & (slice_offset + col("_size") >= lower))
            .withColumn("_reached", slice_offset + F.sum(frequency).over(slice_window))
            .filter((col("_reached") - frequency < upper) & (col("_reached") >= lower))
        )

        def median_expr(column: str) -> Column:
            price = when(col("_measure") == column, col("_price"))
            return midpoint(F.min(price), F.max(price))

        return self._summarize(
            middle_prices,
            {name: median_expr(column) for name, column in medians.items()},
        )


def _median_of_sorted(prices: Column) -> Column:
    lower, upper = median_positions(size(prices))
    return midpoint(get(prices, lower - 1), get(prices, upper - 1))


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
