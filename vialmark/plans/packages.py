"""Distribution of package unit prices per code and month: medians, ranks and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, isnotnull, when

from vialmark.functions.numbers import median_positions, midpoint
from vialmark.operators.groups import Groups, apply_per_group
from vialmark.plans.staging import UNIT_PRICE_MEDIANS, dated_rows, parse_and_price_rows
from vialmark.schemas import MONTH_KEY

_UNIT_PRICE_TYPES = ["wac", "awp"]

# With fewer prices than this, the median cannot identify which one is the outlier.
_MIN_PRICES_FOR_OUTLIERS = 3


def monthly_medians(feed: DataFrame) -> DataFrame:
    """Compute exact, unrounded median WAC and AWP per billing unit by code and month label."""

    def compute_medians(dated_df: DataFrame, groups: Groups) -> DataFrame:
        return groups.aggregate(
            parse_and_price_rows(dated_df),
            UNIT_PRICE_MEDIANS,
            row_count=count("*"),
            wac_count=count("wac_per_unit"),
            awp_count=count("awp_per_unit"),
        )

    return apply_per_group(dated_rows(feed), MONTH_KEY, compute_medians)


def package_price_ranks(feed: DataFrame) -> DataFrame:
    """Rank unit prices within each code and month, and flag those that determine the median."""

    def rank_prices(dated_df: DataFrame, groups: Groups) -> DataFrame:
        prices = _unit_prices(dated_df, _UNIT_PRICE_TYPES, "ndc2")
        return groups.subdivided("price_type").number(
            prices, [asc("unit_price"), asc("ndc2")]
        )

    return apply_per_group(dated_rows(feed), MONTH_KEY, rank_prices).select(
        "price_type",
        *MONTH_KEY,
        col("position").alias("row_num"),
        col("group_size").alias("total_count"),
        "unit_price",
        "ndc2",
        _is_median_position().alias("sets_median"),
    )


def median_packages(feed: DataFrame) -> DataFrame:
    """Return the one or two packages that determine each median.

    A month without prices gets one placeholder row per price type.
    """

    def rank_prices(dated_df: DataFrame, groups: Groups) -> DataFrame:
        by_type = groups.subdivided("price_type")
        order = [asc_nulls_last("unit_price"), "ndc2"]
        ranked = by_type.number(
            _unpivot_prices(dated_df, _UNIT_PRICE_TYPES, "ndc2"), order
        )
        return by_type.attach(ranked, total_count=count("unit_price"))

    # If every price in a group is null, the median position selects its first row.
    position = col("position")
    has_prices = col("total_count") > 0
    return (
        apply_per_group(dated_rows(feed), MONTH_KEY, rank_prices)
        .filter(position.isin(*median_positions(col("total_count"))))
        .select(
            "price_type",
            *MONTH_KEY,
            when(has_prices, position).alias("row_num"),
            "total_count",
            "unit_price",
            when(has_prices, col("ndc2")).alias("ndc2"),
        )
    )


def package_price_outliers(feed: DataFrame, factor: int = 10) -> DataFrame:
    """Return packages whose unit WAC is over ``factor`` times above or below the monthly median.

    This usually indicates incorrect billing units or a misplaced decimal point.
    """
    price = col("wac_per_unit")
    median = col("median_wac")
    package_cols = ["ndc2", "manufacturer"]

    def add_median_bounds(dated_df: DataFrame, groups: Groups) -> DataFrame:
        wac_prices = _unit_prices(dated_df, ["wac"], *package_cols)
        wac_prices = wac_prices.withColumnRenamed("unit_price", "wac_per_unit")
        middle_price = when(_is_median_position(), price)
        ranked = groups.number(wac_prices, [price.asc()])
        return groups.attach(
            ranked, lower=F.min(middle_price), upper=F.max(middle_price)
        )

    packages = apply_per_group(dated_rows(feed), MONTH_KEY, add_median_bounds).select(
        *MONTH_KEY,
        *package_cols,
        price,
        midpoint(col("lower"), col("upper")).alias("median_wac"),
        col("group_size").alias("priced_rows"),
    )
    has_usable_median = (col("priced_rows") >= _MIN_PRICES_FOR_OUTLIERS) & (median > 0)
    return packages.filter(
        has_usable_median & ((price > median * factor) | (price * factor < median))
    )


def _unit_prices(
    dated_df: DataFrame, price_types: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return one row per non-null ``unit_price`` of the given price types."""
    return _unpivot_prices(dated_df, price_types, *extra_cols).filter(
        isnotnull("unit_price")
    )


def _unpivot_prices(
    dated_df: DataFrame, price_types: Sequence[str], *extra_cols: str
) -> DataFrame:
    prices = [
        col(f"{price_type}_per_unit").alias(price_type) for price_type in price_types
    ]
    return parse_and_price_rows(dated_df).unpivot(
        [*MONTH_KEY, *extra_cols], prices, "price_type", "unit_price"
    )


def _is_median_position() -> Column:
    return col("position").isin(*median_positions(col("group_size")))
