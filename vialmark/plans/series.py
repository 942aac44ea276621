"""Build the per-price-type and unified time series of listed prices for the trend charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull

from vialmark import schemas
from vialmark.functions.numbers import CENTS, mean, ratio
from vialmark.operators.summaries import union_all
from vialmark.plans.staging import add_listed_prices, add_quarter, dated_rows
from vialmark.schemas import PERIOD_KEY, PRICE_TYPES


def listed_prices(feed: DataFrame) -> DataFrame:
    """Return code, period, and two-decimal ``asp``, ``wac`` and ``awp`` for each dated feed row."""
    price_cols = [
        col(f"listed_{name}").try_cast(CENTS).alias(name) for name in PRICE_TYPES
    ]
    return add_listed_prices(dated_rows(feed)).select(*PERIOD_KEY, *price_cols)


def select_price_series(prices: DataFrame, price_type: str) -> DataFrame:
    """Select non-null prices of one type from `listed_prices`, without averaging or deduplicating."""
    points = prices.withColumnRenamed(price_type, "price").filter(isnotnull("price"))
    return add_quarter(points).select(schemas.SERIES.names)


def price_points(prices: DataFrame) -> DataFrame:
    """Unpivot `listed_prices` into all three series in one pass, labelled by ``price_type``.

    Extra columns are passed through to each output row.
    """
    extra_cols = [
        name for name in prices.columns if name not in (*PERIOD_KEY, *PRICE_TYPES)
    ]
    points = prices.unpivot(
        [*PERIOD_KEY, *extra_cols], list(PRICE_TYPES), "price_type", "price"
    )
    non_null_points = add_quarter(points.filter(isnotnull("price")))
    return non_null_points.select("price_type", *schemas.SERIES.names, *extra_cols)


def unified_history(prices: DataFrame) -> DataFrame:
    """Aggregate `listed_prices` to means, ratios and flags per code and month with any price."""
    monthly_prices = prices.groupBy(*PERIOD_KEY).agg(
        *[mean(col(name), CENTS).alias(name) for name in PRICE_TYPES],
        *[
            (count(name) > 0).cast("tinyint").alias(f"has_{name}")
            for name in PRICE_TYPES
        ],
    )
    priced_months = add_quarter(monthly_prices.filter(count_known_prices() > 0))
    return priced_months.withColumns(
        {
            "asp_wac_ratio": ratio(col("asp"), col("wac")),
            "asp_awp_ratio": ratio(col("asp"), col("awp")),
        }
    ).select(schemas.UNIFIED.names)


def count_known_prices() -> Column:
    """Count how many of the three price types are present in a unified history row."""
    return sum(col(f"has_{name}") for name in PRICE_TYPES)


def align_series(series: Mapping[str, DataFrame]) -> DataFrame:
    """Build the unified history from three series tables keyed by price type.

    Uses a union and an aggregation because a join would fan out on duplicate keys.
    """
    return unified_history(union_series(series))


def union_series(series: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three series tables into the `listed_prices` schema, with one price per row."""
    series_dfs = [
        series[name].select(*PERIOD_KEY, col("price").alias(name))
        for name in PRICE_TYPES
    ]
    return union_all(series_dfs)


def period_spine(*series: DataFrame) -> DataFrame:
    """Return the distinct code and month pairs across all the given series."""
    return add_quarter(union_all(df.select(*PERIOD_KEY) for df in series).distinct())
