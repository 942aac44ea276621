"""Features shared across the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log,
    median,
    pmod,
    struct,
    try_divide,
    when,
)

from vialmark.functions.dates import quarter_ordinal
from vialmark.functions.numbers import CENTS
from vialmark.plans.history import HISTORY_PRICE_COLUMNS, parse_history
from vialmark.plans.staging import dated_rows
from vialmark.schemas import QUARTER_KEY
from vialmark.scratch import materialize

NUM_FOLDS = 5


def assign_fold() -> Column:
    """Assign each code a cross-validation fold, to be scored by a model trained on the others."""
    return pmod(F.hash("hcpcs_code"), lit(NUM_FOLDS))


def quarterly_prices(history: DataFrame) -> DataFrame:
    """Materialize the history with numeric prices and an ordinal ``quarter`` column."""
    price_columns = [
        col(name).cast(CENTS)
        for name in HISTORY_PRICE_COLUMNS
        if name in history.columns
    ]
    quarter = quarter_ordinal(col("quarter_start")).alias("quarter")
    prices = parse_history(history).select(
        *QUARTER_KEY, "quarter_start", quarter, *price_columns
    )
    return materialize(prices)


def product_attributes(feed: DataFrame) -> DataFrame:
    """Return each code's ``generic`` flag, by majority of its rows, and its latest ``category``."""
    drug_type = col("brand_generic")
    category = col("product_category")
    latest = F.max(when(category.isNotNull(), struct("period_date", category)))
    return (
        dated_rows(feed)
        .groupBy("hcpcs_code")
        .agg(
            (count_if(drug_type == "Generic") > count_if(drug_type == "Brand")).alias(
                "generic"
            ),
            coalesce(latest["product_category"], lit("")).alias("category"),
        )
    )


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the natural log of the ratio of two prices, or null unless both are positive."""
    ratio = try_divide(numerator.cast("double"), denominator.cast("double"))
    return when((numerator > 0) & (denominator > 0), log(ratio))


def median_log_ratio(log_ratios: Column) -> Column:
    """Aggregate to the median, which is robust to outliers such as a misplaced decimal point.

    Rounding to 0.1% first limits the number of distinct values, which bounds the aggregation state.
    """
    return median(F.round(log_ratios, 3))
