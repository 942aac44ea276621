"""The quarterly history: one row per code and quarter, priced by its first available month."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from vialmark.functions.dates import quarter_start
from vialmark.functions.numbers import (
    CENTS,
    mean,
    percent_change,
    format_price,
    read_number,
)
from vialmark.functions.text import name_with_code
from vialmark.operators.groups import Groups, apply_per_group_with_hot_keys
from vialmark.operators.merge import ACTIONS, upsert_actions
from vialmark.operators.summaries import total
from vialmark.plans.census import FeedStats, FirstMonthStats
from vialmark.plans.staging import UNIT_PRICE_MEDIANS, dated_rows, parse_and_price_rows
from vialmark.schemas import HISTORY_INPUTS, QUARTER_KEY

HISTORY_PRICE_COLUMNS = ("asp", "median_wac", "median_awp")
ALL_QUARTERS = "ALL"


def quarterly_history(
    feed: DataFrame,
    medians: Mapping[str, str] = UNIT_PRICE_MEDIANS,
    census: FeedStats | FirstMonthStats | None = None,
) -> DataFrame:
    """Aggregate the feed to one row per code and quarter.

    Only the code's earliest month in the quarter is used, and the medians cover all its packages.
    The row takes the maximum (manufacturer, drug label) pair and that pair's mean ASP. Prices are
    strings with two decimal places, or ``NA``. Pass precomputed statistics as ``census`` to avoid
    recounting the feed.
    """
    inputs = feed.select(HISTORY_INPUTS.names)
    return _apply_per_quarter(inputs, partial(_roll_up, medians=medians), census)


def quarterly_asp(feed: DataFrame, census: FeedStats | None = None) -> DataFrame:
    """Compute the quarterly history without medians, which dominate the cost for hot keys."""
    return quarterly_history(feed, medians={}, census=census)


def roll_up_quarters(
    dated_df: DataFrame,
    groups: Groups,
    medians: Mapping[str, str] = UNIT_PRICE_MEDIANS,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Aggregate dated rows into history rows, grouped by code and quarter or at a finer grain.

    ``kept`` lists passthrough columns, which must be constant within each group.
    """
    return _roll_up(_select_first_month(dated_df, groups), groups, medians, kept)


def _roll_up(
    first_months: DataFrame,
    groups: Groups,
    medians: Mapping[str, str],
    kept: Sequence[str] = (),
) -> DataFrame:
    seller = struct("manufacturer", "hcpcs_drug").alias("seller")
    packages = first_months.select(
        *groups.keys, seller, "asp", *medians.values(), *kept
    )
    aggregated = groups.aggregate(
        groups.attach(groups.share(packages), named_after=F.max("seller")),
        medians,
        seller=F.max("seller"),
        asp=mean(when(col("seller") == col("named_after"), col("asp")), CENTS),
        **{name: F.max(name) for name in kept},
    )
    prices = [format_price(col(name)).alias(name) for name in ("asp", *medians)]
    return aggregated.select(*groups.keys, "seller.*", *prices, *kept)


def first_month_rows(feed: DataFrame) -> DataFrame:
    """Return the staged rows used to price each quarter: those from the code's earliest month."""
    return _apply_per_quarter(feed, lambda first_months, _: first_months)


def quarterly_medians(feed: DataFrame) -> DataFrame:
    """Compute the unrounded quarterly medians, with their source month and price counts."""

    def compute_medians(first_months: DataFrame, groups: Groups) -> DataFrame:
        return groups.aggregate(
            first_months,
            UNIT_PRICE_MEDIANS,
            first_period=F.min("period_date"),
            wac_count=count("wac_per_unit"),
            awp_count=count("awp_per_unit"),
        )

    return _apply_per_quarter(feed, compute_medians)


def manufacturer_quarter_asp(feed: DataFrame) -> DataFrame:
    """Compute quarterly ASP for every (manufacturer, drug label) pair; history keeps only one."""
    return (
        first_month_rows(feed)
        .groupBy(*QUARTER_KEY, "manufacturer", "hcpcs_drug")
        .agg(
            F.min("period_date").alias("first_period"),
            count("*").alias("row_count"),
            mean(col("asp"), CENTS).alias("asp"),
        )
    )


def parse_history(history: DataFrame) -> DataFrame:
    """Parse history prices as numbers, with ``NA`` as null, and add ``quarter_start``."""
    prices = {
        name: read_number(col(name))
        for name in HISTORY_PRICE_COLUMNS
        if name in history.columns
    }
    return history.withColumns(
        {**prices, "quarter_start": quarter_start(col("quarter_label"))}
    )


def previous_quarter_asp(history: DataFrame) -> DataFrame:
    """Return each history row with the code's previous priced quarter and the percent change."""
    # The calendar bounds a code's quarters but not its invalid labels, so each of those gets its
    # own window partition.
    invalid_label = when(isnull("quarter_start"), col("quarter_label"))
    preceding_window = (
        Window.partitionBy("hcpcs_code", invalid_label)
        .orderBy("quarter_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    priced_quarter = when(isnotnull("asp"), struct("quarter_label", "asp"))
    return (
        parse_history(history)
        .withColumn(
            "previous", last(priced_quarter, ignorenulls=True).over(preceding_window)
        )
        .select(
            *QUARTER_KEY,
            "asp",
            col("previous.quarter_label").alias("prev_quarter_label"),
            col("previous.asp").alias("prev_asp"),
            percent_change(col("asp"), col("previous.asp")).alias("change_pct"),
        )
    )


def merge_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the incoming rows an upsert would insert, update or skip, per quarter and overall."""
    per_quarter = (
        upsert_actions(stored, incoming, QUARTER_KEY)
        .groupBy("quarter_label")
        .agg(*[count_if(col("action") == action).alias(action) for action in ACTIONS])
    )
    overall = per_quarter.agg(*[total(col(action)).alias(action) for action in ACTIONS])
    return per_quarter.unionByName(
        overall.withColumn("quarter_label", lit(ALL_QUARTERS))
    )


def _apply_per_quarter(
    feed: DataFrame,
    transform: Callable[[DataFrame, Groups], DataFrame],
    census: FeedStats | FirstMonthStats | None = None,
) -> DataFrame:
    """Apply ``transform`` to the parsed first-month rows, grouped by code and quarter.

    If ``census`` is a `FirstMonthStats`, the feed must already be filtered to first months.
    """
    census = census or FeedStats(feed)
    is_prefiltered = isinstance(census, FirstMonthStats)

    def transform_first_months(rows: DataFrame, groups: Groups) -> DataFrame:
        return transform(
            (
                _cast_and_label_rows(rows)
                if is_prefiltered
                else _select_first_month(rows, groups)
            ),
            groups,
        )

    dated_df = (
        dated_rows(feed)
        if is_prefiltered
        else census.narrow_to_first_months(dated_rows(feed))
    )
    return apply_per_group_with_hot_keys(
        dated_df, QUARTER_KEY, transform_first_months, census.hot_quarters
    )


def _select_first_month(dated_df: DataFrame, groups: Groups) -> DataFrame:
    # Filter before casting, so the other two thirds of the feed are never parsed.
    return _cast_and_label_rows(groups.keep_least(dated_df, "period_date"))


def _cast_and_label_rows(dated_df: DataFrame) -> DataFrame:
    drug_label = name_with_code(col("drug_name"), col("hcpcs_code"))
    return parse_and_price_rows(dated_df).withColumn("hcpcs_drug", drug_label)
