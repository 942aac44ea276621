"""Build the monthly snapshot: one row per code and month label, with ASP, ASP change and ratios."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct, trunc, when

from vialmark import schemas
from vialmark.functions.numbers import PRICE, percent_change, ratio
from vialmark.functions.text import name_with_code
from vialmark.operators.groups import (
    Groups,
    apply_per_group_with_hot_keys,
    apply_per_group,
)
from vialmark.operators.joins import as_of_join
from vialmark.plans.census import FeedStats
from vialmark.plans.feed import for_month
from vialmark.plans.history import quarterly_asp, parse_history
from vialmark.plans.staging import (
    UNIT_PRICE_MEDIANS,
    dated_rows,
    stage_dated_rows,
    parse_and_price_rows,
)
from vialmark.schemas import MONTH_KEY

# Months of each quarter (1-based) that a refresh loads into the snapshot.
FIRST_MONTH = (1,)
ALL_MONTHS = (1, 2, 3)

# Deduplication order for packages sharing a snapshot key. The highest-sorting record is kept whole.
SURVIVOR_ORDER = (
    "manufacturer",
    "drug_name",
    "asp",
    "billunitspkg",
    "hcpcs_code_dosage",
    "payment_limit",
    "current_wac_effect_date",
    "current_awp_effect_date",
    "j_code_desc",
    "month_name",
    "year_name",
    "asp_override",
)
_PACKAGE_COLUMNS = (
    "apc_payment_limit",
    "current_wac_package_price",
    "current_awp_package_price",
)


def monthly_snapshot(feed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Build snapshot rows for every month in ``feed``.

    The previous ASP comes from the code's latest prior quarter with a non-null ASP in ``history``,
    with no lookback limit. By default, history is derived from the feed. Ratios use the unrounded
    medians as denominators.
    """
    feed_stats = FeedStats(feed)
    prices = _priced_quarters(
        quarterly_asp(feed, feed_stats) if history is None else history
    )
    monthly_summary = as_of_join(
        summarize_months(feed, feed_stats), prices, "hcpcs_code", "quarter_start"
    )
    return _add_measures(monthly_summary).select(schemas.SNAPSHOT_VALUES.names)


def summarize_months(
    feed: DataFrame,
    feed_stats: FeedStats | None = None,
    compared: Sequence[str] = SURVIVOR_ORDER,
) -> DataFrame:
    """Compute the surviving record and medians per `monthly_snapshot` key, without using history."""

    def summarize(dated_df: DataFrame, groups: Groups) -> DataFrame:
        required_cols = [
            *MONTH_KEY,
            "period_date",
            *compared,
            *UNIT_PRICE_MEDIANS.values(),
        ]
        return groups.aggregate(
            groups.share(parse_and_price_rows(dated_df).select(required_cols)),
            UNIT_PRICE_MEDIANS,
            survivor=F.max(struct(*compared)),
            has_asp=count("asp") > 0,
            quarter_start=trunc(F.min("period_date"), "quarter"),
        )

    if feed_stats is None:
        return apply_per_group(dated_rows(feed), MONTH_KEY, summarize)
    return apply_per_group_with_hot_keys(
        dated_rows(feed), MONTH_KEY, summarize, feed_stats.hot_months
    )


def snapshot_rows(monthly_summary: DataFrame, prior_history: DataFrame) -> DataFrame:
    """Build snapshot rows from one quarter's `summarize_months` output and the prior history."""
    return _add_measures(_with_last_asp(monthly_summary, prior_history)).select(
        schemas.SNAPSHOT_VALUES.names
    )


def current_month_snapshot(
    feed: DataFrame, prior_history: DataFrame, month: date
) -> DataFrame:
    """Build one month's snapshot with package prices, the outpatient limit and the WAC/AWP ratio."""
    monthly_summary = summarize_months(
        for_month(feed, month), compared=SURVIVOR_ORDER + _PACKAGE_COLUMNS
    )
    return _add_measures(_with_last_asp(monthly_summary, prior_history)).select(
        schemas.CURRENT_MONTH_VALUES.names
    )


def find_conflicting_keys(feed: DataFrame) -> DataFrame:
    """Find snapshot keys with multiple distinct candidates, and report the survivor and ASP range."""
    candidates = stage_dated_rows(feed).groupBy(*MONTH_KEY, *SURVIVOR_ORDER).count()
    key_stats = candidates.groupBy(*MONTH_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("candidates"),
        F.max(struct("manufacturer", "drug_name", "asp")).alias("survivor"),
        F.min("asp").alias("min_asp"),
        F.max("asp").alias("max_asp"),
    )
    return key_stats.filter(col("candidates") > 1).select(
        *MONTH_KEY, "row_count", "candidates", "survivor.*", "min_asp", "max_asp"
    )


def _add_measures(df: DataFrame) -> DataFrame:
    """Add the derived measures. The previous ASP is null if no package has an ASP that month."""
    previous_asp = when(col("has_asp"), col("last_asp")).alias("asp_prev_quarter")
    df = df.select("*", "survivor.*", previous_asp)
    asp = col("asp")
    wac = col("median_wac")
    awp = col("median_awp")
    return df.withColumns(
        {
            "hcpcs_drug": name_with_code(col("drug_name"), col("hcpcs_code")),
            "asp_current_quarter": asp,
            "asp_quarterly_change_pct": percent_change(asp, col("asp_prev_quarter")),
            "median_wac": wac.try_cast(PRICE),
            "median_awp": awp.try_cast(PRICE),
            "wac_by_awp_ratio": ratio(wac, awp),
            "asp_by_wac_ratio": ratio(asp, wac),
            "asp_by_awp_ratio": ratio(asp, awp),
        }
    )


def _with_last_asp(monthly_summary: DataFrame, prior_history: DataFrame) -> DataFrame:
    """Join each code's latest prior ASP. Partial aggregation reduces history before the shuffle."""
    latest_asp = max_by("last_asp", "quarter_start").alias("last_asp")
    prices = _priced_quarters(prior_history).groupBy("hcpcs_code").agg(latest_asp)
    return monthly_summary.join(prices, "hcpcs_code", "left")


def _priced_quarters(history: DataFrame) -> DataFrame:
    priced_df = parse_history(history).filter(isnotnull("asp"))
    return priced_df.select("hcpcs_code", "quarter_start", col("asp").alias("last_asp"))
