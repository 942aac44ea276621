"""The consolidated report table: each code's latest feed row, compared with its previous row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    lead,
    lit,
    row_number,
)

from vialmark import schemas
from vialmark.functions.dates import read_effective_date
from vialmark.functions.numbers import fractional_change, ratio, read_number
from vialmark.functions.text import code_with_name, cut
from vialmark.operators.ordering import with_group_row_number
from vialmark.operators.spread import fits_broadcast
from vialmark.plans.census import prune_to_latest_months
from vialmark.plans.feed import billing_code
from vialmark.plans.staging import EFFECTIVE_DATES, add_listed_prices, dated_rows
from vialmark.schemas import CODE_KEY
from vialmark.scratch import materialize

# Widths of the report's text columns, in code points.
REPORT_WIDTHS = {
    "brand_name": 18000,
    "manufacturer": 255,
    "short_description": 300,
    "j_code_desc": 450,
    "month_name": 20,
    "year_name": 10,
    "product": 255,
    "route_of_administration": 100,
    "brand_generic": 50,
    "product_category": 100,
    "hcpcs_deactivation": 10,
}

# Sentinel value the report uses for a missing effective date.
NO_KNOWN_CHANGE = date(1900, 1, 1)


def consolidated_drugs(feed: DataFrame) -> DataFrame:
    """Return one row per code with its latest listed prices, price ratios and attributes.

    Column names match what existing reports expect and can be misleading: the "previous quarter"
    is the second-latest row even if it is from the same month, the "medians" are the latest row's
    own prices, and the change is a fraction rather than a percentage.
    """
    recency_window = Window.partitionBy("hcpcs_code").orderBy("recency")
    latest_rows = (
        add_listed_prices(get_latest_two_rows(feed))
        .withColumn("previous_asp", lead("listed_asp").over(recency_window))
        .filter(col("recency") == 1)
        .withColumnsRenamed({"drug_name": "brand_name", "labeler_name": "manufacturer"})
        .withColumns(
            {name: cut(col(name), width) for name, width in REPORT_WIDTHS.items()}
        )
    )
    asp = col("listed_asp")
    wac = col("listed_wac")
    awp = col("listed_awp")
    effective_dates = [
        coalesce(read_effective_date(col(name)), lit(NO_KNOWN_CHANGE))
        for name in EFFECTIVE_DATES
    ]
    return latest_rows.withColumns(
        {
            "concat": code_with_name(col("hcpcs_code"), col("brand_name")),
            "asp_per_unit_previous_quarter": col("previous_asp"),
            "asp_per_unit_current_quarter": asp,
            "medicare_payment_limit": read_number(col("payment_limit")),
            "asp_quarterly_change_pct": fractional_change(asp, col("previous_asp")),
            "median_wac_per_hcpcs_unit": wac,
            "median_awp_per_hcpcs_unit": awp,
            "wac_awp_last_change": greatest(*effective_dates),
            "asp_wac_ratio": ratio(asp, wac),
            "asp_awp_ratio": ratio(asp, awp),
        }
    ).select(schemas.CONSOLIDATED_VALUES.names)


def get_latest_two_rows(feed: DataFrame) -> DataFrame:
    """Return each code's two latest dated rows (``recency`` 1 and 2), all that the report needs.

    Older months are pruned on read, and Spark applies the limit in each task before the shuffle,
    so a hot code does not skew the shuffle.
    """
    recency = row_number().over(
        Window.partitionBy("hcpcs_code").orderBy(*_newest_first())
    )
    recent_rows = prune_to_latest_months(feed, n_rows=2)
    return recent_rows.withColumn("recency", recency).filter(col("recency") <= 2)


def recency_ranks(feed: DataFrame) -> DataFrame:
    """Rank the dated rows within each code, newest first."""
    ranked = with_group_row_number(dated_rows(feed), CODE_KEY, _newest_first())
    return add_listed_prices(ranked).select(
        "hcpcs_code",
        col("position").alias("period_rank"),
        "period_date",
        "month_year",
        "ndc2",
        col("listed_asp").alias("asp"),
    )


def changed_drugs(feed: DataFrame, since: date) -> DataFrame:
    """Return consolidated rows for codes with any feed row that arrived on or after ``since``.

    Each changed code is rebuilt from all its rows, because its previous price may be older.
    """
    updated_rows = feed.filter(col("updateddate") >= since)
    changed_codes = materialize(
        updated_rows.select(billing_code().alias("changed_code")).distinct()
    )
    if fits_broadcast(changed_codes):
        join_condition = billing_code() == col("changed_code")
        return consolidated_drugs(
            feed.join(broadcast(changed_codes), join_condition, "left_semi")
        )
    # Joining first would shuffle every feed row; ranking first shuffles two per code per task.
    return consolidated_drugs(feed).join(changed_codes.toDF("hcpcs_code"), "hcpcs_code")


def _newest_first() -> list[Column]:
    """Return a deterministic descending order: period, package, then every other raw column."""
    sort_keys = ("period_date", "ndc2", "raw_code")
    tiebreakers = [
        name for name in schemas.FEED.names if name not in ("hcpcs_code", "ndc2")
    ]
    return [desc_nulls_last(name) for name in (*sort_keys, *tiebreakers)]
