"""The interactive drug report: price points joined to each drug's attributes and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by, when

from vialmark.functions.dates import is_in_date_range
from vialmark.functions.numbers import PRICE, mean, percent_change, ratio
from vialmark.operators.joins import lookup_join
from vialmark.plans.series import price_points
from vialmark.reports.lookups import ReportFilter, optional_isin
from vialmark.schemas import CODE_KEY, PRICE_TYPES
from vialmark.scratch import materialize

_ATTRIBUTES = ("manufacturer", "product_category", "brand_generic")
_CLASSES = ("general_drug_class", "specialized_drug_class")
_LATEST_MEASURES = (
    "asp_per_unit_current_quarter",
    "asp_per_unit_previous_quarter",
    "asp_quarterly_change_pct",
    "medicare_payment_limit",
    "median_wac_per_hcpcs_unit",
    "median_awp_per_hcpcs_unit",
    "wac_awp_last_change",
    "asp_wac_ratio",
    "asp_awp_ratio",
)


def with_drug_class(drugs_df: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Left join drug classes to a table with one row per code. Unmatched codes get nulls."""
    return drugs_df.join(drug_classes, "hcpcs_code", "left")


def build_star_view(
    prices: DataFrame, consolidated: DataFrame, drug_classes: DataFrame
) -> DataFrame:
    """Enrich each listed price point with its code's latest attributes and drug classes.

    Joining before the three price columns are unpivoted moves a third as many rows.
    """
    drug_dim_df = materialize(
        with_drug_class(consolidated.select(*CODE_KEY, *_ATTRIBUTES), drug_classes)
    )
    return price_points(lookup_join(prices, drug_dim_df, CODE_KEY)).select(
        "price_type", "hcpcs_code", "period_date", "price", *_ATTRIBUTES, *_CLASSES
    )


def compute_report_measures(
    consolidated: DataFrame,
    unified: DataFrame,
    drug_classes: DataFrame,
    filters: ReportFilter,
) -> DataFrame:
    """Return one row per drug that matches the filters and has a price in the selected date range.

    The latest prices and ratios are independent of the date range. The ``timeline_`` measures
    cover only months in the range, weighted equally: mean prices, their ratios, and the change
    from the first to the last non-null ASP.
    """
    drugs_df = consolidated.filter(
        optional_isin("hcpcs_code", filters.codes)
        & optional_isin("manufacturer", filters.manufacturers)
        & optional_isin("product_category", filters.categories)
    )
    enriched_df = with_drug_class(drugs_df, drug_classes).select(
        "hcpcs_code", "concat", *_ATTRIBUTES, *_CLASSES, *_LATEST_MEASURES
    )
    is_in_range = is_in_date_range(
        col("period_date"), filters.first_period, filters.last_period
    )
    return enriched_df.join(
        _compute_timeline_measures(unified.filter(is_in_range)), "hcpcs_code"
    )


def _compute_timeline_measures(monthly_df: DataFrame) -> DataFrame:
    month_with_asp = when(isnotnull("asp"), col("period_date"))
    summary_df = monthly_df.groupBy("hcpcs_code").agg(
        count("*").alias("timeline_months"),
        *[mean(col(name), PRICE).alias(f"timeline_avg_{name}") for name in PRICE_TYPES],
        min_by("asp", month_with_asp).alias("timeline_first_asp"),
        max_by("asp", month_with_asp).alias("timeline_last_asp"),
    )
    asp, wac, awp = (col(f"timeline_avg_{name}") for name in PRICE_TYPES)
    asp_change = percent_change(col("timeline_last_asp"), col("timeline_first_asp"))
    return summary_df.withColumns(
        {
            "timeline_asp_change_pct": asp_change,
            "timeline_asp_wac_ratio": ratio(asp, wac),
            "timeline_asp_awp_ratio": ratio(asp, awp),
        }
    )
