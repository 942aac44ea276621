"""Datasets for the dashboard's six charts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, lit
from pyspark.sql.types import DataType

from vialmark.functions.numbers import FRACTION, PRICE, RATIO, mean
from vialmark.operators.ordering import top_groups, top_rows
from vialmark.schemas import PERIOD_KEY, PRICE_TYPES

CHARTS = (
    "table",
    "change",
    "ratios",
    *(f"{price_type}_trend" for price_type in PRICE_TYPES),
)

_TABLE_COLUMNS = (
    "hcpcs_code",
    "brand_name",
    "manufacturer",
    "asp_per_unit_current_quarter",
    "asp_per_unit_previous_quarter",
    "asp_quarterly_change_pct",
    "product_category",
)
# All columns that the charts read from the consolidated table.
CHARTED_COLUMNS = (*_TABLE_COLUMNS, "asp_wac_ratio", "asp_awp_ratio")


def build_pricing_table(consolidated: DataFrame, limit: int = 100) -> DataFrame:
    """Return current ASP, previous ASP and the change for the first ``limit`` drugs by code."""
    return top_rows(consolidated.select(*_TABLE_COLUMNS), [asc("hcpcs_code")], limit)


def get_top_asp_changes(consolidated: DataFrame, limit: int = 20) -> DataFrame:
    """Return the brands with the highest mean ASP change."""
    avg_change = mean(col("asp_quarterly_change_pct"), FRACTION)
    return top_groups(consolidated, "brand_name", limit, avg_change=avg_change)


def compute_ratios_by_brand(consolidated: DataFrame, limit: int = 20) -> DataFrame:
    """Compute mean ASP/WAC and ASP/AWP ratios for the top brands by ASP/WAC."""
    return top_groups(
        consolidated,
        "brand_name",
        limit,
        avg_asp_wac=mean(col("asp_wac_ratio"), RATIO),
        avg_asp_awp=mean(col("asp_awp_ratio"), RATIO),
    )


def get_trailing_year_range(report_date: date) -> tuple[date, date]:
    """Return the first and last of the twelve month-start dates preceding ``report_date``."""
    last_period = (report_date - timedelta(days=1)).replace(day=1)
    first_period = (
        date(last_period.year, 1, 1)
        if last_period.month == 12
        else date(last_period.year - 1, last_period.month + 1, 1)
    )
    return first_period, last_period


def compute_price_trends(series: DataFrame, report_date: date) -> DataFrame:
    """Compute the mean price per type, code and month over the year before ``report_date``."""
    return (
        series.filter(col("period_date").between(*get_trailing_year_range(report_date)))
        .groupBy("price_type", *PERIOD_KEY)
        .agg(mean(col("price"), PRICE).alias("avg_price"))
    )


def build_chart_points(
    consolidated: DataFrame, trends_df: DataFrame
) -> dict[str, DataFrame]:
    """Build each chart's data in long format: one row per label, period (for trends) and metric."""
    charts = {
        "table": unpivot_to_chart_points(
            build_pricing_table(consolidated),
            "hcpcs_code",
            asp="asp_per_unit_current_quarter",
            previous_asp="asp_per_unit_previous_quarter",
            change="asp_quarterly_change_pct",
        ),
        "change": unpivot_to_chart_points(
            get_top_asp_changes(consolidated), "brand_name", change="avg_change"
        ),
        "ratios": unpivot_to_chart_points(
            compute_ratios_by_brand(consolidated),
            "brand_name",
            asp_wac="avg_asp_wac",
            asp_awp="avg_asp_awp",
        ),
    }
    for price_type in PRICE_TYPES:
        price_type_df = trends_df.filter(col("price_type") == price_type)
        charts[f"{price_type}_trend"] = unpivot_to_chart_points(
            price_type_df, "hcpcs_code", price="avg_price"
        )
    return charts


def unpivot_to_chart_points(
    df: DataFrame, label: str, value_type: DataType | str = FRACTION, **metrics: str
) -> DataFrame:
    """Unpivot the metric columns to one row per label, period (null if absent) and metric."""
    period = (
        col("period_date") if "period_date" in df.columns else lit(None).cast("date")
    )
    metric_cols = [
        col(column).cast(value_type).alias(metric) for metric, column in metrics.items()
    ]
    wide_df = df.select(
        col(label).alias("label"), period.alias("period_date"), *metric_cols
    )
    return wide_df.unpivot(
        ["label", "period_date"], list(metrics), "metric", "metric_value"
    )
