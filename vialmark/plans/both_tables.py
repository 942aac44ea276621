"""Normalize the snapshot and history tables to common columns for queries that use both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vialmark.functions.dates import period_of
from vialmark.operators.summaries import union_with_label
from vialmark.plans.history import parse_history

_PRICE_ROW_COLUMNS = (
    "table_name",
    "hcpcs_code",
    "period_label",
    "manufacturer",
    "hcpcs_drug",
    "asp",
    "asp_prev_quarter",
    "median_wac",
    "median_awp",
    "updated_date",
)


def normalize_price_tables(
    snapshot: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both tables with ``period_label``, ``period_start`` and numeric price columns."""
    monthly_df = snapshot.withColumn(
        "period_start", period_of(col("month_year"))
    ).withColumnsRenamed({"month_year": "period_label", "asp_current_quarter": "asp"})
    quarterly_df = parse_history(history).withColumnsRenamed(
        {"quarter_label": "period_label", "quarter_start": "period_start"}
    )
    return monthly_df, quarterly_df


def union_price_rows(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Union the snapshot and history rows, with ``table_name`` identifying the source."""
    monthly_df, quarterly_df = normalize_price_tables(snapshot, history)
    combined = union_with_label(
        "table_name", {"snapshot": monthly_df, "history": quarterly_df}
    )
    return combined.select(*_PRICE_ROW_COLUMNS)


def headline_prices(
    snapshot: DataFrame, history: DataFrame, consolidated: DataFrame
) -> DataFrame:
    """Union the prices from `union_price_rows` with each code's latest consolidated prices."""
    latest_prices = consolidated.select(
        lit("consolidated").alias("table_name"),
        "hcpcs_code",
        col("month_year").alias("period_label"),
        "manufacturer",
        col("asp_per_unit_current_quarter").alias("asp"),
        col("asp_per_unit_previous_quarter").alias("asp_prev_quarter"),
        col("median_wac_per_hcpcs_unit").alias("median_wac"),
        col("median_awp_per_hcpcs_unit").alias("median_awp"),
    )
    return (
        union_price_rows(snapshot, history)
        .select(latest_prices.columns)
        .unionByName(latest_prices)
    )
