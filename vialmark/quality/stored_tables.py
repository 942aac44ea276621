"""Summaries and spot checks of the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    desc_nulls_last,
    sort_array,
)

from vialmark.functions.dates import (
    elapsed_minutes,
    quarter_label,
    timestamp_ntz_literal,
)
from vialmark.functions.numbers import read_number
from vialmark.operators.ordering import with_global_row_number, top_rows
from vialmark.operators.summaries import union_with_label
from vialmark.plans.both_tables import normalize_price_tables
from vialmark.plans.retention import retain_latest_quarter
from vialmark.plans.staging import add_period
from vialmark.quality.labels import earliest_label, latest_label


def summarize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return one row with the snapshot's row, code, month and quarter counts and date range."""
    return add_period(snapshot).agg(
        count("*").alias("total_rows"),
        count_distinct("hcpcs_code").alias("unique_drugs"),
        count_distinct("month_year").alias("distinct_months"),
        count_distinct("quarter_label").alias("total_quarters"),
        earliest_label().alias("earliest_month"),
        latest_label().alias("latest_month"),
        quarter_label(F.max("period_date")).alias("latest_quarter"),
    )


def summarize_retention_impact(snapshot: DataFrame) -> DataFrame:
    """Return `summarize_snapshot` results before and after applying the retention policy."""
    stages = {"before": snapshot, "after": retain_latest_quarter(snapshot)}
    return union_with_label(
        "stage", {stage: summarize_snapshot(df) for stage, df in stages.items()}
    )


def month_distribution(snapshot: DataFrame) -> DataFrame:
    """Count rows and codes per month label, numbered newest first with unparseable labels last."""
    counts_df = (
        add_period(snapshot)
        .groupBy("month_year", "period_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("hcpcs_code").alias("unique_drugs"),
        )
    )
    return with_global_row_number(
        counts_df, [desc_nulls_last("period_date"), asc("month_year")]
    )


def compute_quarter_distribution(snapshot: DataFrame) -> DataFrame:
    """Summarize rows, codes and month labels per quarter. Unparseable labels group under null."""
    return (
        add_period(snapshot)
        .groupBy("quarter_label")
        .agg(
            count("*").alias("row_count"),
            count_distinct("hcpcs_code").alias("unique_drugs"),
            count_distinct("month_year").alias("distinct_months"),
            earliest_label().alias("first_month"),
            latest_label().alias("last_month"),
            array_join(sort_array(collect_set("month_year")), ",").alias("months"),
        )
    )


def preview_snapshot(snapshot: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first rows with their quarter, ordered by month descending and then by code."""
    order_by = [desc_nulls_last("period_date"), asc("hcpcs_code"), asc("month_year")]
    preview_df = top_rows(add_period(snapshot), order_by, limit)
    return preview_df.select(
        "row_no", "hcpcs_code", "month_year", "drug_name", "quarter_label"
    )


def get_latest_rows(
    snapshot: DataFrame, history: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most recently updated snapshot rows and history rows from the latest quarters."""
    monthly_df, quarterly_df = normalize_price_tables(snapshot, history)
    tiebreakers = [asc("hcpcs_code"), asc("period_label")]
    latest_by_table = {
        "snapshot": top_rows(
            monthly_df, [desc_nulls_last("updated_date"), *tiebreakers], limit
        ),
        "history": top_rows(
            quarterly_df, [desc_nulls_last("period_start"), *tiebreakers], limit
        ),
    }
    return union_with_label("table_name", latest_by_table).select(
        "table_name",
        "row_no",
        "hcpcs_code",
        "period_label",
        "hcpcs_drug",
        "asp",
        "updated_date",
    )


def compute_freshness(
    df: DataFrame, now: datetime, timestamp_col: str = "updated_date"
) -> DataFrame:
    """Return one row with the row count, last update time and whole minutes since that update."""
    return df.agg(
        count("*").alias("total_rows"),
        F.max(timestamp_col).alias("last_updated"),
        elapsed_minutes(F.max(timestamp_col), timestamp_ntz_literal(now)).alias(
            "minutes_ago"
        ),
    )


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct code count and latest month of each report table."""
    agg_exprs = [
        count("*").alias("row_count"),
        count_distinct("hcpcs_code").alias("unique_codes"),
        F.max("period_date").alias("latest_period"),
    ]
    return union_with_label(
        "table_name", {name: df.agg(*agg_exprs) for name, df in tables.items()}
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, code count and primary price total, for change detection."""
    price_col_by_table = {
        "snapshot": col("asp_current_quarter"),
        "history": read_number(col("asp")),
        "consolidated": col("asp_per_unit_current_quarter"),
        "unified": col("asp"),
    }

    def compute_totals(table_name: str) -> DataFrame:
        return tables[table_name].agg(
            count("*").alias("row_count"),
            count_distinct("hcpcs_code").alias("unique_codes"),
            F.sum(price_col_by_table.get(table_name, "price"))
            .cast("decimal(38,4)")
            .alias("price_total"),
        )

    return union_with_label(
        "table_name", {name: compute_totals(name) for name in tables}
    )
