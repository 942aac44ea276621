"""Reconcile stored report tables, row by row, against results recomputed from the current feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from vialmark.operators.summaries import union_with_label
from vialmark.plans.consolidated import consolidated_drugs
from vialmark.plans.series import listed_prices, select_price_series, unified_history
from vialmark.scratch import materialize
from vialmark.sources.warehouse import CONSOLIDATED, SERIES, UNIFIED


def audit_report_tables(
    feed: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run `find_mismatched_codes` on the five report tables in ``stored_tables``, keyed by name."""
    prices = materialize(listed_prices(feed))
    expected_tables = {
        CONSOLIDATED.name: consolidated_drugs(feed),
        **{
            spec.name: select_price_series(prices, price_type)
            for price_type, spec in SERIES.items()
        },
        UNIFIED.name: unified_history(prices),
    }
    findings = {
        name: find_mismatched_codes(stored_tables[name], df)
        for name, df in expected_tables.items()
    }
    return union_with_label("table_name", findings)


def find_mismatched_codes(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Find codes that are ``missing``, ``surplus`` or ``different``, comparing the expected columns.

    Both sides are counted by full row, which detects duplicates and avoids skew from a hot code.
    """
    n_stored = col("stored_rows")
    n_expected = col("expected_rows")
    finding = (
        when(n_stored == 0, "missing")
        .when(n_expected == 0, "surplus")
        .otherwise("different")
    )
    return (
        union_with_label(
            "is_stored",
            {True: stored_df.select(expected_df.columns), False: expected_df},
        )
        .groupBy(expected_df.columns)
        .agg(
            count_if("is_stored").alias("has"),
            count_if(~col("is_stored")).alias("needs"),
        )
        .groupBy("hcpcs_code")
        .agg(
            F.sum("has").alias("stored_rows"),
            F.sum("needs").alias("expected_rows"),
            bool_or(col("has") != col("needs")).alias("differs"),
        )
        .filter("differs")
        .select("hcpcs_code", finding.alias("finding"), n_stored, n_expected)
    )
