"""Serve dashboard charts and drug lookups by report name, using only the stored report tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from vialmark.reports import dashboard, lookups
from vialmark.reports.tables import StoredTables
from vialmark.sources.warehouse import REPORT_TABLES, Warehouse

REPORTS = (
    *dashboard.CHARTS,
    "drug_history",
    "complete_price_records",
    "quarterly_trend",
)

_MONTHLY_METRICS = {
    name: name for name in ("asp", "wac", "awp", "asp_wac_ratio", "asp_awp_ratio")
}
# Enough precision and scale to hold every price, ratio and change without rounding.
_COMMON_METRIC_TYPE = "decimal(24,8)"


def serve(
    warehouse: Warehouse, report: str, report_date: date, code: str | None = None
) -> DataFrame:
    """Return one of `REPORTS`, with one row per ``label``, ``period_date`` and ``metric``.

    Trend charts cover the year before ``report_date``. Single-drug lookups require ``code``.
    """
    if not warehouse.has(REPORT_TABLES):
        raise LookupError(f"The report tables have not been built in {warehouse.path}")
    tables = StoredTables(warehouse)
    if report in dashboard.CHARTS:
        trends_df = dashboard.compute_price_trends(tables.series(), report_date)
        points_df = dashboard.build_chart_points(tables.consolidated(), trends_df)[
            report
        ]
        return points_df.withColumn(
            "metric_value", points_df.metric_value.cast(_COMMON_METRIC_TYPE)
        )
    if report == "complete_price_records":
        monthly_df = lookups.filter_complete_records(tables.unified())
        return dashboard.unpivot_to_chart_points(
            monthly_df, "hcpcs_code", _COMMON_METRIC_TYPE, **_MONTHLY_METRICS
        )
    if report not in REPORTS or code is None:
        raise ValueError(
            f"Choose one of {REPORTS}, and give the lookups of one drug its code"
        )
    if report == "drug_history":
        monthly_df = lookups.drug_history(tables.unified(), code)
        return dashboard.unpivot_to_chart_points(
            monthly_df, "hcpcs_code", _COMMON_METRIC_TYPE, **_MONTHLY_METRICS
        )
    quarterly_df = lookups.quarterly_trend(tables.unified(), code)
    metrics = {"avg_asp": "avg_asp", "avg_wac": "avg_wac"}
    return dashboard.unpivot_to_chart_points(
        quarterly_df, "quarter_label", _COMMON_METRIC_TYPE, **metrics
    )
