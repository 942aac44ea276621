"""DuckDB reference queries defining each report's expected output with default parameters."""

from __future__ import annotations

from vialmark.functions.expected_sql import mean, percent_change, ratio
from vialmark.plans.expected_sql import (
    CONSOLIDATED_ROWS,
    DATED_ROWS,
    PRICE_POINTS,
    UNIFIED_ROWS,
)

PRICING_TABLE = f"""
    SELECT row_number() OVER (ORDER BY hcpcs_code) AS row_no, hcpcs_code, brand_name, manufacturer,
        asp_per_unit_current_quarter, asp_per_unit_previous_quarter, asp_quarterly_change_pct,
        product_category
    FROM ({CONSOLIDATED_ROWS}) QUALIFY row_no <= 100"""

TOP_ASP_CHANGES = f"""
    SELECT row_number() OVER (ORDER BY avg_change DESC NULLS LAST, brand_name NULLS LAST) AS row_no,
        *
    FROM (
        SELECT brand_name, {mean("asp_quarterly_change_pct", 22, 8)} AS avg_change
        FROM ({CONSOLIDATED_ROWS}) GROUP BY 1
    )
    QUALIFY row_no <= 20"""

RATIOS_BY_BRAND = f"""
    SELECT
        row_number() OVER (ORDER BY avg_asp_wac DESC NULLS LAST, brand_name NULLS LAST) AS row_no, *
    FROM (
        SELECT brand_name, {mean("asp_wac_ratio", 10, 4)} AS avg_asp_wac,
            {mean("asp_awp_ratio", 10, 4)} AS avg_asp_awp
        FROM ({CONSOLIDATED_ROWS}) GROUP BY 1
    )
    QUALIFY row_no <= 20"""

PRICE_TRENDS_LAST_YEAR = f"""
    SELECT price_type, hcpcs_code, period_date, {mean("price", 18, 4)} AS avg_price
    FROM ({PRICE_POINTS}) WHERE year(period_date) = 2024 GROUP BY 1, 2, 3"""

DRUG_HISTORY = f"""
    SELECT row_number() OVER (ORDER BY period_date DESC) AS row_no, *
    FROM ({UNIFIED_ROWS}) WHERE hcpcs_code = 'J9999999'"""

QUARTERLY_TREND = f"""
    SELECT row_number() OVER (ORDER BY min(period_date)) AS row_no, quarter_label,
        {mean("asp", 18, 4)} AS avg_asp, {mean("wac", 18, 4)} AS avg_wac
    FROM ({DRUG_HISTORY}) GROUP BY quarter_label"""

COMPLETE_PRICE_RECORDS = f"""
    SELECT * FROM ({UNIFIED_ROWS}) WHERE has_asp = 1 AND has_wac = 1 AND has_awp = 1"""

SLICE_PRICES = f"""
    SELECT hcpcs_code, ndc2, labeler_name AS manufacturer, product_category, period_date,
        listed_asp AS asp, listed_wac AS wac, listed_awp AS awp
    FROM ({DATED_ROWS})
    WHERE labeler_name IN ('Quovrel Pharma', 'Thulmex Labs, Inc.', 'Oskwyn Biologics')
        AND product_category IN ('Biologic', 'Small molecule')
        AND year(period_date) IN (2023, 2024)"""

SEARCH_DRUGS = r"""
    SELECT * FROM (
        SELECT 'snapshot' AS table_name, hcpcs_code, month_year AS period_label, hcpcs_drug,
            manufacturer
        FROM stored_snapshot
        UNION ALL
        SELECT 'history', hcpcs_code, quarter_label, hcpcs_drug, manufacturer FROM stored_history
    )
    WHERE regexp_matches(hcpcs_drug, '(^|[^\pL\p{Nd}_])(?i:depot|kit)([^\pL\p{Nd}_]|$)')"""

DRUG_STAR_VIEW = f"""
    SELECT price_type, hcpcs_code, points.period_date, price, manufacturer, product_category,
        brand_generic, general_drug_class, specialized_drug_class
    FROM ({PRICE_POINTS}) points
    JOIN ({CONSOLIDATED_ROWS}) USING (hcpcs_code)
    LEFT JOIN drug_classes USING (hcpcs_code)"""

FILTER_REPORT_MEASURES = f"""
    WITH timeline AS (
        SELECT hcpcs_code, count(*) AS timeline_months, {mean("asp", 18, 4)} AS timeline_avg_asp,
            {mean("wac", 18, 4)} AS timeline_avg_wac, {mean("awp", 18, 4)} AS timeline_avg_awp,
            arg_min(asp, period_date) AS timeline_first_asp,
            arg_max(asp, period_date) AS timeline_last_asp
        FROM ({UNIFIED_ROWS}) WHERE year(period_date) IN (2023, 2024) GROUP BY 1
    )
    SELECT hcpcs_code, concat, manufacturer, product_category, brand_generic, general_drug_class,
        specialized_drug_class, asp_per_unit_current_quarter, asp_per_unit_previous_quarter,
        asp_quarterly_change_pct, medicare_payment_limit, median_wac_per_hcpcs_unit,
        median_awp_per_hcpcs_unit, wac_awp_last_change, asp_wac_ratio, asp_awp_ratio,
        timeline.* EXCLUDE (hcpcs_code),
        {percent_change("timeline_last_asp", "timeline_first_asp")} AS timeline_asp_change_pct,
        {ratio("timeline_avg_asp", "timeline_avg_wac")} AS timeline_asp_wac_ratio,
        {ratio("timeline_avg_asp", "timeline_avg_awp")} AS timeline_asp_awp_ratio
    FROM ({CONSOLIDATED_ROWS})
    JOIN timeline USING (hcpcs_code)
    LEFT JOIN drug_classes USING (hcpcs_code)"""
