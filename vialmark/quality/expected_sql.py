"""DuckDB reference SQL for the profiling and quality queries with their default parameters."""

from __future__ import annotations

from vialmark.functions.expected_sql import (
    effective_date,
    number,
    parse_period,
    quarter_label,
    truncate_to_quarter,
    quarter_start,
    divide_half_up,
    seconds_between,
)
from vialmark.plans.expected_sql import (
    CONSOLIDATED_ROWS,
    DATED_ROWS,
    DATED_STAGED_ROWS,
    IS_VALID,
    SNAPSHOT_WITH_PERIODS,
    union_price_rows_sql,
)

_LABELS = """
    SELECT 'snapshot' AS table_name, month_year FROM stored_snapshot
    UNION ALL SELECT 'feed', month_year FROM drug_price_feed"""

_STORED_ROWS = f"""
    SELECT 'snapshot' AS table_name, hcpcs_code, month_year AS period_label, hcpcs_drug,
        asp_current_quarter AS asp, updated_date, {parse_period("month_year")} AS start
    FROM stored_snapshot
    UNION ALL
    SELECT 'history', hcpcs_code, quarter_label, hcpcs_drug, {number("asp")}, updated_date,
        {quarter_start("quarter_label")}
    FROM stored_history"""


def _boundary_label_sql(
    agg_func: str, predicate: str = "period_date IS NOT NULL"
) -> str:
    return (
        f"{agg_func}(month_year ORDER BY period_date, month_year) FILTER ({predicate})"
    )


MONTH_LABEL_FORMATS = f"""
    SELECT table_name,
        row_number() OVER (
            PARTITION BY table_name ORDER BY count(*) DESC, month_year NULLS LAST
        ) AS row_no,
        month_year, CAST(strlen(month_year) AS INT) AS byte_length, count(*) AS row_count
    FROM ({_LABELS}) GROUP BY table_name, month_year QUALIFY row_no <= 20"""

LABEL_SEPARATOR_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{pattern}' AS pattern, count(*) AS row_count
    FROM {table} WHERE month_year LIKE '%{separator}%'"""
    for name, table in (("snapshot", "stored_snapshot"), ("feed", "drug_price_feed"))
    for pattern, separator in (("dot", "."), ("hyphen", "-"))
)

_RETAINED = f"""
    FROM ({SNAPSHOT_WITH_PERIODS})
    QUALIFY period_date IS NULL OR period_date >= {truncate_to_quarter("max(period_date) OVER ()")}"""

SNAPSHOT_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS total_rows, count(DISTINCT hcpcs_code) AS unique_drugs,
        count(DISTINCT month_year) AS distinct_months,
        count(DISTINCT quarter_label) AS total_quarters,
        {_boundary_label_sql("first")} AS earliest_month, {_boundary_label_sql("last")} AS latest_month,
        arg_max(quarter_label, period_date) AS latest_quarter
    FROM ({subquery})"""
    for stage, subquery in (("before", SNAPSHOT_WITH_PERIODS), ("after", _RETAINED))
)

MONTH_DISTRIBUTION = f"""
    SELECT row_number() OVER (ORDER BY period_date DESC NULLS LAST, month_year) AS row_no,
        month_year, period_date, count(*) AS row_count, count(DISTINCT hcpcs_code) AS unique_drugs
    FROM ({SNAPSHOT_WITH_PERIODS}) GROUP BY month_year, period_date"""

QUARTER_DISTRIBUTION = f"""
    SELECT quarter_label, count(*) AS row_count, count(DISTINCT hcpcs_code) AS unique_drugs,
        count(DISTINCT month_year) AS distinct_months,
        {_boundary_label_sql("first")} AS first_month, {_boundary_label_sql("last")} AS last_month,
        string_agg(DISTINCT month_year, ',' ORDER BY month_year) AS months
    FROM ({SNAPSHOT_WITH_PERIODS}) GROUP BY 1"""

SNAPSHOT_PREVIEW = f"""
    SELECT
        row_number() OVER (ORDER BY period_date DESC NULLS LAST, hcpcs_code, month_year) AS row_no,
        hcpcs_code, month_year, drug_name, quarter_label
    FROM ({SNAPSHOT_WITH_PERIODS}) QUALIFY row_no <= 20"""

LATEST_STORED_ROWS = f"""
    SELECT table_name,
        row_number() OVER (
            PARTITION BY table_name
            ORDER BY if(table_name = 'snapshot', updated_date, start) DESC NULLS LAST,
                hcpcs_code, period_label
        ) AS row_no,
        hcpcs_code, period_label, hcpcs_drug, asp, updated_date
    FROM ({_STORED_ROWS}) QUALIFY row_no <= 10"""

_SECONDS_SINCE_WRITE = seconds_between(
    "max(updated_date)", "TIMESTAMP '2025-01-01 02:00:00'"
)

TABLE_FRESHNESS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS total_rows, max(updated_date) AS last_updated,
        {_SECONDS_SINCE_WRITE} // 60 AS minutes_ago
    FROM stored_{name}""" for name in ("snapshot", "history"))

FEED_QUARTERS = f"""
    SELECT {truncate_to_quarter("period_date")} AS quarter_start,
        count(DISTINCT (hcpcs_code, month_year)) FILTER (month(period_date) % 3 = 1)
            AS pricing_rows,
        count(DISTINCT hcpcs_code) AS historical_rows
    FROM ({DATED_ROWS}) GROUP BY 1"""

FEED_EXTENT = f"""
    WITH labelled AS (
        SELECT *, {parse_period("month_year")} AS period_date, {IS_VALID} AS is_valid
        FROM drug_price_feed WHERE hcpcs_code IS NOT NULL AND month_year <> 'month_year'
    )
    SELECT min(period_date) FILTER (is_valid) AS earliest_period,
        max(period_date) FILTER (is_valid) AS latest_period,
        count(DISTINCT {truncate_to_quarter("period_date")}) FILTER (is_valid) AS total_quarters,
        {_boundary_label_sql("last")} AS latest_source_month, count(DISTINCT hcpcs_code) AS unique_drugs,
        count(DISTINCT hcpcs_code) FILTER (period_date = latest) AS drugs_in_latest_month
    FROM (SELECT *, max(period_date) OVER () AS latest FROM labelled)"""

SOURCE_COVERAGE = f"""
    SELECT {quarter_label("period_date")} AS quarter_label,
        {truncate_to_quarter("period_date")} AS quarter_start, count(*) FILTER (is_valid) AS total_rows,
        count(DISTINCT hcpcs_code[:100]) FILTER (is_valid) AS unique_drugs,
        count(DISTINCT month_year) FILTER (is_valid) AS distinct_months,
        {_boundary_label_sql("first", "is_valid")} AS first_month,
        {_boundary_label_sql("last", "is_valid")} AS last_month,
        count(*) FILTER (NOT is_valid) AS filtered_rows
    FROM (
        SELECT *, {parse_period("month_year")} AS period_date, {IS_VALID} AS is_valid FROM drug_price_feed
    )
    WHERE hcpcs_code IS NOT NULL AND period_date IS NOT NULL GROUP BY 1, 2"""

_COLUMN_PARSERS = {
    "billunitspkg": number,
    "payment_limit": number,
    "apc_payment_limit": number,
    "asp": number,
    "asp_override": number,
    "current_wac_package_price": number,
    "current_wac_unit_price": number,
    "current_wac_effect_date": effective_date,
    "current_awp_package_price": number,
    "current_awp_unit_price": number,
    "current_awp_effect_date": effective_date,
}

FEED_COMPLETENESS = f"WITH dated AS ({DATED_ROWS}) " + " UNION ALL ".join(f"""
    SELECT quarter_label, '{name}' AS column_name,
        count(*) FILTER (regexp_full_match(coalesce({name}, ''), ' *')) AS missing_rows,
        count({parse(name)}) AS readable_rows,
        count(*) - missing_rows - readable_rows AS unreadable_rows
    FROM dated GROUP BY 1""" for name, parse in _COLUMN_PARSERS.items())

ASP_VALIDATION = f"""
    SELECT hcpcs_code, quarter_label, count(gap) AS compared_rows,
        count(*) FILTER (gap > 0.01) AS mismatched_rows, CAST(max(gap) AS DECIMAL(19,4)) AS max_gap
    FROM (
        SELECT *,
            abs(CAST(asp AS DECIMAL(30,4)) - coalesce(nullif(asp_override, 0), sent_asp)) AS gap
        FROM ({DATED_STAGED_ROWS})
    )
    GROUP BY 1, 2 HAVING mismatched_rows > 0"""

GRAIN_COMPARISON = f"""
    SELECT *, {divide_half_up("snapshot_rows", "history_rows", 18, 2)} AS row_ratio
    FROM (
        SELECT count(*) AS snapshot_rows, count(DISTINCT hcpcs_code) AS snapshot_codes,
            count(DISTINCT month_year) AS snapshot_periods
        FROM stored_snapshot
    )
    POSITIONAL JOIN (
        SELECT count(*) AS history_rows, count(DISTINCT hcpcs_code) AS history_codes,
            count(DISTINCT quarter_label) AS history_periods
        FROM stored_history
    )"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS total_rows,
        count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS distinct_keys,
        count(*) FILTER (list_count(parts) < len(parts)) AS null_key_rows,
        total_rows - distinct_keys AS duplicate_count
    FROM (SELECT [{key}] AS parts FROM {table})"""
    for name, table, key in (
        ("snapshot", "stored_snapshot", "hcpcs_code, month_year"),
        ("history", "stored_history", "hcpcs_code, quarter_label"),
        ("feed", "drug_price_feed", "hcpcs_code, ndc2, month_year"),
    )
)

COMPARE_CODE = f"""
    SELECT if(table_name = 'snapshot', 'monthly', 'quarterly') AS data_type,
        row_number() OVER (
            PARTITION BY table_name ORDER BY start NULLS LAST, period_label
        ) AS row_no,
        hcpcs_code, period_label, asp
    FROM ({_STORED_ROWS})
    WHERE hcpcs_code = (
        SELECT min(hcpcs_code) FROM stored_snapshot SEMI JOIN stored_history USING (hcpcs_code)
    )
    QUALIFY row_no <= 10"""

COVERAGE_GAPS = f"""
    SELECT history.quarter_label, count(DISTINCT history.hcpcs_code) AS hcpcs_in_historical,
        count(DISTINCT months.hcpcs_code) AS hcpcs_in_pricing
    FROM stored_history history
    LEFT JOIN ({SNAPSHOT_WITH_PERIODS}) months
        ON months.hcpcs_code = history.hcpcs_code AND months.quarter_label = history.quarter_label
    GROUP BY 1 HAVING hcpcs_in_historical <> hcpcs_in_pricing"""

ORPHAN_CODES = """
    SELECT 'snapshot_only' AS check_type, count(DISTINCT hcpcs_code) AS code_count
    FROM stored_snapshot ANTI JOIN stored_history USING (hcpcs_code)
    UNION ALL
    SELECT 'history_only', count(DISTINCT hcpcs_code)
    FROM stored_history ANTI JOIN stored_snapshot USING (hcpcs_code)"""

ORPHAN_ROWS = union_price_rows_sql(
    "FROM stored_snapshot ANTI JOIN stored_history USING (hcpcs_code)",
    "FROM stored_history ANTI JOIN stored_snapshot USING (hcpcs_code)",
)

CODE_RECONCILIATION = f"""
    SELECT 'feed' AS table_name, count(DISTINCT hcpcs_code) AS unique_hcpcs FROM drug_price_feed
    UNION ALL SELECT 'consolidated', count(*) FROM ({CONSOLIDATED_ROWS})"""

DRUG_CLASS_REVIEW = f"""
    SELECT coalesce(used.hcpcs_code, class.hcpcs_code) AS hcpcs_code,
        CASE WHEN class.hcpcs_code IS NULL THEN 'unclassified'
            WHEN used.hcpcs_code IS NULL THEN 'unused'
            WHEN '' IN (coalesce(general_drug_class, ''), coalesce(specialized_drug_class, ''))
                THEN 'incomplete' END AS issue,
        coalesce(dated_rows, 0) AS feed_rows, latest_period
    FROM (
        SELECT hcpcs_code, count(*) AS dated_rows, max(period_date) AS latest_period
        FROM ({DATED_ROWS}) GROUP BY 1
    ) used
    FULL JOIN drug_classes class ON used.hcpcs_code = class.hcpcs_code
    WHERE issue IS NOT NULL"""
