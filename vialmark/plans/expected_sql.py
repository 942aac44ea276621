"""Reference DuckDB SQL for the expected price tables, run against views of the input tables."""

from __future__ import annotations

from vialmark.functions.expected_sql import (
    effective_date,
    mean,
    median,
    number,
    percent_change,
    parse_period,
    format_price,
    quarter_label,
    truncate_to_quarter,
    quarter_start,
    divide_half_up,
    ratio,
    round_decimal,
)

FEED = "drug_price_feed"
IS_VALID = (
    "(hcpcs_code IS NOT NULL AND contains(month_year, '.') AND strlen(month_year) >= 8)"
)

_DEDUP_ORDER = """manufacturer DESC, drug_name DESC, asp DESC, billunitspkg DESC,
    hcpcs_code_dosage DESC, payment_limit DESC, current_wac_effect_date DESC,
    current_awp_effect_date DESC, j_code_desc DESC, month_name DESC, year_name DESC,
    asp_override DESC, apc_payment_limit DESC, current_wac_package_price DESC,
    current_awp_package_price DESC""".replace("DESC", "DESC NULLS LAST")

_RECENCY_ORDER = """period_date DESC, ndc2 DESC, raw_code DESC, short_description DESC,
    labeler_name DESC, drug_name DESC, hcpcs_code_dosage DESC, billunitspkg DESC,
    payment_limit DESC, apc_payment_limit DESC, asp DESC, asp_override DESC,
    current_wac_package_price DESC, current_wac_unit_price DESC, current_wac_effect_date DESC,
    current_awp_package_price DESC, current_awp_unit_price DESC, current_awp_effect_date DESC,
    j_code_desc DESC, product DESC, route_of_administration DESC, brand_generic DESC,
    product_category DESC, hcpcs_deactivation DESC, month_name DESC, year_name DESC,
    month_year DESC, updateddate DESC""".replace("DESC", "DESC NULLS LAST")


def feed_before_sql(cutoff_date: str) -> str:
    return (
        f"(FROM {FEED} WHERE updateddate IS NULL OR updateddate < DATE '{cutoff_date}')"
    )


def staged_sql(feed: str) -> str:
    return f"""
    SELECT *,
        {divide_half_up("current_wac_package_price", "billunitspkg", 18, 4)} AS wac_per_unit,
        {divide_half_up("current_awp_package_price", "billunitspkg", 18, 4)} AS awp_per_unit,
        coalesce(
            nullif(asp_override, 0), {divide_half_up("nullif(payment_limit, 0)", "1.06", 18, 4)}
        ) AS asp,
        {quarter_label("period_date")} AS quarter_label
    FROM (
        SELECT hcpcs_code[:100] AS hcpcs_code, labeler_name[:255] AS manufacturer,
            ndc2[:50] AS ndc2, drug_name[:500] AS drug_name,
            {number("billunitspkg")} AS billunitspkg,
            hcpcs_code_dosage[:100] AS hcpcs_code_dosage,
            {number("payment_limit")} AS payment_limit,
            {number("apc_payment_limit")} AS apc_payment_limit,
            {number("current_wac_package_price")} AS current_wac_package_price,
            {effective_date("current_wac_effect_date")} AS current_wac_effect_date,
            {number("current_awp_package_price")} AS current_awp_package_price,
            {effective_date("current_awp_effect_date")} AS current_awp_effect_date,
            j_code_desc[:500] AS j_code_desc, month_name[:20] AS month_name,
            year_name[:10] AS year_name, month_year[:20] AS month_year,
            {number("asp_override")} AS asp_override, {number("asp")} AS sent_asp,
            {parse_period("month_year")} AS period_date, updateddate
        FROM {feed} WHERE {IS_VALID}
    )"""


def first_month_sql(feed: str) -> str:
    return f"""
    FROM ({staged_sql(feed)}) WHERE period_date IS NOT NULL
    QUALIFY period_date = min(period_date) OVER (PARTITION BY hcpcs_code, quarter_label)"""


def _manufacturer_asp_sql(first_month_table: str) -> str:
    return f"""
    SELECT hcpcs_code, quarter_label, manufacturer,
        drug_name || ' (' || hcpcs_code || ')' AS hcpcs_drug,
        min(period_date) AS first_period, count(*) AS row_count, {mean("asp", 18, 2)} AS asp
    FROM {first_month_table} GROUP BY 1, 2, 3, 4"""


def history_sql(feed: str) -> str:
    return f"""
    WITH first_month AS ({first_month_sql(feed)}),
    medians AS (
        SELECT hcpcs_code, quarter_label,
            {median("wac_per_unit")} AS wac, {median("awp_per_unit")} AS awp
        FROM first_month GROUP BY 1, 2
    )
    SELECT hcpcs_code, quarter_label, manufacturer, hcpcs_drug, {format_price("asp")} AS asp,
        {format_price("wac")} AS median_wac, {format_price("awp")} AS median_awp
    FROM ({_manufacturer_asp_sql("first_month")}) JOIN medians USING (hcpcs_code, quarter_label)
    QUALIFY row_number() OVER (
        PARTITION BY hcpcs_code, quarter_label
        ORDER BY manufacturer DESC NULLS LAST, hcpcs_drug DESC NULLS LAST
    ) = 1"""


def priced_months_sql(feed: str, history: str) -> str:
    return f"""
    WITH dated AS (FROM ({staged_sql(feed)}) WHERE period_date IS NOT NULL),
    survivors AS (
        FROM dated
        QUALIFY row_number() OVER (
            PARTITION BY hcpcs_code, month_year ORDER BY {_DEDUP_ORDER}
        ) = 1
    ),
    medians AS (
        SELECT hcpcs_code, month_year, count(asp) AS asp_count, min(period_date) AS month_start,
            {median("wac_per_unit")} AS wac, {median("awp_per_unit")} AS awp
        FROM dated GROUP BY 1, 2
    ),
    priced AS (
        SELECT hcpcs_code, {quarter_start("quarter_label")} AS start, {number("asp")} AS price
        FROM {history}
    ),
    previous AS (
        SELECT hcpcs_code, month_year, arg_max(price, start) AS asp_prev_quarter
        FROM medians JOIN priced USING (hcpcs_code)
        WHERE asp_count > 0 AND price IS NOT NULL AND start < {truncate_to_quarter("month_start")}
        GROUP BY 1, 2
    )
    SELECT survivors.*, drug_name || ' (' || hcpcs_code || ')' AS hcpcs_drug,
        asp AS asp_current_quarter, asp_prev_quarter,
        {percent_change("asp", "asp_prev_quarter")} AS asp_quarterly_change_pct,
        {round_decimal("wac", 4)} AS median_wac, {round_decimal("awp", 4)} AS median_awp,
        {ratio("wac", "awp")} AS wac_by_awp_ratio,
        {ratio("asp", "wac")} AS asp_by_wac_ratio, {ratio("asp", "awp")} AS asp_by_awp_ratio
    FROM survivors
    JOIN medians USING (hcpcs_code, month_year)
    LEFT JOIN previous USING (hcpcs_code, month_year)"""


def snapshot_sql(feed: str, history: str, month_filter: str = "true") -> str:
    return f"""
    SELECT hcpcs_code, manufacturer, drug_name, hcpcs_drug, billunitspkg, hcpcs_code_dosage,
        payment_limit, current_wac_effect_date, current_awp_effect_date, j_code_desc, month_name,
        year_name, month_year, asp_override, asp_current_quarter, asp_prev_quarter,
        asp_quarterly_change_pct, median_wac, median_awp, asp_by_wac_ratio, asp_by_awp_ratio
    FROM ({priced_months_sql(feed, history)}) WHERE {month_filter}"""


def union_price_rows_sql(snapshot: str, history: str) -> str:
    return f"""
    SELECT 'snapshot' AS table_name, hcpcs_code, month_year AS period_label, manufacturer,
        hcpcs_drug, asp_current_quarter AS asp, asp_prev_quarter, median_wac, median_awp,
        updated_date
    FROM ({snapshot})
    UNION ALL
    SELECT 'history', hcpcs_code, quarter_label, manufacturer, hcpcs_drug, {number("asp")}, NULL,
        {number("median_wac")}, {number("median_awp")}, updated_date
    FROM ({history})"""


_STAGED_COLUMNS = """hcpcs_code, manufacturer, ndc2, drug_name, billunitspkg, hcpcs_code_dosage,
    payment_limit, current_wac_package_price, current_wac_effect_date, current_awp_package_price,
    current_awp_effect_date, j_code_desc, month_name, year_name, month_year, asp_override,
    wac_per_unit, awp_per_unit, asp, period_date, quarter_label"""

STAGE_FEED = f"SELECT {_STAGED_COLUMNS} FROM ({staged_sql(FEED)})"

DATED_STAGED_ROWS = f"FROM ({staged_sql(FEED)}) WHERE period_date IS NOT NULL"

DATED_ROWS = f"""
    SELECT * REPLACE (hcpcs_code[:100] AS hcpcs_code), hcpcs_code AS raw_code,
        {quarter_label("period_date")} AS quarter_label,
        coalesce(nullif({number("asp_override")}, 0), {number("asp")}) AS listed_asp,
        {number("current_wac_unit_price")} AS listed_wac,
        {number("current_awp_unit_price")} AS listed_awp
    FROM (SELECT *, {parse_period("month_year")} AS period_date FROM {FEED} WHERE {IS_VALID})
    WHERE period_date IS NOT NULL"""

SNAPSHOT_WITH_PERIODS = f"""
    SELECT *, {quarter_label("period_date")} AS quarter_label
    FROM (SELECT *, {parse_period("month_year")} AS period_date FROM stored_snapshot)"""

QUARTERLY_HISTORY = history_sql(FEED)

MONTHLY_SNAPSHOT = snapshot_sql(FEED, f"({QUARTERLY_HISTORY})")

FIRST_MONTH_ROWS = f"SELECT {_STAGED_COLUMNS} FROM ({first_month_sql(FEED)})"

MANUFACTURER_QUARTER_ASP = _manufacturer_asp_sql(f"({FIRST_MONTH_ROWS})")

_COUNTS_AND_MEDIANS = f"""count(wac_per_unit) AS wac_count, count(awp_per_unit) AS awp_count,
    {median("wac_per_unit")} AS median_wac, {median("awp_per_unit")} AS median_awp"""

QUARTERLY_MEDIANS = f"""
    SELECT hcpcs_code, quarter_label, min(period_date) AS first_period, {_COUNTS_AND_MEDIANS}
    FROM ({FIRST_MONTH_ROWS}) GROUP BY 1, 2"""

MONTHLY_MEDIANS = f"""
    SELECT hcpcs_code, month_year, count(*) AS row_count, {_COUNTS_AND_MEDIANS}
    FROM ({DATED_STAGED_ROWS}) GROUP BY 1, 2"""

PREVIOUS_QUARTER_ASP = f"""
    WITH quarters AS (
        SELECT hcpcs_code, quarter_label, {number("asp")} AS asp,
            {quarter_start("quarter_label")} AS start
        FROM stored_history
    ),
    matched AS (
        SELECT own.hcpcs_code, own.quarter_label, own.asp,
            arg_max(earlier.quarter_label, earlier.start) AS prev_quarter_label,
            arg_max(earlier.asp, earlier.start) AS prev_asp
        FROM quarters own
        LEFT JOIN quarters earlier ON earlier.hcpcs_code = own.hcpcs_code
            AND earlier.start < own.start AND earlier.asp IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT *, {percent_change("asp", "prev_asp")} AS change_pct FROM matched"""

SNAPSHOT_SURVIVORS = f"""
    WITH dated AS ({DATED_STAGED_ROWS}),
    contests AS (
        SELECT hcpcs_code, month_year, count(*) AS row_count, min(asp) AS min_asp,
            max(asp) AS max_asp,
            count(DISTINCT (manufacturer, drug_name, billunitspkg, hcpcs_code_dosage, payment_limit,
                current_wac_effect_date, current_awp_effect_date, j_code_desc, month_name,
                year_name, asp_override)) AS candidates
        FROM dated GROUP BY 1, 2
    )
    SELECT hcpcs_code, month_year, row_count, candidates, manufacturer, drug_name, asp,
        min_asp, max_asp
    FROM dated JOIN contests USING (hcpcs_code, month_year)
    WHERE candidates > 1
    QUALIFY row_number() OVER (
        PARTITION BY hcpcs_code, month_year ORDER BY {_DEDUP_ORDER}
    ) = 1"""

RETENTION_PREVIEW = f"""
    SELECT {quarter_label("max(latest)")} AS latest_quarter,
        count(*) FILTER (own = latest) AS rows_to_keep,
        count(*) FILTER (own < latest) AS rows_to_delete,
        count(DISTINCT own) FILTER (own < latest) AS quarters_to_delete,
        count(*) FILTER (own IS NULL) AS rows_without_period
    FROM (
        SELECT {truncate_to_quarter("period_date")} AS own, max(own) OVER () AS latest
        FROM ({SNAPSHOT_WITH_PERIODS})
    )"""

PACKAGE_PRICE_RANKS = f"""
    WITH dated AS ({DATED_STAGED_ROWS}),
    prices AS (
        SELECT *, 'wac' AS price_type, wac_per_unit AS unit_price FROM dated
        UNION ALL SELECT *, 'awp', awp_per_unit FROM dated
    )
    SELECT price_type, hcpcs_code, month_year,
        row_number() OVER (same_month ORDER BY unit_price, ndc2 NULLS FIRST) AS row_num,
        count(*) OVER same_month AS total_count, unit_price, ndc2,
        row_num IN ((total_count + 1) // 2, (total_count + 2) // 2) AS sets_median
    FROM prices WHERE unit_price IS NOT NULL
    WINDOW same_month AS (PARTITION BY price_type, hcpcs_code, month_year)"""

MEDIAN_PACKAGES = f"""
    WITH months AS ({MONTHLY_MEDIANS})
    SELECT * EXCLUDE (sets_median) FROM ({PACKAGE_PRICE_RANKS}) WHERE sets_median
    UNION ALL
    SELECT 'wac', hcpcs_code, month_year, NULL, 0, NULL, NULL FROM months WHERE wac_count = 0
    UNION ALL
    SELECT 'awp', hcpcs_code, month_year, NULL, 0, NULL, NULL FROM months WHERE awp_count = 0"""

PACKAGE_PRICE_OUTLIERS = f"""
    SELECT hcpcs_code, month_year, ndc2, manufacturer, wac_per_unit, median_wac,
        wac_count AS priced_rows
    FROM ({DATED_STAGED_ROWS}) JOIN ({MONTHLY_MEDIANS}) USING (hcpcs_code, month_year)
    WHERE wac_count >= 3 AND median_wac > 0 AND CAST(wac_per_unit AS DECIMAL(30,6))
        NOT BETWEEN CAST(median_wac AS DECIMAL(30,5)) * 0.1 AND median_wac * 10"""

_RANKED_ROWS = f"""
    SELECT *, row_number() OVER (PARTITION BY hcpcs_code ORDER BY {_RECENCY_ORDER}) AS period_rank
    FROM ({DATED_ROWS})"""

RECENCY_RANKS = f"""
    SELECT hcpcs_code, period_rank, period_date, month_year, ndc2, listed_asp AS asp
    FROM ({_RANKED_ROWS})"""

_ASP_CHANGE = divide_half_up(
    "CAST(listed_asp AS DECIMAL(30,4)) - previous_asp", "previous_asp", 22, 8
)

CONSOLIDATED_ROWS = f"""
    WITH ranked AS ({_RANKED_ROWS})
    SELECT hcpcs_code, drug_name[:18000] AS brand_name,
        hcpcs_code || ' - ' || drug_name[:18000] AS concat, labeler_name[:255] AS manufacturer,
        short_description[:300] AS short_description, j_code_desc[:450] AS j_code_desc,
        previous_asp AS asp_per_unit_previous_quarter, listed_asp AS asp_per_unit_current_quarter,
        {number("payment_limit")} AS medicare_payment_limit,
        {_ASP_CHANGE} AS asp_quarterly_change_pct,
        listed_wac AS median_wac_per_hcpcs_unit, listed_awp AS median_awp_per_hcpcs_unit,
        greatest(
            coalesce({effective_date("current_wac_effect_date")}, DATE '1900-01-01'),
            coalesce({effective_date("current_awp_effect_date")}, DATE '1900-01-01')
        ) AS wac_awp_last_change,
        {ratio("listed_asp", "listed_wac")} AS asp_wac_ratio,
        {ratio("listed_asp", "listed_awp")} AS asp_awp_ratio,
        month_year, month_name[:20] AS month_name, year_name[:10] AS year_name, period_date,
        product[:255] AS product, route_of_administration[:100] AS route_of_administration,
        brand_generic[:50] AS brand_generic, product_category[:100] AS product_category,
        hcpcs_deactivation[:10] AS hcpcs_deactivation
    FROM ranked
    LEFT JOIN (SELECT hcpcs_code, listed_asp AS previous_asp FROM ranked WHERE period_rank = 2)
        USING (hcpcs_code)
    WHERE period_rank = 1"""

PRICE_POINTS = f"""
    WITH dated AS ({DATED_ROWS})
    SELECT price_type, hcpcs_code, {round_decimal("listed", 2)} AS price, quarter_label, period_date
    FROM (
        SELECT *, 'asp' AS price_type, listed_asp AS listed FROM dated
        UNION ALL SELECT *, 'wac', listed_wac FROM dated
        UNION ALL SELECT *, 'awp', listed_awp FROM dated
    )
    WHERE listed IS NOT NULL"""

PERIOD_SPINE = (
    f"SELECT DISTINCT hcpcs_code, period_date, quarter_label FROM ({PRICE_POINTS})"
)

UNIFIED_ROWS = f"""
    WITH means AS (
        SELECT price_type, hcpcs_code, quarter_label, period_date, {mean("price", 18, 2)} AS price
        FROM ({PRICE_POINTS}) GROUP BY 1, 2, 3, 4
    ),
    aligned AS (
        SELECT hcpcs_code, quarter_label, period_date,
            max(price) FILTER (price_type = 'asp') AS asp,
            max(price) FILTER (price_type = 'wac') AS wac,
            max(price) FILTER (price_type = 'awp') AS awp
        FROM means GROUP BY 1, 2, 3
    )
    SELECT *, {ratio("asp", "wac")} AS asp_wac_ratio, {ratio("asp", "awp")} AS asp_awp_ratio,
        CAST(asp IS NOT NULL AS TINYINT) AS has_asp, CAST(wac IS NOT NULL AS TINYINT) AS has_wac,
        CAST(awp IS NOT NULL AS TINYINT) AS has_awp
    FROM aligned"""

ALIGNED_SERIES = UNIFIED_ROWS

ROWS_WITH_OUTCOME = f"""
    SELECT *, CASE
        WHEN hcpcs_code IS NULL THEN 'no_code'
        WHEN month_year IS NULL THEN 'no_label'
        WHEN month_year = 'month_year' THEN 'header'
        WHEN NOT contains(month_year, '.') THEN 'no_dot'
        WHEN strlen(month_year) < 8 THEN 'too_short'
        WHEN {parse_period("month_year")} IS NULL THEN 'no_period'
        ELSE 'accepted' END AS outcome
    FROM {FEED}"""
