"""DuckDB reference queries that define the expected results of the exact analyses."""

from __future__ import annotations

from vialmark.functions.expected_sql import (
    number,
    percent_change,
    parse_period,
    truncate_to_quarter,
    quarter_start,
)
from vialmark.plans.expected_sql import (
    DATED_ROWS,
    DATED_STAGED_ROWS,
    QUARTERLY_HISTORY,
    history_sql,
)

NEW_AND_DROPPED_CODES = f"""
    WITH present AS (SELECT DISTINCT hcpcs_code, period_date FROM ({DATED_ROWS})),
    expected AS (
        SELECT hcpcs_code, CAST(period_date + INTERVAL 1 MONTH AS DATE) AS period_date FROM present
    )
    SELECT hcpcs_code, period_date,
        if(period_date = min(period_date) OVER (PARTITION BY hcpcs_code), 'new', 'returned')
            AS change_type
    FROM (FROM present EXCEPT FROM expected)
    UNION ALL
    SELECT hcpcs_code, period_date, 'dropped' FROM (FROM expected EXCEPT FROM present)
    WHERE period_date <= (SELECT max(period_date) FROM present)"""

PACKAGE_PRICE_CHANGES = f"""
    WITH prices AS (
        SELECT hcpcs_code, ndc2, period_date, current_wac_package_price AS price
        FROM ({DATED_STAGED_ROWS}) WHERE ndc2 <> '' AND price > 0
        QUALIFY row_number() OVER (
            PARTITION BY hcpcs_code, ndc2, period_date
            ORDER BY updateddate DESC NULLS LAST, price DESC
        ) = 1
    )
    SELECT own.*, earlier.period_date AS prev_period_date, earlier.price AS prev_price,
        {percent_change("own.price", "earlier.price")} AS change_pct
    FROM prices own
    ASOF JOIN prices earlier ON own.hcpcs_code = earlier.hcpcs_code AND own.ndc2 = earlier.ndc2
        AND own.period_date > earlier.period_date
    WHERE own.price <> earlier.price"""

_IS_LATE = f"coalesce({truncate_to_quarter('updateddate')} > {parse_period('month_year')}, false)"

LATE_CORRECTION_IMPACT = f"""
    WITH late AS (
        SELECT hcpcs_code, quarter_label, count(*) FILTER ({_IS_LATE}) AS late_rows
        FROM ({DATED_ROWS}) GROUP BY 1, 2
    )
    SELECT hcpcs_code, quarter_label, if(on_time.asp IS NULL, 'added', 'restated') AS change_type,
        late_rows, on_time.asp AS asp_before, whole.asp AS asp_after,
        on_time.median_wac AS median_wac_before, whole.median_wac AS median_wac_after,
        on_time.median_awp AS median_awp_before, whole.median_awp AS median_awp_after
    FROM ({QUARTERLY_HISTORY}) whole
    JOIN late USING (hcpcs_code, quarter_label)
    LEFT JOIN ({history_sql(f"(FROM drug_price_feed WHERE NOT {_IS_LATE})")}) on_time
        USING (hcpcs_code, quarter_label)
    WHERE on_time.asp IS DISTINCT FROM whole.asp OR on_time.median_wac <> whole.median_wac
        OR on_time.median_awp <> whole.median_awp"""

CLASS_PRICE_INDEX = f"""
    WITH priced AS (
        SELECT hcpcs_code, quarter_label, {quarter_start("quarter_label")} AS start,
            CAST({number("asp")} AS DOUBLE) AS price
        FROM stored_history WHERE price > 0
    )
    SELECT general_drug_class, own.quarter_label, count(*) AS matched_codes,
        geomean(own.price / earlier.price) AS quarter_factor,
        100 * product(quarter_factor) OVER (PARTITION BY general_drug_class ORDER BY own.start)
            AS price_index
    FROM priced own
    JOIN priced earlier
        ON earlier.hcpcs_code = own.hcpcs_code AND earlier.start + INTERVAL 3 MONTH = own.start
    LEFT JOIN drug_classes ON drug_classes.hcpcs_code = own.hcpcs_code
    GROUP BY general_drug_class, own.quarter_label, own.start"""

_CODES_AND_LINKS_CTES = f"""
    listings AS (FROM ({DATED_STAGED_ROWS}) WHERE hcpcs_code <> ''),
    codes AS (
        SELECT hcpcs_code, min(period_date) AS opens, max(period_date) AS closes
        FROM listings GROUP BY 1
    ),
    packages AS (SELECT DISTINCT hcpcs_code, ndc2 FROM listings WHERE ndc2 <> ''),
    links AS (
        SELECT DISTINCT one.hcpcs_code AS source, other.hcpcs_code AS target
        FROM packages one JOIN packages other USING (ndc2)
    )"""

CODE_FAMILIES = f"""
    WITH RECURSIVE {_CODES_AND_LINKS_CTES},
    reached (hcpcs_code, origin) AS (
        SELECT hcpcs_code, hcpcs_code FROM codes
        UNION
        SELECT target, origin FROM reached JOIN links ON source = hcpcs_code WHERE origin < target
    )
    SELECT hcpcs_code, min(origin) AS family_code,
        count(*) OVER (PARTITION BY family_code) AS family_size
    FROM reached GROUP BY 1"""

CODE_SUCCESSION = f"""
    WITH RECURSIVE {_CODES_AND_LINKS_CTES},
    successors AS (
        SELECT source, first(target ORDER BY heir.opens, target) AS successor_code
        FROM links
        JOIN codes retired ON retired.hcpcs_code = source
        JOIN codes heir ON heir.hcpcs_code = target
        WHERE heir.opens > retired.closes GROUP BY 1
    ),
    walks (hcpcs_code, reached, steps) AS (
        SELECT hcpcs_code, hcpcs_code, CAST(0 AS BIGINT) FROM codes
        UNION ALL
        SELECT hcpcs_code, successor_code, steps + 1 FROM walks JOIN successors ON source = reached
    )
    SELECT hcpcs_code, successor_code, arg_max(reached, steps) AS final_code, max(steps) AS hops
    FROM walks LEFT JOIN successors ON source = hcpcs_code GROUP BY 1, 2"""
