"""DuckDB SQL for the expected output of each job's trial run with default parameters."""

from __future__ import annotations

from vialmark import schemas
from vialmark.functions.expected_sql import (
    parse_period,
    truncate_to_quarter,
    quarter_start,
)
from vialmark.plans.expected_sql import (
    CONSOLIDATED_ROWS,
    DATED_ROWS,
    FEED,
    PRICE_POINTS,
    QUARTERLY_HISTORY,
    ROWS_WITH_OUTCOME,
    UNIFIED_ROWS,
    feed_before_sql,
    history_sql,
    priced_months_sql,
    union_price_rows_sql,
    snapshot_sql,
)
from vialmark.reports.expected_sql import (
    COMPLETE_PRICE_RECORDS,
    DRUG_HISTORY,
    PRICE_TRENDS_LAST_YEAR,
    PRICING_TABLE,
    QUARTERLY_TREND,
    RATIOS_BY_BRAND,
    TOP_ASP_CHANGES,
)

_RUN_TIME = "TIMESTAMP '2025-01-01 02:00:00'"
_QUARTER_KEY = "hcpcs_code, quarter_label"
_MONTH_KEY = "hcpcs_code, month_year"


def _merged(stored: str, incoming: str, key: str, run_time: str = _RUN_TIME) -> str:
    return f"""
    WITH incoming AS ({incoming})
    SELECT *, {run_time} AS updated_date FROM incoming
    UNION ALL SELECT * FROM {stored} ANTI JOIN incoming USING ({key})"""


def _upsert_changed_sql(
    stored: str, incoming: str, key: str, run_time: str = _RUN_TIME
) -> str:
    changed = f"FROM ({incoming}) EXCEPT SELECT * EXCLUDE (updated_date) FROM {stored}"
    return _merged(stored, changed, key, run_time)


def _retain_latest_quarter_sql(snapshot: str) -> str:
    return f"""
    SELECT * EXCLUDE (period_date)
    FROM (SELECT *, {parse_period("month_year")} AS period_date FROM ({snapshot}))
    QUALIFY period_date IS NULL OR period_date >= {truncate_to_quarter("max(period_date) OVER ()")}"""


def _nightly_snapshot_sql(feed: str, run_time: str = _RUN_TIME) -> str:
    history = _merged("stored_history", history_sql(feed), _QUARTER_KEY, run_time)
    incoming = snapshot_sql(feed, f"({history})", "month(period_date) IN (1, 4, 7, 10)")
    return _retain_latest_quarter_sql(
        _merged("stored_snapshot", incoming, _MONTH_KEY, run_time)
    )


REFRESH_HISTORY = _merged("stored_history", QUARTERLY_HISTORY, _QUARTER_KEY)

NIGHTLY_REFRESH = _nightly_snapshot_sql(FEED)

_NOVEMBER_SNAPSHOT = snapshot_sql(
    FEED, "stored_history", "period_date = DATE '2024-11-01'"
)
_FOURTH_QUARTER_HISTORY = f"FROM ({QUARTERLY_HISTORY}) WHERE quarter_label = 'Q42024'"

PROCESS_SINGLE_QUARTER = union_price_rows_sql(
    _retain_latest_quarter_sql(
        _merged("stored_snapshot", _NOVEMBER_SNAPSHOT, _MONTH_KEY)
    ),
    _merged("stored_history", _FOURTH_QUARTER_HISTORY, _QUARTER_KEY),
)

REBUILD_SNAPSHOT = f"""
    SELECT *, {_RUN_TIME} AS updated_date
    FROM ({_retain_latest_quarter_sql(snapshot_sql(FEED, f"({REFRESH_HISTORY})"))})"""

REFRESH_AUDIT_TRAIL = f"""
    WITH quarters AS (
        SELECT {truncate_to_quarter("period_date")} AS start, row_number() OVER (ORDER BY start) AS n,
            n || ' of ' || count(*) OVER () AS progress,
            '(Q' || quarter(start) || '-' || year(start) || ')' AS tag,
            count(DISTINCT (hcpcs_code, month_year)) FILTER (month(period_date) % 3 = 1) AS pricing,
            count(DISTINCT hcpcs_code) AS historical,
            min(period_date) AS first_period, max(period_date) AS last_period
        FROM ({DATED_ROWS}) GROUP BY 1
    ),
    entries (entry_no, status, quarter_start, pricing_rows, historical_rows, words) AS (
        SELECT 1, 'STARTED', NULL, NULL, NULL,
            concat('Refresh begun: ', count(*), ' quarters',
                ', from ' || min(first_period) || ' to ' || max(last_period))
        FROM quarters
        UNION ALL
        SELECT 2 * n, 'IN_PROGRESS', start, NULL, NULL,
            'Working on quarter ' || progress || ' ' || tag
        FROM quarters
        UNION ALL
        SELECT 2 * n + 1, 'COMPLETED_QUARTER', start, pricing, historical,
            'Quarter ' || progress || ' done ' || tag
        FROM quarters
        UNION ALL
        SELECT 2 * count(*) + 2, 'COMPLETED', NULL, CAST(coalesce(sum(pricing), 0) AS BIGINT),
            CAST(coalesce(sum(historical), 0) AS BIGINT), 'All ' || count(*) || ' quarters done'
        FROM quarters
    )
    SELECT entry_no, id, 'manual' AS refresh_type, status, quarter_start,
        (SELECT count(*) FROM quarters) AS total_quarters, pricing_rows, historical_rows,
        concat(if(entry_no > 1, 'Run ' || id - entry_no + 1 || ': ', ''), words,
            ' - Pricing: ' || pricing_rows || ', Historical: ' || historical_rows) AS message
    FROM (SELECT *, entry_no + (SELECT coalesce(max(id), 0) FROM refresh_log) AS id FROM entries)"""

VERIFY_REFRESH = f"""
    WITH snapshot AS ({NIGHTLY_REFRESH}), history AS ({REFRESH_HISTORY}),
    checks (check_name, observed, expected) AS (
        SELECT 'snapshot_rows', count(*), NULL FROM snapshot
        UNION ALL SELECT 'history_rows', count(*), NULL FROM history
        UNION ALL SELECT 'history_quarters', count(DISTINCT quarter_label), NULL FROM history
        UNION ALL
        SELECT 'snapshot_quarters', count(DISTINCT {truncate_to_quarter(parse_period("month_year"))}), 1
        FROM snapshot
        UNION ALL
        SELECT 'snapshot_duplicates', count(*) - count(DISTINCT ({_MONTH_KEY})), 0 FROM snapshot
        UNION ALL
        SELECT 'history_duplicates', count(*) - count(DISTINCT ({_QUARTER_KEY})), 0 FROM history
        UNION ALL
        SELECT 'feed_keys_missing', count(DISTINCT ({_QUARTER_KEY})), 0
        FROM ({DATED_ROWS}) ANTI JOIN history USING ({_QUARTER_KEY})
        UNION ALL
        SELECT 'snapshot_only_codes', count(DISTINCT hcpcs_code), 0
        FROM snapshot ANTI JOIN history USING (hcpcs_code)
    )
    SELECT check_name, observed, coalesce(observed = expected, observed > 0) AS passed
    FROM checks"""


def _december_prices_sql(feed: str) -> str:
    return f"""
    SELECT hcpcs_code, manufacturer, drug_name, billunitspkg, hcpcs_code_dosage, payment_limit,
        apc_payment_limit, current_wac_package_price, current_wac_effect_date,
        current_awp_package_price, current_awp_effect_date, j_code_desc, month_name, year_name,
        month_year, asp_override, asp_current_quarter, asp_prev_quarter, asp_quarterly_change_pct,
        median_wac, median_awp, wac_by_awp_ratio, asp_by_wac_ratio, asp_by_awp_ratio
    FROM ({priced_months_sql(feed, f"({history_sql(feed)})")})
    WHERE period_date = DATE '2024-12-01'"""


_DECEMBER_AT_FIRST_RUN = f"""(
    SELECT *, TIMESTAMP '2024-12-20 02:00:00' AS updated_date
    FROM ({_december_prices_sql(feed_before_sql("2024-12-20"))})
)"""

CURRENT_MONTH_REFRESH = _upsert_changed_sql(
    _DECEMBER_AT_FIRST_RUN,
    _december_prices_sql(FEED),
    _MONTH_KEY,
    "TIMESTAMP '2024-12-31 23:00:00'",
)

_MID_YEAR_HISTORY = history_sql(feed_before_sql("2024-07-01"))
_AFTER_MID_YEAR_RUN = _upsert_changed_sql(
    "stored_history", _MID_YEAR_HISTORY, _QUARTER_KEY, "TIMESTAMP '2024-07-01 02:00:00'"
)

UPSERT_CHANGED_ONLY = _upsert_changed_sql(
    f"({_AFTER_MID_YEAR_RUN})", QUARTERLY_HISTORY, _QUARTER_KEY
)


def _merge_counts_sql(run_no: int, stored: str, incoming: str) -> str:
    values = "[manufacturer, hcpcs_drug, asp, median_wac, median_awp]"
    return f"""
    SELECT {run_no} AS run_no, coalesce(quarter_label, 'ALL') AS quarter_label,
        count(*) FILTER (old_values IS NULL) AS inserted,
        count(old_values) FILTER (old_values IS DISTINCT FROM new_values) AS changed,
        count(*) FILTER (old_values IS NOT DISTINCT FROM new_values) AS unchanged
    FROM (SELECT {_QUARTER_KEY}, {values} AS new_values FROM ({incoming}))
    LEFT JOIN (SELECT {_QUARTER_KEY}, {values} AS old_values FROM {stored}) USING ({_QUARTER_KEY})
    GROUP BY ROLLUP (quarter_label)"""


MERGE_COUNTS = f"""
    {_merge_counts_sql(1, "stored_history", _MID_YEAR_HISTORY)}
    UNION ALL {_merge_counts_sql(2, f"({_AFTER_MID_YEAR_RUN})", QUARTERLY_HISTORY)}"""


def _parse_csv_fields_sql(lines_table: str) -> str:
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""
    SELECT line_id, file_name, [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '({field_pattern}),', 1)
    ] AS fields
    FROM (SELECT *, regexp_replace(line_text, '\\r$', '') AS record FROM {lines_table})
    WHERE line_no <> 1 AND regexp_full_match(record, '{field_pattern}(,{field_pattern})*')"""


_TEXT_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(schemas.FEED.names[:-1], 1)
)

INGEST_FEED_FILES = f"""
    SELECT line_id, file_name, {_TEXT_FIELDS},
        if(regexp_full_match(fields[27], '[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}'),
            TRY_CAST(fields[27] AS DATE), NULL) AS updateddate
    FROM ({_parse_csv_fields_sql("feed_file_lines")}) WHERE len(fields) = 27"""

QUARANTINED_FEED_LINES = f"""
    SELECT lines.*,
        CASE WHEN line_text IN ('', chr(13)) THEN 'empty' WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) < 27 THEN 'too_few_fields'
            WHEN len(fields) > 27 THEN 'too_many_fields' END AS reason
    FROM feed_file_lines lines LEFT JOIN ({_parse_csv_fields_sql("feed_file_lines")}) USING (line_id)
    WHERE line_no <> 1 AND reason IS NOT NULL"""

QUARTER_ROLLOVER = f"""
    WITH combined_feed AS (
        FROM {FEED} UNION ALL SELECT * EXCLUDE (line_id, file_name) FROM ({INGEST_FEED_FILES})
    )
    {_nightly_snapshot_sql("combined_feed", "TIMESTAMP '2025-04-01 02:00:00'")}"""

LOAD_DRUG_CLASSES = f"""
    SELECT fields[1][:100] AS hcpcs_code, fields[2][:255] AS general_drug_class,
        fields[3][:255] AS specialized_drug_class
    FROM ({_parse_csv_fields_sql("drug_class_lines")}) WHERE hcpcs_code IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY hcpcs_code)"""

VALIDATE_FEED_ROWS = f"""
    SELECT hcpcs_code, ndc2, month_year, updateddate, outcome AS reason
    FROM ({ROWS_WITH_OUTCOME}) WHERE outcome <> 'accepted'"""

CONSOLIDATED_DRUGS = (
    f"SELECT *, {_RUN_TIME} AS data_refresh_timestamp FROM ({CONSOLIDATED_ROWS})"
)

PRICE_SERIES = PRICE_POINTS

UNIFIED_HISTORY = UNIFIED_ROWS

REBUILD_REPORT_TABLES = f"WITH points AS ({PRICE_POINTS}) " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
        count(DISTINCT hcpcs_code) AS unique_codes, max(period_date) AS latest_period
    FROM ({query})"""
    for name, query in (
        ("consolidated", CONSOLIDATED_ROWS),
        ("asp_series", "FROM points WHERE price_type = 'asp'"),
        ("wac_series", "FROM points WHERE price_type = 'wac'"),
        ("awp_series", "FROM points WHERE price_type = 'awp'"),
        ("unified", UNIFIED_ROWS),
    )
)

UNIFIED_HISTORY_CHECKS = f"""
    SELECT * FROM (
        SELECT count(*) FILTER (price_type = 'asp') AS asp_count,
            count(*) FILTER (price_type = 'wac') AS wac_count,
            count(*) FILTER (price_type = 'awp') AS awp_count
        FROM ({PRICE_POINTS})
    )
    POSITIONAL JOIN (
        SELECT count(*) AS combined_count,
            count(*) FILTER (has_asp = 0 AND has_wac = 0 AND has_awp = 0) AS empty_rows,
            count(asp) FILTER (wac <> 0 AND asp_wac_ratio IS NULL) AS missing_ratios
        FROM ({UNIFIED_ROWS})
    )"""

REFRESH_CHANGED_CODES = f"""
    SELECT drugs.*,
        if(last_arrival >= DATE '2024-12-31', {_RUN_TIME}, TIMESTAMP '2024-12-31 02:00:00')
            AS data_refresh_timestamp
    FROM ({CONSOLIDATED_ROWS}) drugs
    JOIN (
        SELECT hcpcs_code[:100] AS hcpcs_code, max(updateddate) AS last_arrival
        FROM {FEED} GROUP BY 1
    ) USING (hcpcs_code)"""

PUBLISH_REPORT_TABLES = f"""
    SELECT hcpcs_code, brand_name, asp_per_unit_current_quarter, general_drug_class,
        specialized_drug_class, count(*) FILTER (price_type = 'asp') AS asp_points,
        count(*) FILTER (price_type = 'wac') AS wac_points,
        count(*) FILTER (price_type = 'awp') AS awp_points
    FROM ({CONSOLIDATED_ROWS})
    LEFT JOIN drug_classes USING (hcpcs_code)
    LEFT JOIN ({PRICE_POINTS}) USING (hcpcs_code)
    GROUP BY 1, 2, 3, 4, 5"""

_CHART_POINTS = " UNION ALL ".join(
    f"""
    SELECT {chart} AS chart, {label} AS label, CAST({month} AS DATE) AS period_date,
        '{metric}' AS metric, CAST({value} AS DECIMAL(22,8)) AS metric_value
    FROM {source}"""
    for source, chart, label, month, metric, value in (
        (
            "drugs",
            "'table'",
            "hcpcs_code",
            "NULL",
            "asp",
            "asp_per_unit_current_quarter",
        ),
        (
            "drugs",
            "'table'",
            "hcpcs_code",
            "NULL",
            "previous_asp",
            "asp_per_unit_previous_quarter",
        ),
        (
            "drugs",
            "'table'",
            "hcpcs_code",
            "NULL",
            "change",
            "asp_quarterly_change_pct",
        ),
        ("changes", "'change'", "brand_name", "NULL", "change", "avg_change"),
        ("ratios", "'ratios'", "brand_name", "NULL", "asp_wac", "avg_asp_wac"),
        ("ratios", "'ratios'", "brand_name", "NULL", "asp_awp", "avg_asp_awp"),
        (
            "trends",
            "price_type || '_trend'",
            "hcpcs_code",
            "period_date",
            "price",
            "avg_price",
        ),
    )
)

DASHBOARD_EXTRACTS = f"""
    WITH drugs AS ({PRICING_TABLE}), changes AS ({TOP_ASP_CHANGES}), ratios AS ({RATIOS_BY_BRAND}),
        trends AS ({PRICE_TRENDS_LAST_YEAR})
    {_CHART_POINTS}"""

_MONTHLY_METRICS = ("asp", "wac", "awp", "asp_wac_ratio", "asp_awp_ratio")
_LOOKUP_POINTS = " UNION ALL ".join(
    f"SELECT '{report}', {label}, '{metric}', CAST({metric} AS DECIMAL(24,8)) FROM {report}"
    for report, label, metrics in (
        ("drug_history", "hcpcs_code, period_date", _MONTHLY_METRICS),
        ("complete_price_records", "hcpcs_code, period_date", _MONTHLY_METRICS),
        ("quarterly_trend", "quarter_label, NULL", ("avg_asp", "avg_wac")),
    )
    for metric in metrics
)

SERVE_STORED_REPORTS = f"""
    WITH drug_history AS ({DRUG_HISTORY}), complete_price_records AS ({COMPLETE_PRICE_RECORDS}),
        quarterly_trend AS ({QUARTERLY_TREND})
    SELECT chart AS report, label, period_date, metric,
        CAST(metric_value AS DECIMAL(24,8)) AS metric_value
    FROM ({DASHBOARD_EXTRACTS})
    UNION ALL {_LOOKUP_POINTS}"""

_SECOND_RUN_TIME = "TIMESTAMP '2025-01-02 02:00:00'"

PUBLISH_PRICING_TABLES = f"""
    WITH one_run AS (SELECT status FROM ({REFRESH_AUDIT_TRAIL}))
    SELECT 'snapshot' AS table_name, month_year AS label, count(*) AS row_count,
        count(DISTINCT hcpcs_code) AS unique_codes, max(updated_date) AS last_updated
    FROM ({_nightly_snapshot_sql(FEED, _SECOND_RUN_TIME)}) GROUP BY 2
    UNION ALL
    SELECT 'history', quarter_label, count(*), count(DISTINCT hcpcs_code), max(updated_date)
    FROM ({_merged("stored_history", QUARTERLY_HISTORY, _QUARTER_KEY, _SECOND_RUN_TIME)}) GROUP BY 2
    UNION ALL
    SELECT 'unified', quarter_label, count(*), count(DISTINCT hcpcs_code), NULL
    FROM ({UNIFIED_ROWS}) GROUP BY 2
    UNION ALL
    SELECT 'log', status, count(*), NULL, NULL
    FROM (SELECT status FROM refresh_log UNION ALL FROM one_run UNION ALL FROM one_run)
    GROUP BY 2"""

RETAIN_LATEST_QUARTER = _retain_latest_quarter_sql("FROM stored_snapshot")

CLUSTERED_HISTORY_WRITE = f"""
    SELECT *, {quarter_start("quarter_label")} AS quarter_start FROM stored_history"""

MIGRATE_REFRESH_LOG = """
    SELECT id, refresh_type, status, message, started_at, completed_at FROM refresh_log"""

CLOSE_RUN = f"""
    WITH run AS (
        FROM refresh_log WHERE status = 'STARTED' AND completed_at IS NULL ORDER BY id DESC LIMIT 1
    )
    SELECT * FROM refresh_log ANTI JOIN run USING (id)
    UNION ALL
    SELECT id, refresh_type, 'COMPLETED', 'Report tables rebuilt', started_at, {_RUN_TIME},
        1000, 300000, 280000, 290000
    FROM run"""
