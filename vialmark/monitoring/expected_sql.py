"""DuckDB reference queries for the log reports with their default parameters."""

from __future__ import annotations

from vialmark.functions.expected_sql import seconds_between

_ENTRY_COLUMNS = "id, refresh_type, status, message, started_at, completed_at"

RECENT_LOG_ENTRIES = f"""
    SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, id DESC) AS row_no, {_ENTRY_COLUMNS}
    FROM refresh_log QUALIFY row_no <= 20"""

QUARTERS_DONE = r"""
    WITH reports AS (
        SELECT id, completed_at, unnest(regexp_extract(
            coalesce(message, ''),
            '\(Q([1-4])-([0-9]{4})\) - Pricing: ([0-9]{1,18}), Historical: ([0-9]{1,18})$',
            ['n', 'yyyy', 'pricing', 'historical']
        ))
        FROM refresh_log WHERE status = 'COMPLETED_QUARTER'
    )
    SELECT nullif('Q' || n || yyyy, 'Q') AS quarter_label, count(*) OVER same_quarter AS times_done,
        TRY_CAST(pricing AS BIGINT) AS last_pricing_rows,
        TRY_CAST(historical AS BIGINT) AS last_historical_rows
    FROM reports
    WINDOW same_quarter AS (PARTITION BY n, yyyy)
    QUALIFY row_number() OVER (same_quarter ORDER BY completed_at DESC NULLS LAST, id DESC) = 1"""

REFRESH_FAILURES = (
    f"SELECT {_ENTRY_COLUMNS} FROM refresh_log WHERE status IN ('ERROR', 'FAILED')"
)

LAST_SUCCESS = f"""
    SELECT {_ENTRY_COLUMNS} FROM refresh_log WHERE status = 'COMPLETED'
    ORDER BY completed_at DESC NULLS LAST, id DESC LIMIT 1"""

RUNS_ON_DAY = f"""
    SELECT id, refresh_type, status, started_at, completed_at,
        {seconds_between("started_at", "completed_at")} AS duration_seconds,
        rows_consolidated, rows_asp, rows_wac, rows_awp
    FROM refresh_log WHERE CAST(started_at AS DATE) = DATE '2024-12-31'"""

OPEN_RUNS = """
    SELECT id, refresh_type, status, message, started_at
    FROM refresh_log WHERE status = 'STARTED' AND completed_at IS NULL"""

REFRESH_RUN_OUTCOMES = f"""
    SELECT started_at, count(*) FILTER (status = 'COMPLETED_QUARTER') AS quarters_done,
        count(*) FILTER (status = 'ERROR') AS errors,
        CASE WHEN count(*) FILTER (status = 'COMPLETED') = 0 THEN 'unfinished'
            WHEN errors > 0 THEN 'completed_with_errors' ELSE 'completed' END AS outcome,
        max(completed_at) AS last_activity,
        {seconds_between("started_at", "max(completed_at)")} AS duration_seconds
    FROM refresh_log
    WHERE refresh_type = 'manual' AND started_at IS NOT NULL
        AND status IN ('STARTED', 'COMPLETED_QUARTER', 'ERROR', 'COMPLETED')
    GROUP BY 1 HAVING count(*) FILTER (status = 'STARTED') > 0"""
