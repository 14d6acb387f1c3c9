"""DuckDB SQL equivalents of the queries in `scans`."""

from clickyield.plans.common_sql import (
    CSV_CELLS_CTE,
    CSV_RECORDS_CTE,
    HIT_COLUMNS,
    INBOX_CTE,
    SESSION_COLUMNS,
    cast_or_null,
)

CSV_SESSIONS_SCAN = f"WITH {CSV_RECORDS_CTE} SELECT * FROM csv_sessions"

CSV_HITS_SCAN_COLUMNS = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_name, session_id, hit_date, hit_time, event_action, hit_page_path FROM csv_hits
"""

CSV_COLUMN_TYPES = f"""
WITH {CSV_CELLS_CTE}
SELECT kind, column_name,
    count(DISTINCT file_name) AS file_count,
    count(record_no) - count(cell) AS null_values,
    count({cast_or_null("cell", "bigint")}) AS whole_values,
    count({cast_or_null("cell", "double")}) - whole_values AS decimal_values,
    count(cell) - whole_values - decimal_values AS text_values,
    CASE
        WHEN text_values > 0 OR count(cell) = 0 THEN 'string'
        WHEN decimal_values > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM csv_headers LEFT JOIN csv_cells USING (file_name, kind, column_name)
GROUP BY kind, column_name
"""

CSV_VALUE_VALIDATION = f"""
WITH {CSV_RECORDS_CTE}
SELECT file_name, record_no, column_name, cell AS raw_value,
    CASE
        WHEN field IN ('sessions.visit_date', 'hits.hit_date')
            AND {cast_or_null("cell", "date")} IS NULL THEN 'bad_date'
        WHEN field IN ('sessions.visit_number', 'hits.hit_number')
            AND {cast_or_null("cell", "bigint")} IS NULL THEN 'bad_integer'
        WHEN field IN ('hits.hit_time', 'hits.event_value')
            AND {cast_or_null("cell", "double")} IS NULL THEN 'bad_number'
    END AS problem
FROM (SELECT *, kind || '.' || column_name AS field FROM csv_cells WHERE cell IS NOT NULL)
WHERE problem IS NOT NULL
UNION ALL
SELECT file_name, record_no, 'session_id', NULL, 'missing_session_id'
FROM csv_sessions
WHERE session_id IS NULL
"""

ENVELOPE_SESSIONS_SCAN = f"""
WITH {INBOX_CTE} SELECT file_name, record_no, {SESSION_COLUMNS}, created_at FROM inbox_sessions
"""

ENVELOPE_HITS_SCAN = f"""
WITH {INBOX_CTE} SELECT file_name, record_no, {HIT_COLUMNS}, created_at FROM inbox_hits
"""

INBOX_QUARANTINE = f"""
WITH {INBOX_CTE} SELECT file_name, reason FROM checked_files WHERE reason IS NOT NULL
"""
