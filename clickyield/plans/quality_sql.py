"""DuckDB SQL equivalents of the queries in `quality`."""

from clickyield.plans.common_sql import SESSION_COLUMNS, VISITS_CTE

DUPLICATE_SESSION_COUNT = """
SELECT
    count(*) AS total_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (copy_no = 2) AS repeated_ids,
    count(*) FILTER (session_id IS NULL) AS null_id_rows
FROM (SELECT session_id, row_number() OVER (PARTITION BY session_id) AS copy_no FROM web_sessions)
"""

DEDUP_KEEP_FIRST = """
SELECT * FROM web_sessions
WHERE line_no IN (SELECT min(line_no) FROM web_sessions GROUP BY session_id)
"""

SESSION_NULL_PROFILE = f"""
WITH {VISITS_CTE},
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {SESSION_COLUMNS} FROM visits))
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
shares AS (
    SELECT *,
        10000 * null_count // nullif(total, 0) AS hundredths,
        2 * (10000 * null_count - hundredths * total) AS twice_rest
    FROM (SELECT *, (SELECT count(*) FROM visits) AS total FROM nulls)
)
SELECT column_name, null_count,
    (hundredths + (twice_rest + hundredths % 2 > total)::INT) / 100 AS null_pct
FROM shares
WHERE null_pct > 0
"""

ORPHAN_HITS = """
SELECT * FROM web_hits ANTI JOIN web_sessions USING (session_id) WHERE session_id IS NOT NULL
"""
